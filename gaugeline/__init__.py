"""Climate statistics and kernel forecasts for weather-station networks, on PySpark.

Most functions take and return DataFrames with the *readings* schema:
``station string, obs_date date, obs_hour int, value double``. Station, date and value are never
null and the value is finite; the hour is null where the time of day could not be parsed.
:func:`gaugeline.operators.readings.as_readings` converts any table to this schema.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
