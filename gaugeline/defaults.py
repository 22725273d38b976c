"""Default parameters for the climate report and the forecast. All ranges are inclusive."""

import datetime

YearRange = tuple[int, int]
ValueRange = tuple[float, float]

# Year ranges for the temperature records and counts, the monthly means and the regional precipitation.
RECORD_YEARS: YearRange = (1950, 2014)
MEAN_YEARS: YearRange = (1960, 2014)
PRECIPITATION_YEARS: YearRange = (1993, 2016)

# Minimum temperature (Celsius) for a reading to count as warm.
WARM_THRESHOLD = 10.0

# The standard monthly mean assumes 31 daily maxima and 31 daily minima in every month.
MONTHLY_MEAN_DIVISOR = 62

# Filter ranges for a station's maximum temperature (Celsius) and maximum daily precipitation (millimetres).
TEMPERATURE_RANGE: ValueRange = (25.0, 30.0)
PRECIPITATION_RANGE: ValueRange = (100.0, 200.0)

# Number of rows in a top-N result.
TOP_ROWS = 20

# Default forecast location, date and hours, and the Earth radius used for distances.
TARGET_LATITUDE = 55.9
TARGET_LONGITUDE = 12.7166
TARGET_DATE = datetime.date(2014, 7, 10)
TARGET_HOURS = (0, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22)
EARTH_RADIUS_KM = 6367.0

# Default bandwidths of the distance, day and hour kernels.
DISTANCE_BANDWIDTH_KM = 500000.0
DATE_BANDWIDTH_DAYS = 100.0
TIME_BANDWIDTH_HOURS = 5.0

# Allowed lateness for readings in streaming jobs.
LATENESS_DAYS = 45
