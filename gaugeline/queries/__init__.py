"""Predefined queries that run against an archive with the standard parameters.

Every public function in a topic module takes ``(spark, data_dir)``, where ``data_dir`` is an
:class:`~gaugeline.sources.archive.Archive` directory, and returns a DataFrame. Queries that publish
files or tables write to a new directory under ``spark.checkpoint.dir`` and return the written data.

Where a result can be expressed in SQL, a ``<FUNCTION>_SQL`` constant next to the function provides
a DuckDB reference query, written for clarity rather than performance. The tests compare the
function's output against it.
"""
