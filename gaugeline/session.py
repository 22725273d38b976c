"""SparkSession defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Readings compress to a few bytes each, so even 1 MB holds enough rows to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Avoid recompiling generated code in jobs with many similar stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The row limit already keeps Arrow batches small, and a lower byte limit adds a per-row size check.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Capturing the Python call site of every expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("gaugeline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
