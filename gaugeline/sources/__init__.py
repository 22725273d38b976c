"""Data sources and sinks: the Parquet archive, delivered text files, results and stored tables."""
