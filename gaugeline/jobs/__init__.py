"""Batch jobs that read input directories and write result files or tables."""
