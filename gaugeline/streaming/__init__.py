"""Structured Streaming jobs that incrementally update stored results as readings arrive.

Each job takes streaming DataFrames and a :class:`~gaugeline.streaming.job.StreamJob`, and returns the
started query. When restarted on the same folder, it resumes from its checkpoint with exactly-once
semantics. Unless a job states otherwise, rows may arrive out of order and there is no lateness limit.
"""
