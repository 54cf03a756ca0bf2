"""Streaming jobs that process Parquet files as they arrive in a table's source directory.

They take `(spark, source, store)` like the batch jobs. By default a run processes all available files and
returns the stored result, and the next run on the same store resumes from there. `poll_seconds` keeps
a job running instead, and `files_per_batch` limits the number of files per micro-batch.
"""
