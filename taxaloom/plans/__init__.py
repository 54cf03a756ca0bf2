"""Curation jobs.

Every job is a function `(spark, source, store=None, **options)` that returns its result as a DataFrame.
`source` is a read-only directory of `<table>.parquet` datasets. `store` is the output directory; once written,
its tables take precedence over the source tables. Without a store, a job performs a dry run in
shared scratch space.

Each package's `sql` module provides equivalent DuckDB queries, which the tests use as reference implementations.
"""
