"""Named entry points for every job and report, using the default settings.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output
use a new folder under the session's ``spark.checkpoint.dir``; to customise the folder or the
settings, call the underlying plan or operator directly.

Where a query can be expressed in SQL, ``sql/<name>.sql`` provides a simple DuckDB reference
implementation. The tests compare each query's result against it.
"""
