"""Entry points for every job and report. Each takes ``(spark, data_dir)`` and returns its result.

``data_dir`` contains the feeds, warehouse tables, labelled examples and saved models, each as
``<name>.parquet``. It is never modified: each job runs in a sandbox under ``spark.checkpoint.dir``, and its query
returns the output written there.

Queries that can be expressed in SQL are followed by an equivalent DuckDB statement named ``<NAME>_SQL``.
The tests compare their results.
"""
