"""End-to-end jobs and named queries.

Each named query is a function ``(spark, base_dir) -> DataFrame`` that reads the input
tables under ``base_dir`` and runs one job with its default parameters. Several also
define a SQL statement (``*_SQL``) that states the same result over the same tables,
used by the tests as an independent check."""
