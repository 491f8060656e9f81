"""Jobs: each reads the tables under a base folder and returns its report DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds ``tickets.parquet``,
``ticket_csv.parquet``, ``ticket_extract.parquet`` and ``sheet_filters.parquet``.
Result SQL beside a job states its result in DuckDB over the same tables (views named
after the tables) and is used by the tests.
"""
