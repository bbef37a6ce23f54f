"""Named queries over a directory of Parquet tables; each is a function of ``(spark, tables_dir)``.

Each ``<area>_sql`` module holds DuckDB equivalents of the ``<area>`` queries that can be expressed
in plain SQL. The tests compare the Spark results against these reference queries.
"""
