"""Table-level jobs.

Each job is a function ``job(spark, tables_dir, ...)`` that reads the
archive's Parquet tables from ``tables_dir`` and returns a lazy DataFrame.
Modules keep, next to each job, a DuckDB statement (a ``*_SQL`` constant)
stating the same result over the same tables; the test suite compares the
two.
"""
