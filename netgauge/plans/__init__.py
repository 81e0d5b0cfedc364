"""Ready-made jobs over a folder of Parquet tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
lazy DataFrame.  Jobs pin the session time zone to UTC.  Where a job's result
can be stated in SQL, a DuckDB query over the same tables (registered as
views under their names) sits beside it as a ``*_SQL`` constant; the test
suite compares the two.
"""
