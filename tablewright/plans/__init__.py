"""Named jobs over the project's tables.

Every job is a function ``(spark, root)`` where ``root`` is the folder holding
the tables as ``<name>.parquet``; it returns a lazy DataFrame.  Where the
result can be stated in SQL, the job's module keeps that statement beside it
as a constant ending in ``_SQL``; the test suite runs it in DuckDB over the
same files and compares.
"""
