"""tablewright: batch and streaming table jobs written as plain PySpark DataFrame plans.

The package is organised by role:

* ``sources``   - readers and writers: Parquet tables, JSON lines held in a column,
  delimited text feeds, whole text files and JDBC tables.
* ``functions`` - column expressions (tokenising, trimming, field extraction,
  vector maths) built only from Spark's built-in functions.
* ``operators`` - reusable DataFrame-to-DataFrame operators: clash-free joins,
  array-membership joins, nearest-site assignment, ranked top-k, TF-IDF.
* ``plans``     - the named jobs over the project's tables (music catalogue, HR,
  movies, cars, ratings feed, document relevance, map points).
* ``streaming`` - Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"
