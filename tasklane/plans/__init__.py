"""Named jobs: each reads the tables under a root folder and runs one operator.

Every job is a function ``job(spark, root) -> DataFrame``.  Where a query's
answer can be stated in SQL, the SQL sits beside the job as a constant named
``<JOB>_SQL``, written for DuckDB over views named after the tables; tests
compare the job with it.
"""
