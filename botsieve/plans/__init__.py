"""Predefined queries over the stored tables, each a function of ``(spark, data_dir)``.

They only connect tables to operators and jobs. Queries that write output use a new directory under
``spark.checkpoint.dir`` and return the stored data. Where a query's result under the default
settings can be expressed in SQL, a DuckDB equivalent follows it, and the tests compare the two.
"""
