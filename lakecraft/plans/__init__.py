"""Dataset pipelines and the analytics built on them.

Every ``*_job(spark, tables)`` function reads the raw feeds from the folder ``tables`` (one
Parquet file per feed) and returns a DataFrame; the lake's own code paths take DataFrames or
table names and are reused by the jobs.
"""
