"""Batch jobs: each reads landed tables from a folder, applies operators and returns the result.

Every job is called as ``job(spark, input_dir)``. Jobs that persist tables also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Each ``_sql`` module
holds DuckDB reference queries that the tests compare with the corresponding jobs' results.
"""
