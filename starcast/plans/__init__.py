"""Predefined jobs that run on a directory of tables.

A job takes `(spark, data_dir)` and returns a DataFrame. A job that writes data also takes `output`,
which defaults to a new directory under spark.checkpoint.dir. Jobs share no state.

Most modules have a companion `*_sql` module with DuckDB reference queries that compute the same
results directly from their definitions, without the jobs' optimisations. The tests compare the two.
"""
