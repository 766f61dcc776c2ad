"""Batch jobs.

Each module defines DataFrame transformations, followed by the jobs that run them on a directory of
tables. A job takes `(spark, data_dir)` and returns its result as a DataFrame. Jobs that write output
also take `output_dir`, which defaults to a new scratch directory.
"""
