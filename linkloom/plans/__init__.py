"""Batch jobs.

A job is a function ``job(spark, data_dir, ...)`` that reads its tables from ``data_dir`` and
returns its result as a DataFrame. A job that also writes data takes an ``output`` directory and
publishes a new version there; by default it uses a new directory on the shared file system.
"""
