"""Runnable jobs: each reads the input tables, runs operators and writes outputs.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, and returns a DataFrame of its result. Jobs that write keep their
tables under ``spark.checkpoint.dir`` (see ``ledgerwatch.session.job_dir``)
unless an explicit ``out_dir`` is given.
"""
