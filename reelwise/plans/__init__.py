"""Batch jobs.

Every job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write output also take ``out_dir``, which defaults to a new directory in the shared workspace.
"""
