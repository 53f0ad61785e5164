"""Batch jobs, grouped by business domain.

Each module has two layers. Functions that take DataFrames and tables are individual steps to call
from a scheduler. Functions that take ``(spark, data_dir)`` run those steps end to end, writing
their tables under ``output_dir``, or to a new scratch directory if none is given.
"""
