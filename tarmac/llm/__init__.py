"""Preparing text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; text goes through
Spark's own expressions or through Arrow batches inside tasks, never through
the driver.
"""
