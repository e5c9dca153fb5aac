"""Batch jobs. Each takes a SparkSession and the input table directory and returns its result.

Jobs that also write tables or exports take the target `TableStore` as a third argument. It defaults to
a new store in the shared scratch directory.
"""
