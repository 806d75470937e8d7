"""Entry points for running each job and report on a directory of billing tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters are optional. Queries that write data
use a temporary lake and return the result read back from it.
"""
