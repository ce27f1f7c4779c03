"""Runnable jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write tables also take `out_dir`, which defaults to a new scratch directory.
"""
