"""Predefined jobs that run on a directory of profile tables.

Each job is a function that takes a SparkSession and `data_dir` and returns a DataFrame. Jobs that write output also
accept `output_dir`, which defaults to a new directory in the shared workspace.
"""
