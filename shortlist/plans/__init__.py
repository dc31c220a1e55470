"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that
also write files accept `out_dir`, which defaults to a location inside the shared folder.
"""
