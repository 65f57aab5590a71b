"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns its main result. Jobs that write data
also take an output path; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
