"""Batch jobs, grouped by domain.

Each job has two forms: a DataFrame transformation that holds the logic, and a `(spark, data_dir)`
entry point that applies it to the tables in a data directory.
"""
