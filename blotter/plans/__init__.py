"""Batch jobs, grouped by topic.

Each job is a function from DataFrames to a DataFrame, paired with a `(spark, data_dir)`
entry point that runs it on a data folder. Jobs that write data take an `output` folder.
"""
