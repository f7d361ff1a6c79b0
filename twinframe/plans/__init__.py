"""Prebuilt jobs over a landing directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The *latest* twin or link is its record with the highest `export_no`, then `record_id`. Duplicate
input rows count once, except in jobs that apply a schema and return one row per input row.

Jobs that write tables also take an `output_dir` and resume from its existing state. If it is
omitted, they use a new directory under `spark.checkpoint.dir` for the lifetime of the application.
"""
