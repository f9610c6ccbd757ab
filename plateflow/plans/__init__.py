"""Batch jobs, grouped by domain.

Every job is a function of `(spark, data_dir)` that returns a DataFrame. `data_dir` contains the
tables and feeds as `<name>.parquet`, or is the output directory of an upstream job. Jobs that write
also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

A `<job>.sql` file next to a job defines its expected result in DuckDB SQL. Tests compare the two.
"""
