"""Predefined queries over a directory of Parquet tables. Each is a function of (spark, data_dir).

`inputs.Inputs` defines the input tables. Queries that save models, logs or tables write to a new
directory under `spark.checkpoint.dir` and never modify `data_dir`.
"""
