"""Built-in reports over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data folder contains the raw Parquet tables listed in the README. Reports that write files use
a new folder under ``spark.checkpoint.dir``. To choose the output path, call the corresponding
function in ``quarterdeck.plans`` instead.
"""
