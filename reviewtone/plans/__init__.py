"""Jobs that run on a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write also take an output directory, ``out``, and return the data read back from it. ``out``
defaults to a new directory under ``spark.checkpoint.dir``. Rerunning with the same ``out`` overwrites
tables, appends to topics and resumes streams. Inputs are never modified.

Each module's ``*_sql`` counterpart defines its expected results in DuckDB SQL, for comparison in tests.
"""
