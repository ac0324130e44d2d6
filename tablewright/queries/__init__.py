"""Queries that apply the library to six tables of passenger, exam, housing and raw CSV data.

Every query takes a SparkSession and the input data directory, and returns a DataFrame. Queries
that write files also take an ``output_dir``. Rerunning with the same ``output_dir`` overwrites or
resumes the outputs; if it is omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""
