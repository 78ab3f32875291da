"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write also
take ``out_dir``; without it they write to a new directory under ``spark.checkpoint.dir``. Each job
module has a companion ``*_sql.py`` that computes the same results in plain DuckDB SQL for cross-checking.
"""
