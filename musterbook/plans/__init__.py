"""Batch jobs over a directory of Parquet tables. Each is called as ``job(spark, data_dir)``.

Jobs that write output take an ``out_dir``, which defaults to a new directory in the shared workspace.
Companion ``*_sql`` modules define the jobs' expected results in DuckDB SQL, for use in tests.
"""
