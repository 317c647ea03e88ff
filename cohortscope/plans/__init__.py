"""Batch jobs and named analyses built from the generic operators.

Each job has a pure form over DataFrames and a ``*_from_tables`` form that
reads the input tables from a folder, ``(spark, base_dir) -> DataFrame``.
"""
