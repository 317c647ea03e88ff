"""Readers for the input tables.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of part
files).  Batch reads use the declared schema so that Parquet column pruning
and predicate pushdown apply; streaming reads watch ``<base_dir>`` for files
and folders matching the table's name, in file (arrival) order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortscope.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a table: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch-read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """No rows, with a table's declared columns."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, source_dir: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one input table with its declared schema.

    ``source_dir`` is watched for Parquet files, or folders of part files, whose
    names match ``pattern`` (default: ``<name>*.parquet``); files are taken in
    arrival order, at most ``max_files_per_trigger`` per micro-batch.  Spark
    takes a single file only by a pattern with a wildcard.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(source_dir, pattern or f"{name}*.parquet"))
