"""Keyed tables that grow batch by batch: "latest row per key wins".

A store is a folder with one folder for each applied batch.  Applying a batch
writes only its own folder, so a crash can never damage earlier batches, and
applying it again replaces just what it wrote before.  Reading takes the
latest row of each key by a total order, whatever the order of arrival.

Inside a batch, rows lie in hash buckets of their key, which lets a reader look
up some keys without reading the rest.  Keys themselves stay in the files, with
their exact text.  A bucket has as many files as its size needs.

``merge_batches`` adds one folder that stands for all batches but the newest, so
that reading stays cheap while a stream goes on; ``compact`` writes the rows to a
new store, where the bucket count may change.  Neither removes a folder.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators.latest import latest_per_key

BUCKET = "_bucket"
BATCH = "_store_batch"
#: Buckets of a store unless its caller says otherwise; every call on one store must use one count.
DEFAULT_BUCKETS = 32


def bucket_of(keys: Sequence[str], buckets: int):
    """The store bucket of a key: a 64-bit hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system ``path`` names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def _batches(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """The batch folders that hold a store's rows, in order; none if there is no store.

    The folder -n - 1 stands for all batches up to n, once it is complete.
    """
    if not exists(spark, path):
        return []
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in
             where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)]
    found = [int(name.split("=")[1]) for name in names if name.startswith(f"{BATCH}=")]
    if before is not None:
        found = [n for n in found if (n if n >= 0 else -n - 1) < before]
    merged = next((n for n in sorted(found) if n < 0 and exists(spark, f"{path}/{BATCH}={n}/_SUCCESS")), 0)
    return [merged] * (merged < 0) + sorted(n for n in found if n >= 0 and n > -merged - 1)


def read_folder(like: DataFrame, path: str) -> DataFrame:
    """A written table with the columns of ``like``; empty if it was never written."""
    if not exists(like.sparkSession, path):
        return like.limit(0)
    return like.sparkSession.read.schema(like.schema).parquet(path)


def upsert_latest(updates: DataFrame, path: str, keys: Sequence[str], order: Sequence,
                  buckets: int | None = None, batch: int | None = None,
                  placed_by: Sequence[str] | None = None) -> None:
    """Apply one batch of rows to the store at ``path``.

    ``order`` is as for ``latest_per_key`` (column names sort descending); it
    must be a total order, ending with a unique id.  ``batch`` numbers the
    batch: a replay with the same number replaces what it wrote before.
    Without a number every call is a batch of its own.  ``placed_by`` names the
    key columns that choose a row's bucket (default: all), for readers that
    look rows up by a part of the key; every call on one store must agree on it.
    """
    bucket = bucket_of(placed_by or keys, buckets or DEFAULT_BUCKETS)
    rows = latest_per_key(updates, keys, order).withColumn(BUCKET, bucket)
    folder = f"{path}/{BATCH}={time.time_ns() if batch is None else batch}"
    # Few files for each bucket; adaptive execution splits large buckets over tasks and joins small ones in one.
    rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)


def read_store(like: DataFrame, path: str, keys: Sequence[str], order: Sequence, wanted: DataFrame | None = None,
               before: int | None = None, buckets: int | None = None,
               placed_by: Sequence[str] | None = None) -> DataFrame:
    """The latest row of each key, with the columns of ``like``; no rows if there is no store.

    ``wanted`` limits the reading to the buckets of its keys (other keys of
    those buckets come along); ``before`` leaves out that batch and later ones.
    With ``placed_by``, rows that are equal in it come in one partition, so that
    joins and windows on it need no further shuffle.
    """
    batches = _batches(like.sparkSession, path, before)
    if not batches:
        return like.limit(0)
    places = [T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())]
    schema = T.StructType([*like.schema.fields, *places])
    rows = like.sparkSession.read.schema(schema).option("basePath", path).parquet(
        *[f"{path}/{BATCH}={n}" for n in batches])
    if wanted is not None:  # at most as many small numbers as there are buckets
        bucket = bucket_of(placed_by or keys, buckets or DEFAULT_BUCKETS)
        touched = wanted.select(bucket.alias(BUCKET)).distinct().collect()
        rows = rows.where(F.col(BUCKET).isin([r[BUCKET] for r in touched]))
    if placed_by:
        rows = rows.repartition(*placed_by)
    if len(batches) > 1:  # a batch holds each key once
        rows = latest_per_key(rows, keys, order)
    return rows.select(*like.columns)


def merge_batches(like: DataFrame, path: str, keys: Sequence[str], order: Sequence, buckets: int | None = None,
                  placed_by: Sequence[str] | None = None) -> None:
    """Write the current rows of all batches but the newest to one folder, which is read instead of them.

    The newest batch stays apart, so that a stream may still replay it.  Folders that are no longer read stay
    where they are.
    """
    batches = _batches(like.sparkSession, path)
    if len(batches) > 2:
        rows = read_store(like, path, keys, order, before=batches[-1])
        upsert_latest(rows, path, keys, order, buckets, -batches[-2] - 1, placed_by)


def compact(like: DataFrame, path: str, new_path: str, keys: Sequence[str], order: Sequence,
            buckets: int | None = None, placed_by: Sequence[str] | None = None) -> None:
    """Write the current rows of a store as the first batch of a new one."""
    upsert_latest(read_store(like, path, keys, order), new_path, keys, order, buckets, 0, placed_by)


def write_table(df: DataFrame, path: str) -> str:
    """Write (replace) a whole result table."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_batch_partition(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write one micro-batch's rows as its own partition, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/{column}={batch_id}")
