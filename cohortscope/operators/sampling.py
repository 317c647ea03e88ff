"""Reproducible train/test splits.

A keyed split decides each row from its key alone: the row trains when the
first 32 bits of ``md5('<seed>:<key>')`` fall below ``fraction * 2^32``.  The
decision needs no shuffle and no sort, is the same on every partitioning and
every run, and keeps all rows of one key (say, all courses of a student) on
one side.  Without a key, ``randomSplit`` is used; it is only reproducible for
a fixed partitioning of the input.

``numbered`` puts rows into a random order and ``scrambled`` uses it to permute
columns of values over a whole table, both without a task that sees all rows.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.session import materialize


def is_train(key: Column | str, seed: int = 0, fraction: float = 0.8) -> Column:
    """True when the keyed rule puts ``key`` on the training side."""
    if not 0 < fraction < 1:
        raise ValueError("the training fraction must lie strictly between 0 and 1")
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return bits.cast("double") < F.lit(fraction * 4294967296.0)


def split_side(key: Column | str, seed: int = 0, fraction: float = 0.8) -> Column:
    """'train' or 'test' for a key, by the keyed md5 rule."""
    return F.when(is_train(key, seed, fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 0,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sides: keyed (partition-independent) when ``key`` is given.

    Rows without a key are test rows, as ``split_side`` says.
    """
    if not 0 < train_fraction < 1:
        raise ValueError("the training fraction must lie strictly between 0 and 1")
    if key is None:
        train, test = df.randomSplit([train_fraction, 1 - train_fraction], seed)
        return train, test
    flag = F.coalesce(is_train(key, seed, train_fraction), F.lit(False))
    return df.where(flag), df.where(~flag)


def numbered(df: DataFrame, keys: Sequence[str], seed: int = 0) -> tuple[DataFrame, int]:
    """The rows with ``number``, from 0 without gaps, in an order drawn by ``seed`` from their unique ``keys``.

    Also returns how many rows there are.  Ranges of the order are sorted one by one; only their sizes, one
    for each partition, are added up on the driver.
    """
    order = [F.xxhash64(F.lit(seed), *keys), *keys]
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = sorted(map(tuple, placed.groupBy(part).count().collect()))
    starts, total = [], 0
    for partition, size in sizes:
        starts.append((partition, total - (partition << 33)))
        total += size
    shifts = df.sparkSession.createDataFrame(starts, "_part long, _shift long")
    rows = placed.withColumn("_part", part).join(F.broadcast(shifts), "_part")
    return rows.select(*df.columns, (F.col("_place") + F.col("_shift")).alias("number")), total


def scrambled(df: DataFrame, values: str, width: int, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """The rows with ``scrambled``: each of the ``width`` slots of the array ``values`` permuted over all rows.

    Every slot is permuted on its own: rows stand in a random order, and a slot's values move on by a random
    distance in it.  Each slot so holds the same values as before.
    """
    rows, total = numbered(df, keys, seed)
    rows = materialize(rows)
    draw = random.Random(seed)
    steps = F.array(*[F.lit(draw.randrange(1, total) if total > 1 else 0) for _ in range(width)])
    moved = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.struct(
        ((F.col("number") + F.get(steps, i)) % total).alias("number"), i.alias("slot"), F.get(values, i).alias("value")))
    received = rows.select(F.inline(moved)).groupBy("number").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "value"))), lambda s: s["value"]).alias("scrambled"))
    return rows.join(received, "number").drop("number")
