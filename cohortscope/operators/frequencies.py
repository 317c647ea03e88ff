"""Frequency tables and grouped means.

All of these are single hash aggregations: Spark combines partial counts on
the map side before the shuffle, so the shuffled volume is bounded by
(tasks x groups) however skewed the keys are.  Several measures on one axis
are unpivoted (one scan, an ``Expand``) rather than scanned once per measure.
NULL keys form their own group, so counts always sum to the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by_level(df: DataFrame, column: str) -> DataFrame:
    """One-way frequency table: ``<column>, n``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def count_by_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """Two-way frequency table in long format: ``<a>, <b>, n`` for observed pairs."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))


def mean_by_group(df: DataFrame, by: str, value: str) -> DataFrame:
    """Mean of the non-NULL ``value`` per ``by`` group: ``<by>, mean``."""
    return df.groupBy(by).agg(F.avg(F.col(value)).alias("mean"))


def unpivot_measures(df: DataFrame, measures: Sequence[str], by: Sequence[str] = (),
                     name: str = "measure", level: str = "level") -> DataFrame:
    """Stack same-typed ``measures`` into (name, level) rows, keeping ``by``."""
    return df.select(*by, *measures).unpivot(list(by), list(measures), name, level)


def compare_measures(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Frequencies of several same-scale columns on one level axis, optionally per group.

    Returns ``measure, level, <by...>, n``; one scan of ``df`` whatever the
    number of measures.
    """
    by = list(by)
    long = unpivot_measures(df, measures, by)
    return long.groupBy("measure", "level", *by).agg(F.count(F.lit(1)).alias("n")).select(
        "measure", "level", *by, "n")


def counts_with_group_mean(df: DataFrame, groups: Sequence[str], value: str,
                           mean_name: str) -> DataFrame:
    """Counts per (groups, value) with the mean of non-NULL ``value`` per ``groups``.

    The mean is derived from the counts (a count-weighted mean over a window on
    the already aggregated rows), so the raw rows are aggregated only once.
    """
    groups = list(groups)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    per_group = Window.partitionBy(*groups)
    weighted = F.sum(F.col(value).cast("double") * F.col("n")).over(per_group)
    weight = F.sum(F.when(F.col(value).isNotNull(), F.col("n"))).over(per_group)
    return counts.withColumn(mean_name, weighted / weight)
