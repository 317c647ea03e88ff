"""Box-plot statistics, outliers and quantiles per class.

Exact statistics are computed from a histogram: the rows are first reduced to
``(class, value, count)`` by a hash aggregation with map-side combining, so a
class holding a third of all rows costs no more shuffle than any other.  The
quartiles (linear interpolation at zero-based position ``(n - 1) p``), fences,
whiskers and outlier counts are then read off the cumulative counts of that
histogram with windows partitioned by class -- one shuffle of the histogram,
no second scan of the raw rows and no join.  Survey values (absences, grades)
have few distinct values, so the histogram is tiny.  For classes with very
many distinct values an exact split path orders each class in several
sketch-chosen value buckets, so no single task holds a whole class.

Approximate statistics use Spark's ``percentile_approx`` (a mergeable
quantile sketch) for inputs with very many distinct values per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def filter_class_range(df: DataFrame, by: str, first: int, last: int) -> DataFrame:
    """Rows whose class column holds an integer level in ``first..last``.

    For integral columns this is a range predicate that Parquet pushdown can
    use; fractional columns must also be whole numbers.
    """
    if first > last:
        raise ValueError("first must not exceed last")
    col = F.col(by)
    cond = col.between(first, last)
    dtype = dict(df.dtypes).get(by, "")
    if dtype in ("float", "double") or dtype.startswith("decimal"):
        cond = cond & (col == F.floor(col))
    return df.where(cond)


def _values(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*[F.col(b) for b in by], v.alias("__v")).where(
        F.col("__v").isNotNull() & ~F.isnan(F.col("__v")))


def value_histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``(<by...>, __v, __c)``: the count of every non-NULL, non-NaN value per group."""
    return _values(df, by, value).groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))


def box_stats_from_histogram(hist: DataFrame, by: Sequence[str], value: str = "__v",
                             count: str = "__c", buckets: int = 1) -> DataFrame:
    """Exact box statistics from a histogram of ``(<by...>, value, count)`` rows.

    With ``buckets = 1`` each group's histogram is ordered in one window
    partition: one row per distinct value of the group, which suits discrete
    values (counts, grades, scales).  For groups with very many distinct
    values, ``buckets > 1`` splits every group's value range into that many
    sketch-chosen buckets and orders each bucket on its own, so no task holds
    a whole group; the result is the same, exact.
    """
    if buckets > 1:
        return _box_stats_split(hist, list(by), value, count, buckets)
    return _box_stats_one_window(hist, list(by), value, count)


def _box_stats_one_window(hist: DataFrame, by: Sequence[str], value: str = "__v",
                          count: str = "__c") -> DataFrame:
    """Exact box statistics, each group's histogram ordered in one window partition.

    A group whose rows all have a NULL value is kept with ``n = 0``, no
    outliers and NULL statistics.  Returns ``<by...>, n, q1, median, q3,
    whisker_lo, whisker_hi, n_outliers``.

    Two window passes over the (small) histogram: the running count per group
    in value order, then -- all in one window operator -- the group size and
    the values at the six positions the quartiles interpolate between.
    """
    by = list(by)
    v, c = F.col("__v"), F.col("__c")
    hist = hist.select(*by, F.col(value).cast("double").alias("__v"),
                       F.when(F.col(value).isNotNull(), F.col(count)).otherwise(0).cast("long").alias("__c"))
    group = Window.partitionBy(*by)
    running = group.orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__hi", F.sum(c).over(running))
    lo_cum, hi_cum = F.col("__hi") - c, F.col("__hi")
    n_all = F.sum(c).over(group)
    picks = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (n_all - 1).cast("double") * F.lit(p)
        for side, at in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = v.isNotNull() & (c > 0) & (lo_cum <= at) & (at < hi_cum)
            picks.append(F.max(F.when(hit, v)).over(group).alias(f"__{name}_{side}"))
    hist = hist.select("*", n_all.alias("__n"), *picks)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("__n") - 1).cast("double") * F.lit(p)
        lo, hi = F.col(f"__{name}_lo"), F.col(f"__{name}_hi")
        hist = hist.withColumn(name, lo + (pos - F.floor(pos)) * (hi - lo))
    iqr = F.col("q3") - F.col("q1")
    fence_lo, fence_hi = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    inside = (v >= fence_lo) & (v <= fence_hi)
    outside = (v < fence_lo) | (v > fence_hi)
    return hist.groupBy(*by).agg(
        F.max("__n").cast("long").alias("n"),
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.least(F.max("q1"), F.min(F.when(inside, v))).alias("whisker_lo"),
        F.greatest(F.max("q3"), F.max(F.when(inside, v))).alias("whisker_hi"),
        F.coalesce(F.sum(F.when(outside, c)), F.lit(0)).cast("long").alias("n_outliers"),
    )


def _quartile_positions(n: Column):
    """(name, position, floor, ceiling) of the three quartiles of a group of size n.

    The quartile interpolates between the values at the floor and the ceiling
    of the zero-based position ``(n - 1) p``.
    """
    out = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (n - 1).cast("double") * F.lit(p)
        out.append((name, pos, F.floor(pos), F.ceil(pos)))
    return out


def _box_stats_split(hist: DataFrame, by: list[str], value: str, count: str, buckets: int) -> DataFrame:
    """Exact box statistics with every group's values ordered in ``buckets`` separate pieces.

    1. a quantile sketch per group gives bucket bounds over its distinct values;
    2. per (group, bucket) counts give each bucket's offset within its group;
    3. running counts inside each (group, bucket) plus the offset give every
       value's global position, from which the quartile picks are aggregated;
    4. fences are joined back (one row per group) for whiskers and outliers.
    All groupings aggregate partially before their shuffle.
    """
    v, c = F.col("__v"), F.col("__c")
    hist = hist.select(*by, F.col(value).cast("double").alias("__v"), F.col(count).cast("long").alias("__c"))
    groups = hist.select(*by).distinct()
    values = hist.where(v.isNotNull() & (c > 0))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy(*by).agg(F.percentile_approx("__v", fractions, 10000).alias("__bounds"))
    tagged = values.join(bounds, on=by, how="inner").select(
        *by, "__v", "__c", F.size(F.filter("__bounds", lambda b: b < F.col("__v"))).alias("__b"))
    per_bucket = tagged.groupBy(*by, "__b").agg(F.sum("__c").alias("__bc"))
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*by, "__b", F.coalesce(F.sum("__bc").over(before), F.lit(0)).alias("__off"),
                                F.sum("__bc").over(Window.partitionBy(*by)).alias("__n"))
    placed = tagged.join(offsets, on=[*by, "__b"], how="inner")
    running = Window.partitionBy(*by, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    placed = placed.withColumn("__hi", F.col("__off") + F.sum("__c").over(running))
    lo_cum, hi_cum = F.col("__hi") - c, F.col("__hi")
    picks = [F.max("__n").alias("__n")]
    for name, _, at_lo, at_hi in _quartile_positions(F.col("__n")):
        for side, at in (("lo", at_lo), ("hi", at_hi)):
            picks.append(F.max(F.when((lo_cum <= at) & (at < hi_cum), v)).alias(f"__{name}_{side}"))
    quart = placed.groupBy(*by).agg(*picks)
    for name, pos, at_lo, _ in _quartile_positions(F.col("__n")):
        lo, hi = F.col(f"__{name}_lo"), F.col(f"__{name}_hi")
        quart = quart.withColumn(name, lo + (pos - at_lo) * (hi - lo))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*by, "__n", "q1", "median", "q3", (F.col("q1") - F.lit(1.5) * iqr).alias("__flo"),
                          (F.col("q3") + F.lit(1.5) * iqr).alias("__fhi"))
    inside = (v >= F.col("__flo")) & (v <= F.col("__fhi"))
    outside = (v < F.col("__flo")) | (v > F.col("__fhi"))
    spans = values.join(fences.select(*by, "__flo", "__fhi"), on=by, how="inner").groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("__in_lo"), F.max(F.when(inside, v)).alias("__in_hi"),
        F.sum(F.when(outside, c)).alias("__out"))
    stats = fences.join(spans, on=by, how="inner").select(
        *by, F.col("__n").cast("long").alias("n"), "q1", "median", "q3",
        F.least(F.col("q1"), F.col("__in_lo")).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.col("__in_hi")).alias("whisker_hi"),
        F.coalesce(F.col("__out"), F.lit(0)).cast("long").alias("n_outliers"))
    return groups.join(stats, on=by, how="left").select(
        *by, F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"), "q1", "median", "q3",
        "whisker_lo", "whisker_hi", F.coalesce(F.col("n_outliers"), F.lit(0).cast("long")).alias("n_outliers"))


def box_stats(df: DataFrame, by: Sequence[str] | str, value: str, buckets: int = 1) -> DataFrame:
    """Exact Tukey box statistics of ``value`` per group of ``by``.

    Returns ``<by...>, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers``
    for every group that has at least one non-NULL, non-NaN value.  See
    ``box_stats_from_histogram`` for ``buckets``.
    """
    by = [by] if isinstance(by, str) else list(by)
    return box_stats_from_histogram(value_histogram(df, by, value), by, buckets=buckets)


def _class_axis(spark: SparkSession, by: str, first: int, last: int, dtype: str) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast(dtype).alias(by))


def _with_empty_classes(stats: DataFrame, spark: SparkSession, by: str, first: int, last: int,
                        dtype: str) -> DataFrame:
    axis = _class_axis(spark, by, first, last, dtype)
    joined = axis.join(stats, on=by, how="left")
    return joined.select(
        by,
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.coalesce(F.col("n_outliers"), F.lit(0).cast("long")).alias("n_outliers"),
    )


def box_stats_by_class(df: DataFrame, by: str, value: str, first: int, last: int,
                       buckets: int = 1) -> DataFrame:
    """Box statistics of ``value`` for every integer class ``first..last``, empty classes included.

    An empty class has ``n = 0``, ``n_outliers = 0`` and NULL statistics.
    """
    dtype = dict(df.dtypes).get(by, "int")
    if dtype not in ("tinyint", "smallint", "int", "bigint"):
        dtype = "int"
    ranged = filter_class_range(df, by, first, last)
    stats = box_stats(ranged, [by], value, buckets)
    return _with_empty_classes(stats, df.sparkSession, by, first, last, dtype)


def box_stats_by_class_from_histogram(hist: DataFrame, by: str, value: str, count: str,
                                      first: int, last: int) -> DataFrame:
    """``box_stats_by_class`` over an already aggregated ``(by, value, count)`` histogram."""
    ranged = hist.where(F.col(by).between(first, last))
    stats = box_stats_from_histogram(ranged, [by], value, count)
    return _with_empty_classes(stats, hist.sparkSession, by, first, last, "int")


def box_fences(df: DataFrame, by: Sequence[str] | str, value: str) -> DataFrame:
    """Per group: the lower and upper Tukey fences (``fence_lo``, ``fence_hi``)."""
    by = [by] if isinstance(by, str) else list(by)
    stats = box_stats(df, by, value)
    iqr = F.col("q3") - F.col("q1")
    return stats.select(*by, (F.col("q1") - F.lit(1.5) * iqr).alias("fence_lo"),
                        (F.col("q3") + F.lit(1.5) * iqr).alias("fence_hi"))


def box_outliers_by_class(df: DataFrame, by: str, value: str, first: int, last: int,
                          broadcast_classes: int = 100_000) -> DataFrame:
    """Rows drawn beyond the whiskers of their class's box, with ``side`` 'low' or 'high'.

    The fences (one row per class of the range) are joined back to the rows.
    ``broadcast_classes`` is the longest range whose fences are broadcast, at
    about 50 bytes a class; for a longer one the join is left to the planner and
    adaptive skew handling.  Both ways give the same rows.
    """
    ranged = filter_class_range(df, by, first, last)
    fences = box_fences(ranged, [by], value)
    if last - first + 1 <= broadcast_classes:
        fences = F.broadcast(fences)
    v = F.col(value).cast("double")
    # NULL and NaN values are not drawn (Spark orders NaN above every number).
    drawn = v.isNotNull() & ~F.isnan(v)
    side = (F.when(drawn & (v < F.col("fence_lo")), F.lit("low"))
            .when(drawn & (v > F.col("fence_hi")), F.lit("high")))
    columns = df.columns
    joined = ranged.join(fences, on=by, how="inner")
    return (joined.withColumn("side", side).where(F.col("side").isNotNull())
            .select(*columns, "side"))


def _approx(col: Column, fractions, accuracy: int) -> Column:
    return F.percentile_approx(col, list(fractions), accuracy)


def approx_quantiles(df: DataFrame, by: Sequence[str] | str, value: str, fractions: Sequence[float],
                     accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of ``value`` per group: ``<by...>, n, quantiles`` (array).

    ``percentile_approx`` keeps a mergeable sketch per group and task, so the
    shuffle carries sketches, not rows; its rank error is about ``1 / accuracy``.
    """
    by = [by] if isinstance(by, str) else list(by)
    values = _values(df, by, value)
    return values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                    _approx(F.col("__v"), fractions, accuracy).alias("quantiles"))


def approx_box_stats(df: DataFrame, by: Sequence[str] | str, value: str, accuracy: int = 1000,
                     few_groups: bool = False) -> DataFrame:
    """Box statistics with sketch quartiles; fences, whiskers and outliers follow exactly from them.

    The quartiles come from one sketch aggregation; the whiskers and outlier
    count need a second pass that joins the (one row per group) quartiles back
    to the values.  Set ``few_groups`` where the groups are known to fit each
    executor's memory: their quartiles are then broadcast and no value is shuffled.
    """
    by = [by] if isinstance(by, str) else list(by)
    values = _values(df, by, value)
    quart = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        _approx(F.col("__v"), [0.25, 0.5, 0.75], accuracy).alias("__q"))
    quart = quart.select(*by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                         F.col("__q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    quart = (quart.withColumn("__fence_lo", F.col("q1") - F.lit(1.5) * iqr)
                  .withColumn("__fence_hi", F.col("q3") + F.lit(1.5) * iqr))
    joined = values.join(F.broadcast(quart) if few_groups else quart, on=by, how="inner")
    inside = (F.col("__v") >= F.col("__fence_lo")) & (F.col("__v") <= F.col("__fence_hi"))
    return joined.groupBy(*by).agg(
        F.max("n").cast("long").alias("n"),
        F.max("q1").alias("q1"), F.max("median").alias("median"), F.max("q3").alias("q3"),
        F.least(F.max("q1"), F.min(F.when(inside, F.col("__v")))).alias("whisker_lo"),
        F.greatest(F.max("q3"), F.max(F.when(inside, F.col("__v")))).alias("whisker_hi"),
        F.count(F.when(~inside, 1)).alias("n_outliers"),
    )


def approx_box_stats_by_class(df: DataFrame, by: str, value: str, first: int, last: int,
                              accuracy: int = 1000, broadcast_classes: int = 100_000) -> DataFrame:
    """``approx_box_stats`` over the integer classes ``first..last``, empty classes included.

    ``broadcast_classes`` is the longest range whose quartiles are broadcast to the values.
    """
    dtype = dict(df.dtypes).get(by, "int")
    if dtype not in ("tinyint", "smallint", "int", "bigint"):
        dtype = "int"
    stats = approx_box_stats(filter_class_range(df, by, first, last), [by], value, accuracy,
                             few_groups=last - first + 1 <= broadcast_classes)
    return _with_empty_classes(stats, df.sparkSession, by, first, last, dtype)
