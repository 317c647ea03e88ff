"""Golden box-plot cases and approximate quantile bounds."""

import pytest

from cohortscope.operators import distributions as D


def test_golden_boxes(spark):
    data = ([(1, float(v)) for v in list(range(1, 10)) + [100]]
            + [(2, 0.0), (2, 0.0), (2, 0.0), (2, 100.0)]
            + [(3, 7.0)]
            + [(5, 1.0), (5, 2.0), (5, None), (5, float("nan"))])
    df = spark.createDataFrame(data, "cls int, x double")
    got = {r["cls"]: r for r in D.box_stats_by_class(df, "cls", "x", 1, 5).collect()}
    assert [got[1][k] for k in ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")] == \
        [10, 3.25, 5.5, 7.75, 1.0, 9.0, 1]
    assert [got[2][k] for k in ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")] == \
        [4, 0.0, 0.0, 25.0, 0.0, 25.0, 1]
    assert [got[3][k] for k in ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")] == \
        [1, 7.0, 7.0, 7.0, 7.0, 7.0, 0]
    assert (got[4]["n"], got[4]["n_outliers"], got[4]["q1"], got[4]["whisker_hi"]) == (0, 0, None, None)
    assert [got[5][k] for k in ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")] == \
        [2, 1.25, 1.5, 1.75, 1.0, 2.0, 0]
    sides = {(r["cls"], r["x"], r["side"]) for r in D.box_outliers_by_class(df, "cls", "x", 1, 5).collect()}
    assert sides == {(1, 100.0, "high"), (2, 100.0, "high")}


def test_class_range_filter(spark):
    df = spark.createDataFrame([(1.0,), (2.5,), (3.0,), (None,)], "c double")
    assert sorted(r[0] for r in D.filter_class_range(df, "c", 1, 3).collect()) == [1.0, 3.0]
    with pytest.raises(ValueError):
        D.filter_class_range(df, "c", 3, 1)


def test_range_filter_reaches_the_scan(spark, sf001):
    from cohortscope.sources import read_table
    df = D.filter_class_range(read_table(spark, sf001, "survey_responses"), "health", 2, 4)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(health), GreaterThanOrEqual(health,2), LessThanOrEqual(health,4)]" in plan


def test_split_path_equals_one_window_on_a_hot_class(spark):
    from pyspark.sql import functions as F
    # One class holds most rows, with (nearly) all values distinct.
    df = spark.range(0, 60000).select(
        F.when(F.col("id") % 10 < 7, 1).otherwise((F.col("id") % 5).cast("int")).alias("cls"),
        (F.sin(F.col("id")) * 100 + F.col("id") % 7).alias("x"))
    one = {r["cls"]: r for r in D.box_stats(df, "cls", "x").collect()}
    split = {r["cls"]: r for r in D.box_stats(df, "cls", "x", buckets=16).collect()}
    assert set(one) == set(split)
    for cls in one:
        for k in ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"):
            assert one[cls][k] == pytest.approx(split[cls][k]), (cls, k)
