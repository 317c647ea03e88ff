"""Frequency tables and grouped means: golden NULL cases and plan shape."""

from cohortscope.operators import frequencies as FQ


def test_null_keys_and_values(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", None), (None, 5)], "k string, v int")
    assert {r["k"]: r["n"] for r in FQ.count_by_level(df, "k").collect()} == {"a": 3, None: 1}
    assert {r["k"]: r["mean"] for r in FQ.mean_by_group(df, "k", "v").collect()} == {"a": 2.0, None: 5.0}
    pairs = {(r["k"], r["v"]): r["n"] for r in FQ.count_by_pair(df, "k", "v").collect()}
    assert pairs == {("a", 1): 1, ("a", 3): 1, ("a", None): 1, (None, 5): 1}


def test_mean_over_all_null_group_is_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "k string, v int")
    assert FQ.mean_by_group(df, "k", "v").collect()[0]["mean"] is None


def test_compare_measures_scans_once(spark, sf001):
    from cohortscope.sources import read_table
    df = FQ.compare_measures(read_table(spark, sf001, "survey_responses"), ["Dalc", "Walc", "freetime"], ["sex"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan
    assert "ReadSchema: struct<sex:string,freetime:int,Dalc:int,Walc:int>" in plan


def test_counts_with_group_mean(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", None), ("y", None)], "g string, v int")
    rows = {(r["g"], r["v"]): (r["n"], r["m"]) for r in FQ.counts_with_group_mean(df, ["g"], "v", "m").collect()}
    assert rows == {("x", 1): (1, 1.5), ("x", 2): (1, 1.5), ("x", None): (1, 1.5), ("y", None): (1, None)}
