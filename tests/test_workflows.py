"""Forest workflows: passthrough vectors, train-only fitting, many categories."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortscope.operators import forests as FO
from cohortscope.sources import read_table


def test_passthrough_workflow_on_period_grades(spark, sf001):
    records = read_table(spark, sf001, "grade_records").where("G1 BETWEEN 0 AND 20 AND G2 BETWEEN 0 AND 20 "
                                                              "AND G3 BETWEEN 0 AND 20")
    rows = records.select("record_id", "G3", array_to_vector(F.array(F.col("G1").cast("double"),
                                                                     F.col("G2").cast("double"))).alias("vec"))
    res = FO.rf_regression_workflow(rows, "G3", ["vec"], prepare=False, key="record_id")
    m = res.metrics.collect()[0]
    assert m["r2"] > 0.5 and m["mse"] == pytest.approx(m["rmse"] ** 2)
    assert res.pipeline is None and res.prediction_preview.count() == 10


def test_train_only_fit_and_unseen_categories(spark):
    rows = [(i, "a" if i % 3 else "b", float(i % 7), float(i % 7 > 3)) for i in range(400)]
    rows += [(1000 + i, "only-in-some-rows", 1.0, 0.0) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, cat string, x double, y double")
    res = FO.rf_regression_workflow(df, "y", ["cat", "x"], ["cat"], key="id", fit_on="train")
    assert res.metrics.collect()[0]["n"] == res.predictions.count()
    with pytest.raises(ValueError):
        FO.rf_regression_workflow(df, "y", ["cat", "x"], ["cat"], fit_on="train")


def test_many_categories_train_when_scaled(spark):
    rows = [(i, f"name-{i % 64:02d}", float((i % 64) // 13)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, name string, y double")
    res = FO.rf_classification_workflow(df, "y", ["name"], ["name"], key="id")
    summary = {r["average"]: r for r in res.summary.collect()}
    assert summary["weighted"]["accuracy"] > 0.5
