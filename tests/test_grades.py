"""Course grades, forecasts and evaluation metrics."""

import pytest
from pyspark.sql import functions as F

from cohortscope.operators import metrics as MT
from cohortscope.plans import grades as G
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (G.upsert_grade_records_from_tables, G.UPSERT_GRADE_RECORDS_SQL),
    (G.latest_grade_forecasts_from_tables, G.LATEST_GRADE_FORECASTS_SQL),
    (G.forecast_accuracy_from_tables, G.FORECAST_ACCURACY_SQL),
    (G.forecast_band_report_from_tables, G.FORECAST_BAND_REPORT_SQL),
    (G.forecast_band_summary_from_tables, G.FORECAST_BAND_SUMMARY_SQL),
    (G.course_grade_summary_from_tables, G.COURSE_GRADE_SUMMARY_SQL),
    (G.forecast_bias_by_author_from_tables, G.FORECAST_BIAS_BY_AUTHOR_SQL),
    (G.grade_change_report_from_tables, G.GRADE_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    base = data_dir(scale)
    assert_same_rows(fn(spark, base), duck(base), sql)


def test_regression_metrics_golden(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0), (6, 3.0)], "label int, prediction double")
    r = MT.regression_metrics(df, "label").collect()[0]
    assert r["n"] == 4 and r["mse"] == pytest.approx(3.5) and r["rmse"] == pytest.approx(1.870829, abs=1e-6)
    assert r["mae"] == pytest.approx(1.5) and r["r2"] == pytest.approx(0.0, abs=1e-12)


def test_regression_metrics_constant_and_empty(spark):
    const = spark.createDataFrame([(3, 2.0), (3, 4.0)], "label int, prediction double")
    assert MT.regression_metrics(const, "label").collect()[0]["r2"] is None
    empty = const.where(F.lit(False))
    r = MT.regression_metrics(empty, "label").collect()[0]
    assert r["n"] == 0 and r["mse"] is None and r["rmse"] is None and r["r2"] is None


def test_regression_metrics_match_mllib(spark, sf001):
    from pyspark.ml.evaluation import RegressionEvaluator
    df = G.course_grades_from_tables(spark, sf001).where("G2 IS NOT NULL AND G3 IS NOT NULL") \
        .select(F.col("G3").cast("double").alias("label"), F.col("G2").cast("double").alias("prediction"))
    ours = MT.regression_metrics(df, "label").collect()[0]
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    assert ours["rmse"] == pytest.approx(ev.setMetricName("rmse").evaluate(df), rel=1e-9)
    assert ours["mae"] == pytest.approx(ev.setMetricName("mae").evaluate(df), rel=1e-9)
    assert ours["r2"] == pytest.approx(ev.setMetricName("r2").evaluate(df), rel=1e-9)


def test_classification_report_golden(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.0), (0, 1.0), (1, 1.0), (1, 3.0), (2, 1.0)],
                               "label int, prediction double")
    rep = {r["label"]: r for r in MT.classification_report(df, "label").collect()}
    assert set(rep) == {0, 1, 2, 3}
    assert (rep[0]["precision"], rep[0]["recall"], rep[0]["f1"], rep[0]["support"]) == pytest.approx((1.0, 2 / 3, 0.8, 3))
    assert (rep[1]["precision"], rep[1]["recall"], rep[1]["f1"]) == pytest.approx((1 / 3, 0.5, 0.4))
    assert (rep[2]["precision"], rep[2]["f1"], rep[2]["support"]) == (0.0, 0.0, 1)
    assert (rep[3]["precision"], rep[3]["recall"], rep[3]["support"]) == (0.0, 0.0, 0)
    summ = {r["average"]: r for r in MT.classification_summary(df, "label").collect()}
    assert summ["macro"]["precision"] == pytest.approx(1 / 3) and summ["macro"]["recall"] == pytest.approx(0.291667, abs=1e-6)
    assert summ["macro"]["f1"] == pytest.approx(0.3)
    assert summ["weighted"]["precision"] == pytest.approx(0.611111, abs=1e-6)
    assert summ["weighted"]["recall"] == pytest.approx(0.5) and summ["weighted"]["f1"] == pytest.approx(0.533333, abs=1e-6)
    assert summ["macro"]["accuracy"] == 0.5 and summ["weighted"]["support"] == 6


def test_weighted_recall_is_accuracy(spark, sf001):
    from cohortscope.operators.latest import current_forms
    from cohortscope.sources import read_table
    forms = current_forms(read_table(spark, sf001, "survey_responses")).where("Dalc IS NOT NULL AND Walc IS NOT NULL")
    s = {r["average"]: r for r in MT.classification_summary(forms, "Walc", "Dalc").collect()}
    assert s["weighted"]["recall"] == pytest.approx(s["weighted"]["accuracy"], abs=1e-12)


def test_grade_upsert_never_goes_back(spark, sf001, tmp_path):
    from collections import Counter
    from cohortscope.sources import read_table
    store = str(tmp_path / "grades")
    records = read_table(spark, sf001, "grade_records")
    # Apply the feed in two halves, newest half first, then everything again.
    late = records.where(F.col("recorded_at") >= F.lit("2025-06-01").cast("timestamp"))
    early = records.where(F.col("recorded_at") < F.lit("2025-06-01").cast("timestamp"))
    G.upsert_course_grades(late, store)
    G.upsert_course_grades(early, store)
    G.upsert_course_grades(records, store)
    got = Counter(tuple(r) for r in G.stored_course_grades(spark, store).collect())
    want = Counter(tuple(r) for r in G.current_course_grades(records).collect())
    assert got == want


def test_pass_rate_is_null_before_final_grades(spark, sf001):
    from cohortscope.sources import read_table
    records = read_table(spark, sf001, "grade_records").withColumn("G3", F.lit(None).cast("int"))
    rows = G.course_grade_summary(records, read_table(spark, sf001, "schools")).collect()
    assert rows and all(r["pass_rate"] is None for r in rows)


def test_split_keeps_rows_without_a_key(spark):
    from cohortscope.operators.sampling import train_test_split
    train, test = train_test_split(spark.createDataFrame([(None,), (1,), (2,)], "id long"), key="id")
    assert train.count() + test.count() == 3 and test.where("id is null").count() == 1


def test_grade_deciles_within_rank_error(spark, sf001):
    exact = duck(sf001).execute(f"""WITH {G.COURSE_GRADES_CTE}
        SELECT school_year, subject, list(G3 ORDER BY G3) FROM cg WHERE G3 IS NOT NULL GROUP BY ALL""").fetchall()
    rows = {(r["school_year"], r["subject"], r["decile"]): r
            for r in G.approx_grade_quantiles_by_subject_from_tables(spark, sf001).collect()}
    assert len(rows) == 9 * len(exact)
    for year, subject, grades in exact:
        for decile in range(1, 10):
            r = rows[year, subject, decile]
            low, high = (max(0, min(len(grades) - 1, round((decile / 10 + e) * len(grades)))) for e in (-0.02, 0.02))
            assert r["n"] == len(grades) and grades[low] <= r["g3_quantile"] <= grades[high]


def test_a_grade_that_changed_and_changed_back_is_unchanged(spark):
    # Made-up records of three courses: changed back, withdrawn, failed after a pass.
    rows = [(1, "a", 12, 1), (2, "a", 8, 2), (3, "a", 12, 3), (4, "b", 0, 1), (5, "b", 77, 2), (6, "c", 10, 1),
            (7, "c", 9, 2), (8, "d", None, 1)]
    records = spark.createDataFrame(rows, "record_id long, student_ref string, G3 int, day int").selectExpr(
        "*", "'2024/25' school_year", "'Maths' subject", "' s1' school_code", "1 G1", "1 G2", "'final' record_kind",
        "timestamp_seconds(day * 86400) recorded_at")
    assert [tuple(r) for r in G.grade_change_report(records).collect()] == [("S1", "2024/25", 3, 1, 1, 0, 1)]
