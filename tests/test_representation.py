"""Response weights, intervals of means, calibrated forecasts and the anonymous release."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortscope.plans import calibration as C
from cohortscope.plans import release as A
from cohortscope.plans import representation as R
from cohortscope.plans.merge import merged_survey_from_tables
from cohortscope.sources import read_table
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weights_add_up_to_all_students(spark, scale):
    base = data_dir(scale)
    found = R.response_weights_from_tables(spark, base).toPandas()
    students = R.graded_students(read_table(spark, base, "grade_records"), read_table(spark, base, "schools")).toPandas()
    forms = merged_survey_from_tables(spark, base).select("wave", "student_ref").toPandas()
    assert not found.duplicated(["wave", "student_ref"]).any() and found["weight"].notna().any()
    for wave, rows in found.groupby("wave"):
        year = students[students["school_year"] == ("2024/25" if wave <= 3 else "2025/26")]
        assert set(rows["student_ref"]) == set(year["student_ref"]) & set(forms[forms["wave"] == wave]["student_ref"])
        if rows["weight"].isna().any():
            assert rows["weight"].isna().all()
            continue
        year = year[year["district"].fillna("?").isin(rows["district"].fillna("?"))]
        for by in ("district", "failed"):
            sums = rows.fillna({"district": "?"}).groupby(by)["weight"].sum()
            counts = year.fillna({"district": "?"}).groupby(by).size()
            assert np.allclose(sums, counts.reindex(sums.index), rtol=1e-9) and set(sums.index) == set(counts.index)
        odds = rows.groupby(["district", "failed"], dropna=False)["weight"].agg(["min", "max"])
        assert np.allclose(odds["min"], odds["max"])
        both = odds["min"].unstack("failed").dropna()
        assert np.allclose(both[True] / both[False], (both[True] / both[False]).iloc[0])  # a product of two factors


@pytest.mark.parametrize("cells, solvable", [
    ([(5, 5, 100, 30), (8, 2, 50, 10)], True), ([(5, 0, 100, 0), (0, 2, 50, 50)], True), ([(5, 0, 100, 10)], False),
    ([(5, 0, 100, 0)], True), ([(0, 3, 100, 40), (5, 5, 10, 5)], False), ([(1, 9, 1000, 1), (9, 1, 9, 8)], True)])
def test_weights_equal_repeated_fitting(cells, solvable):
    data = pd.DataFrame(cells, columns=["passed", "failed", "students", "students_failed"]).assign(wave=1, district="D")
    found = R.fit_weights(data)
    assert found["of_passed"].notna().all() == solvable
    if solvable:
        held, weight = data[["passed", "failed"]].to_numpy(float), np.ones((len(data), 2))
        wanted = np.array([(data["students"] - data["students_failed"]).sum(), data["students_failed"].sum()])
        for _ in range(20_000):
            weight *= (data["students"].to_numpy() / (held * weight).sum(axis=1))[:, None]
            weight *= wanted / np.maximum((held * weight).sum(axis=0), 1e-300)
        ours = found[["of_passed", "of_failed"]].to_numpy()
        assert np.allclose(ours[held > 0], weight[held > 0], rtol=1e-6)


def test_intervals_agree_with_drawing_students(spark):
    base = data_dir("sf0.01")
    found = R.survey_mean_intervals_from_tables(spark, base).toPandas()
    assert not found.duplicated(["district", "measure"]).any()
    schools = read_table(spark, base, "schools").select("school_code", "district")
    forms = merged_survey_from_tables(spark, base).join(schools, "school_code", "left").toPandas()
    random, checked = np.random.default_rng(1), 0
    for r in found.itertuples():
        own = forms[forms["district"].fillna("?") == (r.district or "?")].dropna(subset=[r.measure])
        per_student = own.groupby("student_ref")[r.measure].agg(["sum", "count"]).to_numpy()
        assert (r.n_forms, r.n_students) == (len(own), len(per_student))
        assert abs(r.mean - own[r.measure].mean()) < 1e-9 and r.low <= r.mean <= r.high
        if r.n_students >= 100 and checked < 12:
            drawn = per_student[random.integers(0, len(per_student), (4000, len(per_student)))].sum(axis=1)
            low, high = np.quantile(drawn[:, 0] / drawn[:, 1], [0.025, 0.975])
            assert max(abs(low - r.low), abs(high - r.high)) < 0.1 * (high - low)
            checked += 1
    assert checked > 3
    one = spark.createDataFrame([("S", "a", 1, 2, None), ("S", "a", 2, 3, None)],
                                "school_code string, student_ref string, Dalc int, Walc int, absences int")
    single = R.survey_mean_intervals(one, spark.createDataFrame([], "school_code string, district string")).collect()
    assert {(r["measure"], r["low"], r["mean"], r["high"]) for r in single} == {("Dalc", 1.5, 1.5, 1.5), ("Walc", 2.5, 2.5, 2.5)}


def test_calibration_never_falls_and_helps(spark):
    base = data_dir("sf0.01")
    forecasts, grades = read_table(spark, base, "grade_forecasts"), read_table(spark, base, "grade_records")
    found = C.forecast_calibration(forecasts, grades).toPandas()
    known = found.dropna(subset=["G3"])
    assert found["calibrated_grade"].notna().all() and set(found["school_year"]) == {"2025/26"}
    for _, rows in found.groupby("subject"):
        assert rows.sort_values("forecast_grade")["calibrated_grade"].diff().min() >= -1e-9
    error = {c: ((known[c] - known["G3"]) ** 2).mean() for c in ("forecast_grade", "calibrated_grade")}
    assert error["calibrated_grade"] < error["forecast_grade"]
    later = grades.withColumn("G3", F.when(F.col("school_year") == "2024/25", F.col("G3")).otherwise(F.lit(3)))
    again = C.forecast_calibration(forecasts, later).toPandas()
    key = ["student_ref", "subject"]
    assert found.sort_values(key)["calibrated_grade"].tolist() == again.sort_values(key)["calibrated_grade"].tolist()


def test_calibration_of_few_courses(spark):
    # Made-up forecasts: 8 led to 12 and 10 to 6 and 8, so both are corrected to the common mean.
    learned = [("a", 8.0, 12), ("b", 10.0, 6), ("c", 10.0, 8), ("d", 14.0, 15)]
    asked = [("e", 3.0, None), ("f", 9.0, 5), ("g", 12.0, None), ("h", 20.0, None), ("i", float("nan"), 1)]
    rows = [(s, y, "mathematics", f, g) for y, part in (("2024/25", learned), ("2025/26", asked)) for s, f, g in part]
    rows.append(("j", "2025/26", "language", 9.0, None))
    data = spark.createDataFrame(rows, "student_ref string, school_year string, subject string, forecast_grade double, G3 int")
    forecasts = data.selectExpr("*", "1L forecast_id", "0 forecast_band", "'teacher' made_by", "timestamp'2025-01-01' made_at")
    grades = data.selectExpr("*", "'S' school_code", "1 G1", "1 G2", "'final' record_kind", "1L record_id",
                             "timestamp'2025-01-01' recorded_at")
    found = {r["student_ref"]: r["calibrated_grade"] for r in C.forecast_calibration(forecasts, grades).collect()}
    mean = (12 + 6 + 8) / 3
    assert found == pytest.approx({"e": mean, "f": mean, "g": (mean + 15) / 2, "h": 15.0, "j": None})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_matches_reference_sql(spark, scale):
    base = data_dir(scale)
    found = A.anonymous_survey_release_from_tables(spark, base)
    assert_same_rows(found, duck(base), A.ANONYMOUS_SURVEY_RELEASE_SQL)
    assert found.groupBy(*A.TRAITS).count().where("count < 5").count() == 0
