"""Monitoring reports, raw profiles and approximate statistics."""

import math

import pytest

from cohortscope.plans import approximate as AP
from cohortscope.plans import monitoring as MN
from cohortscope.plans import profiles as PR
from cohortscope.plans.sql_text import CURRENT_FORMS
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (MN.alcohol_transitions_from_tables, MN.ALCOHOL_TRANSITIONS_SQL),
    (MN.wave_trend_from_tables, MN.WAVE_TREND_SQL),
    (MN.responses_by_school_wave_from_tables, MN.RESPONSES_BY_SCHOOL_WAVE_SQL),
    (MN.arrival_lateness_report_from_tables, MN.ARRIVAL_LATENESS_REPORT_SQL),
    (MN.student_alcohol_profile_from_tables, MN.STUDENT_ALCOHOL_PROFILE_SQL),
    (MN.school_response_coverage_from_tables, MN.SCHOOL_RESPONSE_COVERAGE_SQL),
    (MN.mean_grade_by_alcohol_from_tables, MN.MEAN_GRADE_BY_ALCOHOL_SQL),
    (MN.grade_box_by_dalc_from_tables, MN.GRADE_BOX_BY_DALC_SQL),
    (MN.grade_by_parent_education_from_tables, MN.GRADE_BY_PARENT_EDUCATION_SQL),
    (MN.dropout_by_alcohol_from_tables, MN.DROPOUT_BY_ALCOHOL_SQL),
    (PR.raw_sex_spellings, PR.RAW_SEX_SPELLINGS_SQL),
    (PR.raw_forms_by_school_wave, PR.RAW_FORMS_BY_SCHOOL_WAVE_SQL),
    (PR.raw_mean_absences_by_school, PR.RAW_MEAN_ABSENCES_BY_SCHOOL_SQL),
    (PR.raw_levels_by_sex, PR.RAW_LEVELS_BY_SEX_SQL),
    (PR.raw_absences_box_by_wave, PR.RAW_ABSENCES_BOX_BY_WAVE_SQL),
    (PR.raw_absence_outliers_by_wave, PR.RAW_ABSENCE_OUTLIERS_BY_WAVE_SQL),
    (PR.raw_model_projection, PR.RAW_MODEL_PROJECTION_SQL),
    (PR.raw_forms_in_health_range, PR.RAW_FORMS_IN_HEALTH_RANGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    base = data_dir(scale)
    assert_same_rows(fn(spark, base), duck(base), sql)


def _within(value, values, p):
    n = len(values)
    lo = max(0, min(n - 1, math.floor((p - 0.01) * (n - 1))))
    hi = max(0, min(n - 1, math.ceil((p + 0.01) * (n - 1))))
    return values[lo] <= value <= values[hi]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_percentiles_by_school_within_rank_error(spark, scale):
    base = data_dir(scale)
    exact = dict(duck(base).execute(f"""WITH {CURRENT_FORMS}
        SELECT upper(trim(school_code)), list(CAST(absences AS DOUBLE) ORDER BY absences)
        FROM cur WHERE absences BETWEEN 0 AND 300 GROUP BY 1""").fetchall())
    rows = AP.approx_absence_percentiles_by_school_from_tables(spark, base).collect()
    assert {r["school_code"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["school_code"]]
        assert r["n"] == len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within(r[name], values, p), (r, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_box_stats_follow_from_quartiles(spark, scale):
    base = data_dir(scale)
    exact = dict(duck(base).execute(f"""WITH {CURRENT_FORMS}
        SELECT health, list(CAST(absences AS DOUBLE) ORDER BY absences)
        FROM cur WHERE health BETWEEN 1 AND 5 AND absences IS NOT NULL GROUP BY 1""").fetchall())
    rows = AP.approx_box_stats_by_class_from_tables(spark, base).collect()
    assert [r["health"] for r in sorted(rows, key=lambda r: r["health"])] == [1, 2, 3, 4, 5]
    for r in rows:
        values = exact.get(r["health"], [])
        assert r["n"] == len(values)
        if not values:
            assert r["n_outliers"] == 0 and r["q1"] is None
            continue
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _within(r[name], values, p)
        iqr = r["q3"] - r["q1"]
        lo, hi = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        inside = [v for v in values if lo <= v <= hi]
        assert r["n_outliers"] == len(values) - len(inside)
        assert r["whisker_lo"] == min(r["q1"], min(inside)) and r["whisker_hi"] == max(r["q3"], max(inside))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_students_within_bound(spark, scale):
    base = data_dir(scale)
    exact = dict(duck(base).execute("""SELECT upper(trim(school_code)), count(DISTINCT student_ref)
        FROM survey_responses GROUP BY 1""").fetchall())
    rows = AP.approx_distinct_students_by_school_from_tables(spark, base).collect()
    assert {r["school_code"] for r in rows} == set(exact)
    for r in rows:
        true = exact[r["school_code"]]
        assert abs(r["n_students"] - true) <= max(0.1 * true, 2)


def test_transitions_sum_to_forms_minus_students(spark, sf001):
    from cohortscope.plans.merge import merged_survey_from_tables
    merged = merged_survey_from_tables(spark, sf001)
    forms, students = merged.count(), merged.select("student_ref").distinct().count()
    sums = {r[0]: r[1] for r in MN.alcohol_transitions_from_tables(spark, sf001).groupBy("measure").sum("n").collect()}
    assert sums == {"Dalc": forms - students, "Walc": forms - students}


def test_outliers_count_matches_box(spark, sf001):
    box = {r["wave"]: r["n_outliers"] for r in PR.raw_absences_box_by_wave(spark, sf001).collect()}
    out = {r["wave"]: r["count"] for r in PR.raw_absence_outliers_by_wave(spark, sf001).groupBy("wave").count().collect()}
    assert all(box[w] == out.get(w, 0) for w in box)
    assert box[7] == 0
