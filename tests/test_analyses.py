"""Named survey analyses against their reference SQL, plus laws and the one-pass suite."""

import pytest
from pyspark.sql import functions as F

from cohortscope.plans import analyses as A
from tests.conftest import assert_same_rows, duck

CASES = [
    (A.alcohol_by_sex_from_tables, A.ALCOHOL_BY_SEX_SQL),
    (A.alcohol_workday_vs_weekend_from_tables, A.ALCOHOL_WORKDAY_VS_WEEKEND_SQL),
    (A.alcohol_by_freetime_from_tables, A.ALCOHOL_BY_FREETIME_SQL),
    (A.alcohol_by_health_from_tables, A.ALCOHOL_BY_HEALTH_SQL),
    (A.alcohol_by_relationship_from_tables, A.ALCOHOL_BY_RELATIONSHIP_SQL),
    (A.alcohol_by_parent_education_from_tables, A.ALCOHOL_BY_PARENT_EDUCATION_SQL),
    (A.absences_by_class_from_tables, A.ABSENCES_BY_CLASS_SQL),
    (A.absences_by_health_from_tables, A.ABSENCES_BY_HEALTH_SQL),
    (A.absences_by_failures_from_tables, A.ABSENCES_BY_FAILURES_SQL),
    (A.alcohol_by_district_from_tables, A.ALCOHOL_BY_DISTRICT_SQL),
    (A.absences_box_by_school_from_tables, A.ABSENCES_BOX_BY_SCHOOL_SQL),
    (A.absences_box_by_district_from_tables, A.ABSENCES_BOX_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    from tests.conftest import data_dir
    base = data_dir(scale)
    assert_same_rows(fn(spark, base), duck(base), sql)


def test_counts_sum_to_current_forms(spark, sf001):
    from cohortscope.operators.latest import current_forms
    from cohortscope.sources import read_table
    n = current_forms(read_table(spark, sf001, "survey_responses")).count()
    sums = A.alcohol_by_sex_from_tables(spark, sf001).groupBy("measure").agg(F.sum("n").alias("s")).collect()
    assert {r["measure"]: r["s"] for r in sums} == {"Dalc": n, "Walc": n}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suite_matches_individual_analyses(spark, scale, tmp_path):
    from tests.conftest import data_dir
    from cohortscope.sources import read_table
    sf001 = data_dir(scale)
    responses = read_table(spark, sf001, "survey_responses")
    written = A.survey_analysis_suite(spark, responses, str(tmp_path))
    con = duck(sf001)
    for name, sql in [("alcohol_by_sex", A.ALCOHOL_BY_SEX_SQL),
                      ("alcohol_workday_vs_weekend", A.ALCOHOL_WORKDAY_VS_WEEKEND_SQL),
                      ("alcohol_by_freetime", A.ALCOHOL_BY_FREETIME_SQL),
                      ("alcohol_by_health", A.ALCOHOL_BY_HEALTH_SQL),
                      ("alcohol_by_relationship", A.ALCOHOL_BY_RELATIONSHIP_SQL),
                      ("alcohol_by_parent_education", A.ALCOHOL_BY_PARENT_EDUCATION_SQL),
                      ("absences_by_class", A.ABSENCES_BY_CLASS_SQL),
                      ("absences_by_health", A.ABSENCES_BY_HEALTH_SQL)]:
        assert_same_rows(spark.read.parquet(written[name]), con, sql)


def test_current_forms_scan_once_and_no_python(spark, sf001):
    plan = A.alcohol_by_sex_from_tables(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan parquet") == 1
