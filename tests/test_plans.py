"""Physical-plan properties the jobs rely on at scale."""

from cohortscope.operators.latest import current_forms
from cohortscope.plans import analyses as A
from cohortscope.plans import grades as G
from cohortscope.sources import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_form_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(current_forms(read_table(spark, sf001, "survey_responses")))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    # The partial limit sits below the exchange: it is printed after it.
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def _formatted(df):
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_analyses_read_only_their_columns(spark, sf001):
    plan = _formatted(A.alcohol_by_sex_from_tables(spark, sf001))
    line = next(x for x in plan.splitlines() if x.startswith("ReadSchema: struct<"))
    read = line[len("ReadSchema: struct<"):-1]
    assert {part.split(":")[0] for part in read.split(",")} == {
        "response_id", "student_ref", "wave", "submitted_at", "sex", "Dalc", "Walc"}


def test_grade_forecast_join_reuses_window_partitioning(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(G.forecast_accuracy_from_tables(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # One exchange per side (the latest-per-course windows) and one for the final aggregate:
    # the sort-merge join itself needs no extra shuffle.
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_no_python_in_descriptive_plans(spark, sf001):
    for fn in (A.alcohol_by_parent_education_from_tables, A.absences_box_by_school_from_tables,
               G.course_grade_summary_from_tables):
        plan = _plan(fn(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan
