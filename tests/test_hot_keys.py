"""One form repeated until it is a third of all rows: results stay exact."""

from pyspark.sql import functions as F

from cohortscope.plans import analyses as A
from cohortscope.plans import survey_cleaning as C
from cohortscope.sources import read_table


def _with_hot_copies(spark, base):
    # Extra deliveries of one form, made up for the test until they are a third of all rows.
    responses = read_table(spark, base, "survey_responses")
    n = responses.count()
    one = responses.orderBy("response_id").limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("__copy")).drop("__copy")
    return responses, responses.unionByName(copies), n // 2


def test_repeated_form_changes_no_analysis(spark, sf001):
    plain, hot, extra = _with_hot_copies(spark, sf001)
    assert hot.count() == plain.count() + extra and 3 * extra >= hot.count() - 2
    for fn in (A.alcohol_by_sex, A.absences_by_health, A.alcohol_by_parent_education):
        a = {tuple(r) for r in fn(plain).collect()}
        b = {tuple(r) for r in fn(hot).collect()}
        assert a == b


def test_repeated_form_is_counted_as_repeated_delivery(spark, sf001):
    schools = read_table(spark, sf001, "schools")
    plain, hot, extra = _with_hot_copies(spark, sf001)
    before = {(r[0], r[1]): r[2] for r in C.survey_validation_report(plain, schools).collect()}
    after = {(r[0], r[1]): r[2] for r in C.survey_validation_report(hot, schools).collect()}
    assert after[("*", "repeated_delivery")] == before.get(("*", "repeated_delivery"), 0) + extra
    assert {k: v for k, v in after.items() if k[0] != "*"} == {k: v for k, v in before.items() if k[0] != "*"}
