"""The training table of forecasts: equal to its SQL, and blind to what arrives later."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortscope.operators.history import known_then
from cohortscope.plans import forecast_history as H
from cohortscope.sources import read_table
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(H.forecast_time_model_table_from_tables(spark, base), duck(base), H.FORECAST_TIME_MODEL_TABLE_SQL)


def test_later_arrivals_change_only_the_final_grade(spark):
    base = data_dir("sf0.001")
    names = ["grade_forecasts", "grade_records", "survey_responses", "survey_uploads", "schools"]
    tables = {name: read_table(spark, base, name) for name in names}
    end = max(tables[name].agg(F.max(at)).first()[0]
              for name, at in (("grade_forecasts", "made_at"), ("grade_records", "recorded_at")))
    # Made-up later rows: every record, form and upload comes again after everything else, with other content.
    later = F.lit(end + timedelta(days=1))
    changed = dict(tables)
    changed["grade_records"] = tables["grade_records"].unionByName(tables["grade_records"].select(
        *[F.col(c) for c in tables["grade_records"].columns if c not in ("record_id", "recorded_at", "G1", "G2", "G3")],
        (F.col("record_id") + 10 ** 9).alias("record_id"), later.alias("recorded_at"),
        *[F.lit(7).alias(g) for g in ("G1", "G2", "G3")]))
    changed["survey_responses"] = tables["survey_responses"].unionByName(
        tables["survey_responses"].withColumn("response_id", F.col("response_id") + 10 ** 9)
        .withColumn("submitted_at", later).withColumn("received_at", later).withColumn("Walc", F.lit(5)))
    changed["survey_uploads"] = tables["survey_uploads"].unionByName(
        tables["survey_uploads"].withColumn("upload_id", F.col("upload_id") + 10 ** 9).withColumn("uploaded_at", later)
        .withColumn("line", F.regexp_replace("line", "20(\\d\\d)-", "2030-")))
    before, after = (H.forecast_time_model_table(*(source[name] for name in names)).orderBy("forecast_id").collect()
                     for source in (tables, changed))
    assert len(before) == tables["grade_forecasts"].count() == len(after)
    for old, new in zip(before, after):
        assert old[:-1] == new[:-1]
    assert {r["final_grade"] for r in after if r["final_grade"] is not None} == {7}
    assert {r["final_grade"] for r in before} != {7}


def test_facts_count_from_their_own_time_on(spark):
    day = lambda n: datetime(2025, 1, n)
    asked = spark.createDataFrame([("a", 1, day(1)), ("a", 2, day(3)), ("a", 3, day(9)), ("b", 4, day(9)), (" a", 5, day(9))],
                                  "key string, id int, at timestamp")
    facts = spark.createDataFrame([("a", day(3), 5, "first"), ("a", day(4), 9, "best"), ("a", day(5), 7, "later"),
                                   ("b", day(10), 1, "late")], "key string, since timestamp, rank int, name string")
    found = known_then(asked, facts, ["key"], "at", "since", {"fact": F.struct("rank", "name")})
    assert {r["id"]: r["fact"] and r["fact"]["name"] for r in found.collect()} == {
        1: None, 2: "first", 3: "best", 4: None, 5: None}
