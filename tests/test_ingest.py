"""Cleaning, CSV parsing and merging against their reference SQL, plus job behaviour."""

import os

import pytest
from pyspark.sql import functions as F

from cohortscope.plans import merge as M
from cohortscope.plans import survey_cleaning as C
from cohortscope.plans import uploads as U
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (C.clean_survey_responses_from_tables, C.CLEAN_SURVEY_RESPONSES_SQL),
    (C.survey_validation_report_from_tables, C.SURVEY_VALIDATION_REPORT_SQL),
    (U.parse_survey_uploads_from_tables, U.PARSE_SURVEY_UPLOADS_SQL),
    (U.upload_file_report_from_tables, U.UPLOAD_FILE_REPORT_SQL),
    (M.merge_survey_sources_from_tables, M.MERGE_SURVEY_SOURCES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    base = data_dir(scale)
    assert_same_rows(fn(spark, base), duck(base), sql)


def test_cleaning_job_is_rerunnable(spark, sf001, tmp_path):
    first = C.run_clean_survey_responses(spark, sf001, str(tmp_path / "a"))
    again = C.run_clean_survey_responses(spark, sf001, str(tmp_path / "a"))
    a = spark.read.parquet(first["clean"])
    b = spark.read.parquet(again["clean"])
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    q = spark.read.parquet(first["quarantine"])
    assert set(q.columns) >= {"quarantine_reason", "response_id"}


def test_unknown_school_goes_to_quarantine(spark, sf001, tmp_path):
    from cohortscope.sources import read_table
    responses = read_table(spark, sf001, "survey_responses")
    schools = read_table(spark, sf001, "schools")
    hot = responses.groupBy("school_code").count().orderBy(F.desc("count")).first()["school_code"]
    fewer = schools.where(F.col("school_code") != hot.strip().upper())
    quarantined = C.quarantined_survey_responses(responses, fewer)
    assert quarantined.count() > 0
    assert quarantined.select("quarantine_reason").distinct().collect()[0][0] == "unknown school"
    clean = C.clean_survey_responses(responses, fewer)
    assert clean.where(F.col("school_code") == hot.strip().upper()).count() == 0


def test_cleaning_job_quarantines_the_latest_forms_of_unknown_schools(spark, odd, tmp_path):
    """Some students have forms of known and of unknown schools in one wave."""
    from cohortscope.sources import read_table
    responses = read_table(spark, odd, "survey_responses")
    moved = responses.withColumn("school_code", F.lit("elsewhere")).withColumn(
        "submitted_at", F.expr("submitted_at + make_interval(0, 0, 0, if(response_id % 2 = 0, 1, -1))"))
    responses = responses.unionByName(moved.where("response_id % 5 < 2"))
    schools = read_table(spark, odd, "schools").where("school_code is not null")
    responses.write.parquet(str(tmp_path / "survey_responses.parquet"))
    schools.write.parquet(str(tmp_path / "schools.parquet"))
    paths = C.run_clean_survey_responses(spark, str(tmp_path), str(tmp_path / "out"))
    for name, want in (("clean", C.clean_survey_responses(responses, schools)),
                       ("quarantine", C.quarantined_survey_responses(responses, schools))):
        found = spark.read.parquet(paths[name])
        assert found.columns == want.columns and found.count() == want.count() > 0
        assert found.exceptAll(want).isEmpty()


def test_upload_parsing_edge_lines(spark):
    # Made-up upload lines for the test: a BOM header, CR endings, quotes, bad fields.
    from cohortscope.functions.csv_fields import HEADER_LINE
    good = "ST000000001;2;2025-01-02 03:04:05;\" f \";16;u;GT3;T;2;x;teacher;other;home;mother;1;2;0;no;YES;no;yes;yes;yes;no;4;3;2;1;1;3;2,5"
    rows = [
        (1, 1, "a.csv", "sc0001 ", "﻿" + HEADER_LINE + "\r"),
        (1, 2, "a.csv", "sc0001 ", good + "\r"),
        (1, 3, "a.csv", "sc0001 ", "ST1;9;2025-01-02 03:04:05" + ";1" * 28),
        (1, 4, "a.csv", "sc0001 ", "ST1;2;2025-01-02" + ";1" * 28),
        (1, 5, "a.csv", "sc0001 ", "ST1,2,2025-01-02 03:04:05"),
        (1, 6, "a.csv", "sc0001 ", ""),
    ]
    df = spark.createDataFrame(
        [(a, b, c, d, __import__("datetime").datetime(2025, 2, 1), e) for a, b, c, d, e in rows],
        "upload_id long, line_no int, file_name string, school_code string, uploaded_at timestamp, line string")
    parsed = U.parse_survey_uploads(df).collect()
    assert len(parsed) == 1
    r = parsed[0]
    assert (r["student_ref"], r["wave"], r["sex"], r["address"], r["Fedu"], r["famsup"], r["absences"],
            r["school_code"]) == ("ST000000001", 2, "F", "U", None, "yes", None, "SC0001")
    assert str(r["submitted_at"]) == "2025-01-02 03:04:05"
    report = U.upload_file_report(df).collect()[0]
    assert (report["lines"], report["records"], report["rejected"], report["skipped"]) == (6, 1, 3, 2)
    reasons = {x["line_no"]: x["reason"] for x in U.quarantined_upload_lines(df).collect()}
    assert reasons == {3: "invalid wave", 4: "invalid submitted_at", 5: "wrong field count"}


def test_resent_files_add_no_rows(spark, sf001):
    from cohortscope.sources import read_table
    uploads = read_table(spark, sf001, "survey_uploads")
    once = U.parse_survey_uploads(uploads)
    twice = U.parse_survey_uploads(uploads.unionByName(
        uploads.withColumn("upload_id", F.col("upload_id") + 10**9)
               .withColumn("uploaded_at", F.col("uploaded_at") + F.expr("INTERVAL 3 DAYS"))))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_store_upsert_is_idempotent_and_keeps_newer(spark, sf001, tmp_path):
    from collections import Counter

    from cohortscope.operators.store import upsert_latest
    store = str(tmp_path / "store")

    def snapshot():
        return Counter(tuple(r) for r in M.stored_survey(spark, store).collect())

    M.upsert_survey_store(spark, sf001, store)
    first = snapshot()
    M.upsert_survey_store(spark, sf001, store)
    assert snapshot() == first
    # An older copy of every row never replaces the stored one.
    older = (M.stored_survey(spark, store).withColumn("submitted_at", F.col("submitted_at") - F.expr("INTERVAL 1 DAY"))
             .withColumn("Dalc", F.lit(5)))
    upsert_latest(older, store, M.KEY, M.MERGE_ORDER)
    assert snapshot() == first


# Made-up courses whose keys a folder name would change.
COURSES = [("", "a", 1), ("0024", "b", 1), ("24", "c", 1), ("x/y=z", "d", 1), (None, "e", 1)]
COURSE_TYPE = "school_year string, student_ref string, version long"


def test_store_keeps_key_text_and_survives_a_broken_batch(spark, tmp_path):
    import shutil

    from cohortscope.operators import store as S
    path, keys = str(tmp_path / "store"), ["school_year", "student_ref"]
    rows = spark.createDataFrame(COURSES, COURSE_TYPE)

    def stored(**options):
        return sorted(map(tuple, S.read_store(rows, path, keys, ["version"], **options).collect()), key=str)

    assert stored() == []                                   # no store yet
    S.upsert_latest(rows, path, keys, ["version"], batch=0)
    assert stored() == sorted(COURSES, key=str)
    newer = rows.where("student_ref in ('a', 'b')").withColumn("version", F.lit(2).cast("long"))
    S.upsert_latest(newer, path, keys, ["version"], batch=1)
    want = sorted([(y, s, 2 if s in "ab" else v) for y, s, v in COURSES], key=str)
    assert stored() == want
    # A crash while a batch is replaced leaves it half written; the others are whole, and a replay mends it.
    shutil.rmtree(f"{path}/{S.BATCH}=1")
    assert stored() == sorted(COURSES, key=str)
    S.upsert_latest(newer, path, keys, ["version"], batch=1)
    assert stored() == want
    assert stored(before=1) == sorted(COURSES, key=str)
    assert set(stored(wanted=newer)) >= {("", "a", 2), ("0024", "b", 2)}
    S.compact(rows, path, f"{path}-new", keys, ["version"], buckets=3)
    assert sorted(map(tuple, S.read_store(rows, f"{path}-new", keys, ["version"]).collect()), key=str) == want


def test_merged_batches_are_read_instead_of_the_old_ones(spark, tmp_path):
    import shutil

    from cohortscope.operators import store as S
    path, keys, options = str(tmp_path / "store"), ["student", "wave"], {"placed_by": ["student"], "buckets": 5}

    def rows(version):
        return spark.range(60).selectExpr("id div 3 student", "id % 3 wave", f"{version}L version").where(
            f"student % {version} = 0")

    def stored(where=path, **more):
        return sorted(map(tuple, S.read_store(rows(1), where, keys, ["version"], **options, **more).collect()))

    for version in range(1, 6):
        S.upsert_latest(rows(version), path, keys, ["version"], batch=version, **options)
    want, earlier = stored(), stored(before=5)
    S.merge_batches(rows(1), path, keys, ["version"], **options)
    assert S._batches(spark, path) == [-5, 5]  # the newest batch can still be replayed
    for version in range(1, 5):
        shutil.rmtree(f"{path}/{S.BATCH}={version}")
    assert (stored(), stored(before=5)) == (want, earlier)
    student = rows(1).where("student = 4")
    assert {r for r in stored(wanted=student) if r[0] == 4} == {r for r in want if r[0] == 4} != set()
    S.upsert_latest(rows(6), path, keys, ["version"], batch=6, **options)
    S.merge_batches(rows(1), path, keys, ["version"], **options)
    assert S._batches(spark, path) == [-6, 6]
    S.compact(rows(1), path, f"{path}-new", keys, ["version"], **options)
    assert stored(f"{path}-new") == stored() and len(stored(f"{path}-new", wanted=student)) < 60
    assert {r for r in stored(f"{path}-new", wanted=student) if r[0] == 4} == {r for r in want if r[0] == 4}


def test_large_buckets_are_written_by_several_tasks(spark, tmp_path):
    from cohortscope.operators import store as S
    rows = spark.range(200_000, numPartitions=8).selectExpr("id", "uuid() text", "1L version")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        for limit, least, most in (("256k", 9, 200), ("64m", 1, 4)):
            spark.conf.set(size, limit)
            path = str(tmp_path / limit)
            S.upsert_latest(rows, path, ["id"], ["version"], buckets=2)
            files = spark.read.parquet(path).select(F.input_file_name().alias("file")).distinct().count()
            assert least <= files <= most
            assert S.read_store(rows, path, ["id"], ["version"], buckets=2).count() == 200_000
    finally:
        spark.conf.set(size, before)


def test_store_reads_only_the_buckets_of_wanted_keys(spark, sf001, tmp_path):
    from cohortscope.plans import grades as G
    from cohortscope.sources import read_table
    records = read_table(spark, sf001, "grade_records")
    store = G.upsert_course_grades(records, str(tmp_path / "store"))
    few = records.limit(1).select(*G.COURSE_KEY).cache()
    plan = G.stored_course_grades(spark, store, wanted=few)._jdf.queryExecution().executedPlan().toString()
    assert "_bucket IN" in plan.replace("#", " ") or "PartitionFilters: [isnotnull(_bucket" in plan


def test_ties_between_forms_go_to_the_larger_id(spark, sf001, tmp_path):
    from cohortscope.operators.store import upsert_latest
    store = str(tmp_path / "store")
    M.upsert_survey_store(spark, sf001, store)
    row = M.stored_survey(spark, store).where("source = 'form'").limit(1).cache()
    twin = row.withColumn("source_id", F.col("source_id") + 1)
    upsert_latest(twin, store, M.KEY, M.MERGE_ORDER)
    upsert_latest(row, store, M.KEY, M.MERGE_ORDER)
    kept = M.stored_survey(spark, store).join(row.select(*M.KEY), M.KEY).collect()
    assert [r["source_id"] for r in kept] == [twin.first()["source_id"]]


def test_field_forms(spark):
    from cohortscope.functions.csv_fields import field_integer, field_timestamp_utc
    rows = spark.createDataFrame([("5",), ("5\n",), ("5\r",), ("-3",)], "t string")
    assert [r[0] for r in rows.select(field_integer(F.col("t"))).collect()] == [5, None, None, -3]
    times = spark.createDataFrame([("2025-01-02 10:59:59",), ("2025-01-02 10:59:60",)], "t string")
    assert [r[0] is None for r in times.select(field_timestamp_utc(F.col("t"))).collect()] == [False, True]


def test_upload_report_when_most_files_share_a_name(spark):
    # Made-up uploads: ten with one name, of which two arrive first at the same time, and one without a name.
    rows = [(i, 1, "forms.csv", "S1", max(i, 2), "x") for i in range(1, 11)] + [(11, 1, None, "S1", 1, "x")]
    uploads = spark.createDataFrame(rows, "upload_id long, line_no int, file_name string, school_code string, "
                                          "second long, line string").selectExpr("*", "timestamp_seconds(second) uploaded_at")
    got = {r["upload_id"]: r["resent"] for r in U.upload_file_report(uploads).collect()}
    assert got == {i: 1 < i < 11 for i in range(1, 12)}
