"""Streaming jobs: arrival in many files, stops and restarts, replays; equal to the batch jobs."""

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortscope.operators.store import read_store, upsert_latest
from cohortscope.plans import grades as G
from cohortscope.plans import survey_cleaning as C
from cohortscope.plans import uploads as U
from cohortscope.plans.modelling import SURVEY_MODEL_TABLE_SQL
from cohortscope.sources import read_table
from cohortscope.streaming import jobs as J
from tests.conftest import assert_same_rows, data_dir, duck


def _split_files(base, name, order_by, folder, pieces):
    """Write the table as ``pieces`` files in arrival order, with increasing modification times."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    if order_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def staged(tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    return str(src), str(tmp_path / "out")


def _stage(base, name, order_by, folder, pieces, hidden):
    """Split into files, hiding the last ones (renamed out of the pattern) until released."""
    paths = _split_files(base, name, order_by, folder, pieces)
    held = []
    for p in paths[-hidden:]:
        target = p + ".later"
        os.rename(p, target)
        held.append((target, p))
    return held


def _release(held):
    for i, (src, dst) in enumerate(held):
        os.rename(src, dst)
        os.utime(dst, (1_800_000_000 + i, 1_800_000_000 + i))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survey_ingest_with_restart(spark, scale, staged):
    base = data_dir(scale)
    src, out = staged
    held = _stage(base, "survey_responses", "received_at", src, 6, 3)
    schools = read_table(spark, base, "schools")
    J.run_survey_ingest(spark, src, schools, out, max_files_per_trigger=2)
    _release(held)
    J.run_survey_ingest(spark, src, schools, out, max_files_per_trigger=1)
    # A replayed batch (same rows again) changes nothing.
    J.survey_ingest_batch(read_table(spark, base, "survey_responses"), 99, schools,
                          os.path.join(out, "store"), os.path.join(out, "quarantine"))
    want = C.clean_survey_responses(read_table(spark, base, "survey_responses"), schools)
    assert _rows(J.clean_table(spark, out)) == _rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grade_upsert_with_restart(spark, scale, staged):
    sf001 = data_dir(scale)
    src, out = staged
    held = _stage(sf001, "grade_records", None, src, 5, 2)
    J.run_grade_upsert(spark, src, out, max_files_per_trigger=1)
    _release(held)
    J.run_grade_upsert(spark, src, out, max_files_per_trigger=2)
    want = G.current_course_grades(read_table(spark, sf001, "grade_records"))
    assert _rows(J.course_grade_table(spark, out)) == _rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upload_parsing_with_restart(spark, scale, staged):
    sf001 = data_dir(scale)
    src, out = staged
    held = _stage(sf001, "survey_uploads", None, src, 4, 2)
    J.run_upload_parsing(spark, src, out, max_files_per_trigger=1)
    _release(held)
    J.run_upload_parsing(spark, src, out)
    want = U.parse_survey_uploads(read_table(spark, sf001, "survey_uploads"))
    assert _rows(J.parsed_table(spark, out)) == _rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alcohol_counts_with_restart(spark, scale, staged):
    sf001 = data_dir(scale)
    src, out = staged
    held = _stage(sf001, "survey_responses", "received_at", src, 4, 2)
    J.run_alcohol_counts(spark, src, out, max_files_per_trigger=1)
    _release(held)
    J.run_alcohol_counts(spark, src, out, max_files_per_trigger=1)
    got = _rows(spark.read.parquet(os.path.join(out, "result")).select("measure", "level", "n"))
    want = Counter(tuple(r) for r in duck(sf001).execute(J.STREAM_ALCOHOL_COUNTS_SQL).fetchall())
    assert got == want


def test_daily_school_counts_with_restart(spark, sf001, staged):
    src, out = staged
    held = _stage(sf001, "survey_responses", "received_at", src, 4, 2)
    J.run_daily_school_counts(spark, src, out, max_files_per_trigger=1)
    _release(held)
    J.run_daily_school_counts(spark, src, out, max_files_per_trigger=1)
    got = Counter((a, b.replace(tzinfo=None), c) for a, b, c in
                  J.stored_daily_counts(spark, os.path.join(out, "store")).collect())
    want = Counter((a, b.replace(tzinfo=None), c) for a, b, c in
                   duck(sf001).execute(J.STREAM_DAILY_SCHOOL_COUNTS_SQL).fetchall())
    assert got == want


def test_watermarked_counts_drop_only_late_forms(spark, sf001, staged):
    src, out = staged
    _split_files(sf001, "survey_responses", "received_at", src, 6)
    J.run_watermarked_counts(spark, src, out, max_files_per_trigger=1)
    rows = spark.read.parquet(os.path.join(out, "result"))
    exact = Counter({(a, b.replace(tzinfo=None)): c for a, b, c in
                     duck(sf001).execute(J.STREAM_DAILY_SCHOOL_COUNTS_SQL).fetchall()})
    assert rows.count() > 0
    for r in rows.collect():
        key = (r["school_code"], r["window_start"].replace(tzinfo=None))
        assert 0 < r["n"] <= exact[key]


def test_forecast_accuracy_two_streams(spark, sf001, staged):
    src, out = staged
    held = _stage(sf001, "grade_records", None, src, 3, 1)
    held += _stage(sf001, "grade_forecasts", None, src, 3, 1)
    J.run_forecast_accuracy(spark, src, out, max_files_per_trigger=1, merge_every=2)
    _release(held)
    J.run_forecast_accuracy(spark, src, out, max_files_per_trigger=1, merge_every=2)
    got = {(r[0], r[1]): r for r in spark.read.parquet(os.path.join(out, "metrics")).collect()}
    want = {(r[0], r[1]): r for r in G.forecast_accuracy(read_table(spark, sf001, "grade_records"),
                                                         read_table(spark, sf001, "grade_forecasts")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k]["n"] == want[k]["n"]
        for m in ("rmse", "mse", "mae", "r2"):
            assert got[k][m] == pytest.approx(want[k][m], rel=1e-9)


def test_forecast_accuracy_batches_replay_safely(spark, sf001, tmp_path):
    out = str(tmp_path / "fa")
    records = read_table(spark, sf001, "grade_records")
    forecasts = read_table(spark, sf001, "grade_forecasts")
    both = J._tagged(records, "grade", J._GRADE_PART, forecasts).unionByName(
        J._tagged(forecasts, "forecast", J._FORECAST_PART, records))
    first, rest = both.randomSplit([0.5, 0.5], seed=3)
    first, rest = first.cache(), rest.cache()
    J.forecast_accuracy_batch(first, 0, out)
    J.forecast_accuracy_batch(rest, 1, out)
    J.forecast_accuracy_batch(rest, 1, out)      # replay of batch 1
    J.forecast_accuracy_batch(first, 2, out)     # the same rows delivered again
    got = {(r[0], r[1]): r for r in spark.read.parquet(os.path.join(out, "metrics")).collect()}
    want = {(r[0], r[1]): r for r in G.forecast_accuracy(records, forecasts).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k]["n"] == want[k]["n"]
        for m in ("rmse", "mse", "mae", "r2"):
            assert got[k][m] == pytest.approx(want[k][m], rel=1e-9)


def test_watermark_drops_only_late_forms(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    from cohortscope.sources.schemas import SURVEY_RESPONSES
    src = tmp_path / "late"
    src.mkdir()
    day = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

    def form(i, submitted):
        # Made-up minimal forms for the test: only the columns the counts read are filled.
        row = {f.name: None for f in SURVEY_RESPONSES.fields}
        row.update(response_id=i, student_ref=f"ST{i:09d}", school_code="SC0001", wave=1,
                   submitted_at=submitted, received_at=submitted, channel="web")
        return row

    schema = spark.createDataFrame([], SURVEY_RESPONSES).toArrow().schema
    # With deduplication before the aggregation, a row is checked against the previous batch's
    # watermark, so the late form comes two batches after the one that moves the watermark.
    batches = [[form(1, day), form(2, day + dt.timedelta(days=10))],   # moves the watermark to day + 8
               [form(4, day + dt.timedelta(days=10))],                # on time
               [form(3, day + dt.timedelta(days=1))]]                 # 9 days behind: too late
    for k, rows in enumerate(batches):
        path = src / f"survey_responses-{k:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), str(path))
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    J.run_watermarked_counts(spark, str(src), str(tmp_path / "wm"), max_files_per_trigger=1)
    J.run_daily_school_counts(spark, str(src), str(tmp_path / "all"), max_files_per_trigger=1)
    late_day = (day + dt.timedelta(days=1)).replace(hour=0)
    every = {r["window_start"].replace(tzinfo=None): r["n"]
             for r in J.stored_daily_counts(spark, str(tmp_path / "all" / "store")).collect()}
    assert every.get(late_day.replace(tzinfo=None)) == 1
    emitted = {r["window_start"].replace(tzinfo=None): r["n"]
               for r in spark.read.parquet(str(tmp_path / "wm" / "result")).collect()}
    assert late_day.replace(tzinfo=None) not in emitted
    assert emitted.get(day.replace(hour=0, tzinfo=None)) == 1


@pytest.mark.parametrize("job, tables", [
    (J.stream_survey_ingest_from_tables, ["survey_responses", "schools"]),
    (J.stream_grade_upsert_from_tables, ["grade_records"]),
    (J.stream_alcohol_counts_from_tables, ["survey_responses"]),
    (J.stream_daily_school_counts_from_tables, ["survey_responses"]),
    (J.stream_watermarked_counts_from_tables, ["survey_responses"]),
    (J.stream_upload_parsing_from_tables, ["survey_uploads"]),
    (J.stream_forecast_accuracy_from_tables, ["grade_records", "grade_forecasts"]),
    (J.stream_course_model_table_from_tables, ["survey_responses", "survey_uploads", "grade_records", "schools"]),
])
def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path, job, tables):
    empty = tmp_path / "empty"
    for name in tables:
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        half = table.num_rows // 2
        (tmp_path / f"{name}.parquet").mkdir()
        (empty / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(table.slice(0, half), tmp_path / f"{name}.parquet" / "part-0.parquet")
        pq.write_table(table.slice(half), tmp_path / f"{name}.parquet" / "part-1.parquet")
        pq.write_table(table.slice(0, 0), empty / f"{name}.parquet" / "part-0.parquet")

    def rows(base):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, base).collect())

    assert rows(str(tmp_path)) == rows(sf0001)
    assert not rows(str(empty))


def test_course_model_table_across_batches_and_a_restart(spark, sf0001, tmp_path):
    schools = read_table(spark, sf0001, "schools")
    for part in (1, 0):  # later rows first
        for name in J.MODEL_FEEDS:
            table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
            fourth = table.num_rows // 4
            for i in range(part, 4, 2):
                pq.write_table(table.slice(i * fourth, fourth if i < 3 else None), tmp_path / f"{name}-{i}.parquet")
        J.run_course_model_table(spark, str(tmp_path), schools, str(tmp_path / "out"), max_files_per_trigger=1,
                                 merge_every=1)
    assert_same_rows(J.course_model_rows(spark, str(tmp_path / "out")), duck(sf0001), SURVEY_MODEL_TABLE_SQL)
    assert any("=-" in name for name in os.listdir(tmp_path / "out" / "forms"))  # batches were merged on the way


def test_course_model_stores_hold_what_the_table_needs(spark, sf0001, tmp_path):
    J.run_course_model_table(spark, sf0001, read_table(spark, sf0001, "schools"), str(tmp_path))
    stored = {name: set(spark.read.parquet(str(tmp_path / name)).columns) for name in ("forms", "uploads", "grades")}
    assert {"Walc", "submitted_at"} <= stored["forms"] & stored["uploads"] and "G3" in stored["grades"]
    assert not {"guardian", "reason", "channel", "record_kind"} & set().union(*stored.values())


def test_a_store_of_one_batch_is_read_without_a_shuffle(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 1, 6), ("a", 2, 1), ("b", 1, 2)], "k string, part int, at int")
    path = str(tmp_path / "store")
    upsert_latest(rows, path, ["k", "part"], ["at"], batch=0)
    once = read_store(rows, path, ["k", "part"], ["at"])
    assert "Exchange" not in once._jdf.queryExecution().toString()
    assert _rows(once) == Counter([("a", 1, 6), ("a", 2, 1), ("b", 1, 2)])
    upsert_latest(rows.selectExpr("k", "part", "at + 1 at"), path, ["k", "part"], ["at"], batch=1)
    assert _rows(read_store(rows, path, ["k", "part"], ["at"])) == Counter([("a", 1, 7), ("a", 2, 2), ("b", 1, 3)])
