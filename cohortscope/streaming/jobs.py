"""Streaming jobs: tables read as they arrive, kept current across restarts.

Sources are Parquet file streams with the declared table schemas, taken in
arrival (file) order.  Progress is checkpointed; each micro-batch is applied
with ``foreachBatch`` to a keyed store whose upsert is idempotent (the
latest row per key by a total order wins), so a batch that is replayed after
a failure changes nothing the second time.  Counting jobs use Spark's own
streaming state: ``dropDuplicates`` on the form id (so a repeated delivery in
any later batch is ignored) and a streaming aggregation.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import clean_school_code
from cohortscope.operators.frequencies import unpivot_measures
from cohortscope.operators.latest import latest_per_key
from cohortscope.operators.store import merge_batches, read_folder, read_store, upsert_latest, write_batch_partition
from cohortscope.plans import grades as G
from cohortscope.plans.merge import merge_survey_sources
from cohortscope.plans.modelling import MODEL_ANSWERS, MODEL_TABLE_COLUMNS, with_last_form
from cohortscope.plans.survey_cleaning import RESPONSE_COLUMNS, UNKNOWN_SCHOOL, with_known_schools
from cohortscope.plans.uploads import (
    PARSED_COLUMNS,
    RECORD_ORDER,
    classify_upload_lines,
    rejected_lines,
    upload_records,
)
from cohortscope.session import work_path
from cohortscope.sources import empty_table, read_table, stream_table

SURVEY_KEY = ["student_ref", "wave"]
SURVEY_ORDER = ["submitted_at", "response_id"]


@contextmanager
def _held(batch: DataFrame):
    """Keep a micro-batch in memory (spilling to disk) while several writes read it."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()


#: Streams that read their own stores merge the gathered batches whenever so many more have come.
MERGE_EVERY = 20


def _run(writer, trigger: str | None):
    """Start a streaming query; with the default trigger process what is available and stop."""
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=trigger).start()
    return query


# --- survey ingest -----------------------------------------------------------------------

def survey_ingest_batch(batch: DataFrame, batch_id: int, schools: DataFrame, store: str, quarantine: str,
                        buckets: int | None = None) -> None:
    """Apply one micro-batch of raw forms to the survey store and the quarantine."""
    with _held(latest_per_key(with_known_schools(batch, schools), SURVEY_KEY, SURVEY_ORDER)) as rows:
        # The store keeps the latest form per key whatever its school; the clean table hides unknown schools.
        upsert_latest(rows, store, SURVEY_KEY, SURVEY_ORDER, buckets, batch_id)
        unknown = rows.where(~F.col("_known")).select(*RESPONSE_COLUMNS,
                                                      F.lit(UNKNOWN_SCHOOL).alias("quarantine_reason"))
        write_batch_partition(unknown, quarantine, batch_id)


def run_survey_ingest(spark: SparkSession, source_dir: str, schools: DataFrame, out_dir: str,
                      pattern: str | None = None, max_files_per_trigger: int | None = None,
                      trigger: str | None = None, buckets: int | None = None):
    """Stream raw forms from ``source_dir`` into ``<out_dir>/store`` (clean table) and ``<out_dir>/quarantine``."""
    store, quarantine = os.path.join(out_dir, "store"), os.path.join(out_dir, "quarantine")
    stream = stream_table(spark, source_dir, "survey_responses", pattern, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(
        lambda df, bid: survey_ingest_batch(df, bid, schools, store, quarantine, buckets))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean survey table kept by ``run_survey_ingest``."""
    like = with_known_schools(empty_table(spark, "survey_responses"), empty_table(spark, "schools"))
    rows = read_store(like, os.path.join(out_dir, "store"), SURVEY_KEY, SURVEY_ORDER)
    return rows.where(F.col("_known")).select(*RESPONSE_COLUMNS)


def stream_survey_ingest_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the survey forms of ``base_dir`` into a fresh clean table and return it."""
    out = work_path(spark, "stream_survey_ingest")
    run_survey_ingest(spark, base_dir, read_table(spark, base_dir, "schools"), out)
    return clean_table(spark, out)


# --- grade upsert ------------------------------------------------------------------------

def run_grade_upsert(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                     max_files_per_trigger: int | None = None, trigger: str | None = None,
                     buckets: int | None = None):
    """Stream grade records into the course-grade store ``<out_dir>/store``."""
    store = os.path.join(out_dir, "store")
    stream = stream_table(spark, source_dir, "grade_records", pattern, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: G.upsert_course_grades(df, store, buckets, bid))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def course_grade_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The course-grade table kept by ``run_grade_upsert``."""
    return G.stored_course_grades(spark, os.path.join(out_dir, "store"))


def stream_grade_upsert_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the grade records of ``base_dir`` into a fresh course-grade table."""
    out = work_path(spark, "stream_grade_upsert")
    run_grade_upsert(spark, base_dir, out)
    return course_grade_table(spark, out)


# --- running alcohol counts ----------------------------------------------------------------

def alcohol_counts_stream(stream: DataFrame) -> DataFrame:
    """Running (measure, level, n) over distinct form ids of a survey stream."""
    distinct_forms = stream.select("response_id", "Dalc", "Walc").dropDuplicates(["response_id"])
    long = unpivot_measures(distinct_forms, ["Dalc", "Walc"])
    return long.groupBy("measure", "level").agg(F.count(F.lit(1)).alias("n"))


def run_alcohol_counts(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: str | None = None):
    """Keep ``<out_dir>/result`` equal to the counts over everything read so far (complete mode)."""
    result = os.path.join(out_dir, "result")
    counts = alcohol_counts_stream(stream_table(spark, source_dir, "survey_responses", pattern, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(result))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def stream_alcohol_counts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the survey forms of ``base_dir`` and return the running alcohol counts."""
    out = work_path(spark, "stream_alcohol_counts")
    run_alcohol_counts(spark, base_dir, out)
    like = spark.createDataFrame([], "measure string, level int, n long")
    return read_folder(like, os.path.join(out, "result"))


# --- daily school counts -------------------------------------------------------------------

DAY_KEY = ["school_code", "window_start"]


def daily_school_counts_stream(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Distinct forms per cleaned school and UTC submission day.

    Without ``watermark`` every late form still updates its day (the state
    keeps all days); with one, forms later than the watermark are dropped and
    finished days are emitted once.  Because deduplication and aggregation are
    chained stateful steps, Spark checks an arriving form against the
    watermark of the previous micro-batch.
    """
    forms = stream.select("response_id", clean_school_code().alias("school_code"), "submitted_at")
    if watermark:
        forms = forms.withWatermark("submitted_at", watermark).dropDuplicates(["response_id", "submitted_at"])
    else:
        forms = forms.dropDuplicates(["response_id"])
    days = forms.groupBy("school_code", F.window("submitted_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n"))
    return days.select("school_code", F.col("w.start").alias("window_start"), "n")


COUNT_SCHEMA = "school_code string, window_start timestamp, n long"


def stored_daily_counts(spark: SparkSession, store: str) -> DataFrame:
    """The latest count of each school and day."""
    like = spark.createDataFrame([], f"{COUNT_SCHEMA}, _batch long")
    return read_store(like, store, DAY_KEY, ["_batch"]).drop("_batch")


def _upsert_counts(batch: DataFrame, batch_id: int, store: str, buckets: int | None = None) -> None:
    with _held(batch.withColumn("_batch", F.lit(batch_id).cast("long"))) as rows:
        upsert_latest(rows, store, DAY_KEY, ["_batch"], buckets, batch_id)


def run_daily_school_counts(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                            max_files_per_trigger: int | None = None, trigger: str | None = None,
                            buckets: int | None = None):
    """Update mode: each batch's changed days replace their stored counts in ``<out_dir>/store``."""
    store = os.path.join(out_dir, "store")
    counts = daily_school_counts_stream(stream_table(spark, source_dir, "survey_responses", pattern,
                                                     max_files_per_trigger))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _upsert_counts(df, bid, store, buckets))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def stream_daily_school_counts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the survey forms of ``base_dir`` and return the daily school counts."""
    out = work_path(spark, "stream_daily_school_counts")
    run_daily_school_counts(spark, base_dir, out)
    return stored_daily_counts(spark, os.path.join(out, "store"))


def run_watermarked_counts(spark: SparkSession, source_dir: str, out_dir: str, watermark: str = "2 days",
                           pattern: str | None = None, max_files_per_trigger: int | None = None,
                           trigger: str | None = None):
    """Append mode with a watermark: finished days are written once to ``<out_dir>/result``."""
    result = os.path.join(out_dir, "result")
    counts = daily_school_counts_stream(stream_table(spark, source_dir, "survey_responses", pattern,
                                                     max_files_per_trigger), watermark)
    writer = (counts.writeStream.outputMode("append")
              .foreachBatch(lambda df, bid: write_batch_partition(df, result, bid))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def stream_watermarked_counts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily school counts with a two-day watermark; finished days only."""
    out = work_path(spark, "stream_watermarked_counts")
    run_watermarked_counts(spark, base_dir, out)
    return read_folder(spark.createDataFrame([], COUNT_SCHEMA), os.path.join(out, "result")).select(*DAY_KEY, "n")


# --- upload parsing ------------------------------------------------------------------------

def upload_parsing_batch(batch: DataFrame, batch_id: int, store: str, quarantine: str,
                         buckets: int | None = None) -> None:
    """Apply one micro-batch of upload lines to the parsed store and the line quarantine."""
    with _held(classify_upload_lines(batch)) as classified:
        upsert_latest(upload_records(classified), store, SURVEY_KEY, RECORD_ORDER, buckets, batch_id)
        write_batch_partition(rejected_lines(classified), quarantine, batch_id)


def run_upload_parsing(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: str | None = None,
                       buckets: int | None = None):
    """Stream upload lines into the parsed store and the line quarantine."""
    store, quarantine = os.path.join(out_dir, "store"), os.path.join(out_dir, "quarantine")
    stream = stream_table(spark, source_dir, "survey_uploads", pattern, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: upload_parsing_batch(df, bid, store, quarantine,
                                                                                  buckets))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def parsed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed upload table kept by ``run_upload_parsing``."""
    like = upload_records(classify_upload_lines(empty_table(spark, "survey_uploads")))
    return read_store(like, os.path.join(out_dir, "store"), SURVEY_KEY, RECORD_ORDER).select(*PARSED_COLUMNS)


def stream_upload_parsing_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the upload lines of ``base_dir`` into a fresh parsed table."""
    out = work_path(spark, "stream_upload_parsing")
    run_upload_parsing(spark, base_dir, out)
    return parsed_table(spark, out)


# --- forecast accuracy over two streams ------------------------------------------------------

_GRADE_PART = ["record_id", "school_code", "G1", "G2", "G3", "record_kind", "source", "recorded_at"]
_FORECAST_PART = ["forecast_id", "forecast_grade", "forecast_band", "made_by", "made_at"]


def _tagged(df: DataFrame, kind: str, own: list[str], other: DataFrame) -> DataFrame:
    cols = [F.lit(kind).alias("kind")] + [F.col(c) for c in G.COURSE_KEY]
    for c in _GRADE_PART + _FORECAST_PART:
        if c in own:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(other.schema[c].dataType).alias(c))
    return df.select(*cols)


_STAT_SUMS = ["n", "s_e2", "s_abs", "s_y", "s_y2"]


def _contribution_sums(y, yhat) -> list:
    """Per-row terms of the sufficient statistics of one (label, prediction) pair (0 when absent)."""
    present = y.isNotNull() & yhat.isNotNull()
    e = y - yhat
    return [F.when(present, 1).otherwise(0).cast("long"), F.when(present, e * e).otherwise(0.0),
            F.when(present, F.abs(e)).otherwise(0.0), F.when(present, y).otherwise(0.0),
            F.when(present, y * y).otherwise(0.0)]


def metrics_from_sums(stats: DataFrame) -> DataFrame:
    """Error metrics from the sufficient statistics; groups without pairs are dropped."""
    n = F.col("n")
    mse = F.col("s_e2") / n
    var = F.col("s_y2") / n - (F.col("s_y") / n) * (F.col("s_y") / n)
    return stats.where(n > 0).select(
        "school_year", "subject", n.alias("n"), F.sqrt(mse).alias("rmse"), mse.alias("mse"),
        (F.col("s_abs") / n).alias("mae"), F.when(var != 0, F.lit(1.0) - mse / var).alias("r2"))


STATS_SCHEMA = ("school_year string, subject string, n long, s_e2 double, s_abs double, s_y double, s_y2 double, "
                "batch_id long")


def _stats_before(spark: SparkSession, stats_path: str, batch_id: int) -> DataFrame:
    """The statistics as the batch before ``batch_id`` left them (no rows when it is the first)."""
    versions = read_folder(spark.createDataFrame([], STATS_SCHEMA), stats_path)
    return versions.where(F.col("batch_id") == batch_id - 1).drop("batch_id")


def forecast_accuracy_batch(batch: DataFrame, batch_id: int, out_dir: str, buckets: int | None = None,
                            merge_every: int = MERGE_EVERY) -> None:
    """Apply one batch of grade records and forecasts and update the error metrics incrementally.

    1. Add the batch to the stores of current grades and forecasts.
    2. For the courses in the batch, take the new (G3, forecast) pair and the
       pair that earlier batches counted; only the buckets of these courses are read.
    3. Write the statistics of this batch (the previous ones plus the change),
       the counted pairs, and the metrics.
    Every step writes folders of its own batch, so a replay gives the same result.
    """
    spark, key = batch.sparkSession, G.COURSE_KEY
    grades, forecasts, pairs, statistics = (os.path.join(out_dir, name) for name in
                                            ("grades", "forecasts", "contributions", "statistics"))
    with _held(batch) as rows:
        G.upsert_course_grades(rows.where("kind = 'grade'").select(*key, *_GRADE_PART), grades, buckets, batch_id)
        G.write_latest_forecasts(rows.where("kind = 'forecast'").select(*G.FORECAST_COLUMNS), forecasts, buckets,
                                 batch_id)
        courses = rows.select(*key).distinct()
        touched = {"wanted": courses, "buckets": buckets}
        both = F.col("G3").isNotNull() & F.col("forecast_grade").isNotNull()
        new = (courses.join(G.stored_course_grades(spark, grades, **touched).select(*key, "G3"), key, "left")
               .join(G.stored_forecasts(spark, forecasts, **touched).select(*key, "forecast_grade"), key, "left")
               .select(*key, F.when(both, F.col("G3").cast("double")).alias("y"),
                       F.when(both, F.col("forecast_grade")).alias("yhat"), F.lit(batch_id).cast("long").alias("_batch")))
        old = read_store(new, pairs, key, ["_batch"], before=batch_id, **touched).select(
            *key, F.col("y").alias("old_y"), F.col("yhat").alias("old_yhat"))
        with _held(new.join(old, key, "left")) as changed:
            news = _contribution_sums(F.col("y"), F.col("yhat"))
            olds = _contribution_sums(F.col("old_y"), F.col("old_yhat"))
            delta = changed.groupBy("school_year", "subject").agg(
                *[F.sum(a - b).alias(name) for name, a, b in zip(_STAT_SUMS, news, olds)])
            totals = (_stats_before(spark, statistics, batch_id).unionByName(delta)
                      .groupBy("school_year", "subject").agg(*[F.sum(c).alias(c) for c in _STAT_SUMS]))
            write_batch_partition(totals, statistics, batch_id)
            upsert_latest(changed.select(*new.columns), pairs, key, ["_batch"], buckets, batch_id)
        if batch_id % merge_every == merge_every - 1:
            merge_batches(new, pairs, key, ["_batch"], buckets)
            G.merge_course_grades(spark, grades, buckets)
            G.merge_forecasts(spark, forecasts, buckets)
    metrics_from_sums(_stats_before(spark, statistics, batch_id + 1)).write.mode("overwrite").parquet(
        os.path.join(out_dir, "metrics"))


def run_forecast_accuracy(spark: SparkSession, source_dir: str, out_dir: str, grade_pattern: str | None = None,
                          forecast_pattern: str | None = None, max_files_per_trigger: int | None = None,
                          trigger: str | None = None, buckets: int | None = None, merge_every: int = MERGE_EVERY):
    """One query over both streams (a union), so store updates and metric updates never race."""
    records = stream_table(spark, source_dir, "grade_records", grade_pattern, max_files_per_trigger)
    forecasts = stream_table(spark, source_dir, "grade_forecasts", forecast_pattern, max_files_per_trigger)
    both = _tagged(records, "grade", _GRADE_PART, forecasts).unionByName(
        _tagged(forecasts, "forecast", _FORECAST_PART, records))
    writer = (both.writeStream.foreachBatch(lambda df, bid: forecast_accuracy_batch(df, bid, out_dir, buckets,
                                                                                    merge_every))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def stream_forecast_accuracy_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream grades and forecasts of ``base_dir``; return the current metrics."""
    out = work_path(spark, "stream_forecast_accuracy")
    run_forecast_accuracy(spark, base_dir, out)
    like = metrics_from_sums(spark.createDataFrame([], STATS_SCHEMA))
    return read_folder(like, os.path.join(out, "metrics"))


# --- course model table over three streams ---------------------------------------------------

MODEL_FEEDS = ["survey_responses", "survey_uploads", "grade_records"]
_BY_STUDENT = ["student_ref"]


def _model_rows(forms: DataFrame, uploads: DataFrame, grades: DataFrame) -> DataFrame:
    """Every current course with the student's last survey answers, if there are any."""
    merged = merge_survey_sources(forms.where(F.col("_known")), uploads, MODEL_ANSWERS)
    return with_last_form(grades, merged, how="left").withColumn("_batch", F.lit(None).cast("long"))


def _feed_rows(rows: dict[str, DataFrame], schools: DataFrame) -> list[tuple[str, DataFrame, list, list]]:
    """(store, rows, key, order) of the three stores that the model table is made from, with the columns it needs."""
    survey = [*SURVEY_KEY, "school_code", "submitted_at", *MODEL_ANSWERS]
    return [("forms", with_known_schools(rows["survey_responses"], schools).select(*survey, "response_id", "_known"),
             SURVEY_KEY, SURVEY_ORDER),
            ("uploads", upload_records(classify_upload_lines(rows["survey_uploads"])).select(
                *survey, "uploaded_at", "upload_id", "line_no"), SURVEY_KEY, RECORD_ORDER),
            ("grades", G.clean_grade_rows(rows["grade_records"]).select(*G.COURSE_KEY, "G1", "G2", "G3", *G.RECORD_ORDER),
             G.COURSE_KEY, G.RECORD_ORDER)]


def course_model_batch(batch: DataFrame, batch_id: int, schools: DataFrame, out_dir: str,
                       buckets: int | None = None, merge_every: int = MERGE_EVERY) -> None:
    """Add one batch of forms, upload lines and grade records, and renew the rows of its students.

    All stores are placed by student, so only the buckets of the batch's
    students are read.  A course that no longer belongs in the table keeps a
    row without a grade or a form, which ``course_model_rows`` hides.
    """
    options = {"buckets": buckets, "placed_by": _BY_STUDENT}
    with _held(batch) as rows:
        feeds = _feed_rows({name: rows.where(F.col(name).isNotNull()).select(f"{name}.*") for name in MODEL_FEEDS},
                           schools)
        for store, arrived, key, order in feeds:
            upsert_latest(arrived, os.path.join(out_dir, store), key, order, batch=batch_id, **options)
        students = reduce(DataFrame.union, [arrived.select(*_BY_STUDENT) for _, arrived, _, _ in feeds]).distinct()
        with _held(students) as touched:
            stored = [read_store(arrived, os.path.join(out_dir, store), key, order, wanted=touched, **options)
                      .join(touched, on=_BY_STUDENT, how="left_semi") for store, arrived, key, order in feeds]
            renewed = _model_rows(*stored).withColumn("_batch", F.lit(batch_id).cast("long"))
            upsert_latest(renewed, os.path.join(out_dir, "table"), G.COURSE_KEY, ["_batch"], batch=batch_id, **options)
        if batch_id % merge_every == merge_every - 1:
            for store, like, key, order in [*feeds, ("table", renewed, G.COURSE_KEY, ["_batch"])]:
                merge_batches(like, os.path.join(out_dir, store), key, order, **options)


def run_course_model_table(spark: SparkSession, source_dir: str, schools: DataFrame, out_dir: str,
                           max_files_per_trigger: int | None = None, trigger: str | None = None,
                           buckets: int | None = None, merge_every: int = MERGE_EVERY):
    """Keep the course model table current while forms, uploads and grade records arrive.

    One query reads all three feeds, each row in a column named for its feed,
    so that the stores are never updated by two batches at once.
    """
    feeds = [stream_table(spark, source_dir, name, None, max_files_per_trigger).select(F.struct("*").alias(name))
             for name in MODEL_FEEDS]
    arrivals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    writer = (arrivals.writeStream.foreachBatch(
        lambda df, bid: course_model_batch(df, bid, schools, out_dir, buckets, merge_every))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _run(writer, trigger)


def course_model_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The course model table kept by ``run_course_model_table``."""
    feeds = _feed_rows({name: empty_table(spark, name) for name in MODEL_FEEDS}, empty_table(spark, "schools"))
    rows = read_store(_model_rows(*[rows for _, rows, _, _ in feeds]), os.path.join(out_dir, "table"), G.COURSE_KEY,
                      ["_batch"])
    return rows.where(F.col("G3").isNotNull() & F.col("wave").isNotNull()).select(*MODEL_TABLE_COLUMNS)


def stream_course_model_table_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream forms, uploads and grades of ``base_dir`` into a fresh course model table."""
    out = work_path(spark, "stream_course_model_table")
    run_course_model_table(spark, base_dir, read_table(spark, base_dir, "schools"), out)
    return course_model_rows(spark, out)


# --- reference SQL (DuckDB) -----------------------------------------------------------------

STREAM_ALCOHOL_COUNTS_SQL = """WITH d AS (SELECT DISTINCT response_id, Dalc, Walc FROM survey_responses)
SELECT 'Dalc' AS measure, Dalc AS level, count(*) AS n FROM d GROUP BY ALL
UNION ALL SELECT 'Walc', Walc, count(*) FROM d GROUP BY ALL"""

STREAM_DAILY_SCHOOL_COUNTS_SQL = """WITH d AS (SELECT DISTINCT response_id, upper(trim(school_code)) AS school_code,
                         submitted_at FROM survey_responses)
SELECT school_code, date_trunc('day', submitted_at) AS window_start, count(*) AS n FROM d GROUP BY ALL"""
