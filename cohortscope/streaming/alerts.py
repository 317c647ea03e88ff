"""Alerts for courses that have a grade forecast but no final grade in time, kept current as both feeds arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import in_range
from cohortscope.operators.store import read_store, upsert_latest
from cohortscope.plans.grades import COURSE_KEY
from cohortscope.session import work_path
from cohortscope.sources import stream_table

DAYS_ALLOWED = 75
_STATE = ("student_ref string, school_year string, subject string, forecast_at timestamp, graded_at timestamp, "
          "latest timestamp, _batch long")


def course_progress(forecasts: DataFrame, grades: DataFrame) -> DataFrame:
    """Per course its first forecast, its first valid final grade, and the latest time either feed names for it.

    All three only ever move one way, so the order of arrival and repeated rows make no difference.
    """
    none = F.lit(None).cast("timestamp")
    made = forecasts.select(*COURSE_KEY, F.col("made_at").alias("forecast_at"), none.alias("graded_at"),
                            F.col("made_at").alias("at"))
    recorded = grades.select(*COURSE_KEY, none.alias("forecast_at"), F.when(
        in_range("G3", 0, 20).isNotNull(), F.col("recorded_at")).alias("graded_at"), F.col("recorded_at").alias("at"))
    return made.unionByName(recorded).groupBy(*COURSE_KEY).agg(
        F.min("forecast_at").alias("forecast_at"), F.min("graded_at").alias("graded_at"), F.max("at").alias("latest"))


def overdue_alerts(progress: DataFrame, days: int = DAYS_ALLOWED) -> DataFrame:
    """The courses whose final grade had not come ``days`` days after their first forecast.

    A course is overdue as soon as any row of the feeds is later than that, even if none of its own is.  A
    grade that comes late keeps the alert and fills ``graded_at``.
    """
    due = F.col("forecast_at") + F.make_dt_interval(hours=F.lit(24 * days))
    clock = progress.agg(F.max("latest").alias("clock"))
    return (progress.withColumn("due_at", due).join(F.broadcast(clock), F.col("due_at") < F.col("clock"))  # one row
            .where(F.col("graded_at").isNull() | (F.col("graded_at") > F.col("due_at")))
            .select(*COURSE_KEY, "forecast_at", "due_at", "graded_at"))


def run_overdue_grade_alerts(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                             trigger: str | None = None, buckets: int | None = None):
    """Keep the progress of every course in ``<out_dir>/store``; ``current_alerts`` tells which are overdue."""
    store = os.path.join(out_dir, "store")
    feeds = [stream_table(spark, source_dir, name, None, max_files_per_trigger)
             for name in ("grade_forecasts", "grade_records")]

    def update(changed: DataFrame, batch: int) -> None:
        upsert_latest(changed.withColumn("_batch", F.lit(batch).cast("long")), store, COURSE_KEY, ["_batch"], buckets, batch)

    writer = (course_progress(*feeds).writeStream.outputMode("update").foreachBatch(update)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand after all rows read so far."""
    state = read_store(spark.createDataFrame([], _STATE), os.path.join(out_dir, "store"), COURSE_KEY, ["_batch"])
    return overdue_alerts(state)


def overdue_grade_alerts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream forecasts and grades of ``base_dir`` and return the alerts that stand at the end."""
    out = work_path(spark, "overdue_grade_alerts")
    run_overdue_grade_alerts(spark, base_dir, out)
    return current_alerts(spark, out)


# --- reference SQL (DuckDB) -------------------------------------------------------------

OVERDUE_GRADE_ALERTS_SQL = f"""WITH
f AS (SELECT student_ref, school_year, subject, min(made_at) AS forecast_at FROM grade_forecasts GROUP BY ALL),
g AS (SELECT student_ref, school_year, subject, min(recorded_at) AS graded_at FROM grade_records
      WHERE G3 BETWEEN 0 AND 20 GROUP BY ALL),
c AS (SELECT greatest((SELECT max(made_at) FROM grade_forecasts), (SELECT max(recorded_at) FROM grade_records)) AS clock),
d AS (SELECT f.*, forecast_at + INTERVAL {24 * DAYS_ALLOWED} HOUR AS due_at FROM f)
SELECT d.student_ref, d.school_year, d.subject, forecast_at, due_at, graded_at
FROM d CROSS JOIN c LEFT JOIN g ON g.student_ref = d.student_ref AND g.school_year = d.school_year AND g.subject = d.subject
WHERE due_at < clock AND (graded_at IS NULL OR graded_at > due_at)"""
