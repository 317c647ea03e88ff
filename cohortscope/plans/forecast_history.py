"""A training table for forecasts, free of what could not be known when they were made.

Every forecast gets the period grades and the survey answers that had arrived
by then, and the final grade that followed.  A record, form or upload that
arrives later changes nothing in the forecast's row but ``final_grade``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import CLEANED_ANSWERS, school_year_of_wave
from cohortscope.operators.history import known_then
from cohortscope.operators.store import write_table
from cohortscope.plans.grades import COURSE_GRADES_CTE, COURSE_KEY, clean_grade_rows, current_course_grades
from cohortscope.plans.modelling import MODEL_ANSWERS
from cohortscope.plans.survey_cleaning import cleaned_select_sql, with_known_schools
from cohortscope.plans.uploads import CLASSIFIED_UPLOADS_CTE, classify_upload_lines, upload_records
from cohortscope.session import work_path
from cohortscope.sources import read_table

ASKED = ["forecast_id", *COURSE_KEY, "made_at", "forecast_grade"]
TABLE_COLUMNS = [*ASKED, "G1", "G2", "wave", *MODEL_ANSWERS, "final_grade"]
WAVES_A_YEAR = 3


def _arrived_answers(responses: DataFrame, uploads: DataFrame, schools: DataFrame) -> DataFrame:
    """Forms and upload records with their arrival; each holds what ranks it among others of its wave first."""
    answers = F.struct("wave", *MODEL_ANSWERS).alias("answers")
    forms = with_known_schools(responses, schools).select(
        "student_ref", "wave", F.col("received_at").alias("known_at"),
        F.struct("submitted_at", F.col("response_id").alias("id"), "_known", answers).alias("form"))
    records = upload_records(classify_upload_lines(uploads)).select(
        "student_ref", "wave", F.col("uploaded_at").alias("known_at"),
        F.struct("submitted_at", (-F.unix_micros("uploaded_at")).alias("earlier"), (-F.col("upload_id")).alias("id"),
                 (-F.col("line_no")).alias("line"), answers).alias("record"))
    return (forms.unionByName(records, allowMissingColumns=True)
            .withColumn("school_year", school_year_of_wave("wave")).where("school_year is not null"))


def _answers_of_wave(form: str, record: str):
    """The answers that count for a wave: the later submission, a form before an upload; none of unknown schools."""
    return F.greatest(
        F.when(F.col(f"{form}._known"), F.struct(f"{form}.submitted_at", F.lit(1).alias("form"), f"{form}.answers")),
        F.when(F.col(record).isNotNull(),
               F.struct(f"{record}.submitted_at", F.lit(0).alias("form"), f"{record}.answers")))["answers"]


def forecast_time_model_table(forecasts: DataFrame, grades: DataFrame, responses: DataFrame, uploads: DataFrame,
                              schools: DataFrame) -> DataFrame:
    """One row per forecast: what was known at ``made_at`` about the course and the student, and the final grade.

    The answers are those of the student's highest wave of that school year by then.  Whatever was not known
    is NULL; revised forecasts keep a row each.
    """
    record = F.struct("recorded_at", "record_id", "G1", "G2")
    graded = known_then(forecasts.select(*ASKED), clean_grade_rows(grades), COURSE_KEY, "made_at", "recorded_at",
                        {"record": record})
    final = current_course_grades(grades).select(*COURSE_KEY, F.col("G3").alias("final_grade"))
    rows = graded.join(final, COURSE_KEY, "left").select(*ASKED, "record.G1", "record.G2", "final_grade")

    waves = range(WAVES_A_YEAR)
    by_wave = {f"{source}_{i}": F.when((F.col("wave") - 1) % WAVES_A_YEAR == i, F.col(source))
               for i in waves for source in ("form", "record")}
    answered = known_then(rows, _arrived_answers(responses, uploads, schools), ["student_ref", "school_year"],
                          "made_at", "known_at", by_wave)
    last = F.coalesce(*[_answers_of_wave(f"form_{i}", f"record_{i}") for i in reversed(waves)])
    return answered.withColumn("last", last).select(*ASKED, "G1", "G2", "last.*", "final_grade").select(*TABLE_COLUMNS)


def run_forecast_time_model_table(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Batch job: write the training table to ``<out_dir>/forecast_time_table``."""
    tables = (read_table(spark, base_dir, name) for name in
              ("grade_forecasts", "grade_records", "survey_responses", "survey_uploads", "schools"))
    return write_table(forecast_time_model_table(*tables), os.path.join(out_dir, "forecast_time_table"))


def forecast_time_model_table_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the training table into a fresh work folder and return it."""
    path = run_forecast_time_model_table(spark, base_dir, work_path(spark, "forecast_time_model_table"))
    return spark.read.parquet(path).select(*TABLE_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------------------

_ANSWERS = ", ".join(CLEANED_ANSWERS)
FORECAST_TIME_MODEL_TABLE_SQL = f"""WITH {COURSE_GRADES_CTE}, {CLASSIFIED_UPLOADS_CTE},
f AS (SELECT * FROM grade_forecasts),
g AS (SELECT * FROM (
  SELECT f.forecast_id, CASE WHEN r.G1 BETWEEN 0 AND 20 THEN r.G1 END AS G1,
         CASE WHEN r.G2 BETWEEN 0 AND 20 THEN r.G2 END AS G2,
         row_number() OVER (PARTITION BY f.forecast_id ORDER BY r.recorded_at DESC, r.record_id DESC) AS rn
  FROM f JOIN grade_records r ON r.student_ref = f.student_ref AND r.school_year = f.school_year
                              AND r.subject = f.subject AND r.recorded_at <= f.made_at) WHERE rn = 1),
fc AS (SELECT * FROM (
  SELECT f.forecast_id, f.school_year AS year, r.*,
         row_number() OVER (PARTITION BY f.forecast_id, r.wave ORDER BY r.submitted_at DESC, r.response_id DESC) AS rn
  FROM f JOIN survey_responses r ON r.student_ref = f.student_ref AND r.received_at <= f.made_at) WHERE rn = 1),
uc AS (SELECT * FROM (
  SELECT f.forecast_id, f.school_year AS year, r.*,
         row_number() OVER (PARTITION BY f.forecast_id, r.wave
                            ORDER BY r.submitted_at DESC, r.uploaded_at, r.upload_id, r.line_no) AS rn
  FROM f JOIN rec r ON r.student_ref = f.student_ref AND r.uploaded_at <= f.made_at) WHERE rn = 1),
both_sources AS (
  SELECT forecast_id, year, wave, submitted_at, 1 AS form, {_ANSWERS}
  FROM (SELECT c.forecast_id, c.year, {cleaned_select_sql('c')} FROM fc c)
  WHERE school_code IN (SELECT school_code FROM schools)
  UNION ALL SELECT forecast_id, year, wave, submitted_at, 0, {_ANSWERS} FROM uc),
l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY forecast_id ORDER BY wave DESC, submitted_at DESC, form DESC) AS rn
  FROM both_sources
  WHERE year = CASE WHEN wave BETWEEN 1 AND 3 THEN '2024/25' WHEN wave BETWEEN 4 AND 6 THEN '2025/26' END)
  WHERE rn = 1)
SELECT f.forecast_id, f.student_ref, f.school_year, f.subject, f.made_at, f.forecast_grade, g.G1, g.G2, l.wave,
       {', '.join('l.' + c for c in MODEL_ANSWERS)}, cg.G3 AS final_grade
FROM f LEFT JOIN g USING (forecast_id) LEFT JOIN l USING (forecast_id)
LEFT JOIN cg ON cg.student_ref = f.student_ref AND cg.school_year = f.school_year AND cg.subject = f.subject"""
