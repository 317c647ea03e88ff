"""Parsing CSV uploads into survey records, and auditing the received files.

Every raw line is classified once -- header or empty (skipped), malformed
(quarantined, with a reason) or a record -- by column expressions next to the
scan.  Records are typed and cleaned with the same rules as form
submissions; a file that a school sends again adds no rows, because only one
record per (student, wave) is kept: the latest submission, then the earliest
received upload, smallest upload id and line number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import CLEANED_ANSWERS, clean_answer, clean_school_code
from cohortscope.functions.csv_fields import (
    FIELD_COUNT,
    HEADER_FIELDS,
    HEADER_LINE,
    INTEGER_FIELDS,
    field_integer,
    field_text,
    field_timestamp_utc,
    split_fields,
    strip_line,
)
from cohortscope.operators.latest import latest_per_key
from cohortscope.operators.store import write_table
from cohortscope.plans.survey_cleaning import sql_clean_expr
from cohortscope.session import work_path
from cohortscope.sources import read_table

PARSED_COLUMNS = HEADER_FIELDS + ["school_code", "upload_id", "line_no"]
QUARANTINE_COLUMNS = ["upload_id", "line_no", "file_name", "school_code", "uploaded_at", "line", "reason"]

# Ordering of competing records for one (student_ref, wave).
RECORD_ORDER = ["submitted_at", ("uploaded_at", "asc"), ("upload_id", "asc"), ("line_no", "asc")]


def classify_upload_lines(uploads: DataFrame) -> DataFrame:
    """Each upload line with ``status`` ('skipped', 'rejected' or 'record'), ``reason`` and field texts.

    The line is split once; each field is trimmed and unquoted once (``get``
    returns NULL for a field a short line does not have), and the checks read
    the first three fields.
    """
    lines = uploads.withColumn("__text", strip_line(F.col("line")))
    lines = lines.withColumn("__fields", split_fields(F.col("__text")))
    texts = [field_text(F.get(F.col("__fields"), i)).alias(f"__t_{name}") for i, name in enumerate(HEADER_FIELDS)]
    lines = lines.select(*uploads.columns, "__text", F.size("__fields").alias("__n_fields"), *texts)
    lines = (lines.withColumn("__wave", field_integer(F.col("__t_wave")))
                  .withColumn("__submitted_at", field_timestamp_utc(F.col("__t_submitted_at"))))
    skipped = (F.col("__text") == "") | (F.col("__text") == HEADER_LINE)
    reason = (F.when(skipped, F.lit(None))
              .when(F.col("__n_fields") != FIELD_COUNT, F.lit("wrong field count"))
              .when(F.col("__t_student_ref").isNull(), F.lit("empty student_ref"))
              .when(~F.coalesce(F.col("__wave").between(1, 6), F.lit(False)), F.lit("invalid wave"))
              .when(F.col("__submitted_at").isNull(), F.lit("invalid submitted_at")))
    status = F.when(skipped, "skipped").when(reason.isNotNull(), "rejected").otherwise("record")
    return lines.withColumn("reason", reason).withColumn("status", status)


def upload_records(classified: DataFrame) -> DataFrame:
    """The typed, cleaned record of every line classified as a record.

    Written as ``inline`` of a one-element array (NULL for other lines)
    rather than as a filter: a filter would be pushed below the classifying
    projection and repeat its whole expression tree per row.
    """
    values = []
    for name in HEADER_FIELDS:
        if name == "wave":
            values.append(F.col("__wave").alias(name))
        elif name == "submitted_at":
            values.append(F.col("__submitted_at").alias(name))
        else:
            text = F.col(f"__t_{name}")
            typed = field_integer(text) if name in INTEGER_FIELDS else text
            values.append((clean_answer(name, typed) if name in CLEANED_ANSWERS else typed).alias(name))
    values += [clean_school_code("school_code").alias("school_code"), F.col("upload_id"), F.col("line_no"),
               F.col("uploaded_at")]
    one = F.when(F.col("status") == "record", F.array(F.struct(*values)))
    return classified.select(F.inline(one))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantined lines of a classified upload (same ``inline`` form as ``upload_records``)."""
    one = F.when(F.col("status") == "rejected", F.array(F.struct(*[F.col(c) for c in QUARANTINE_COLUMNS])))
    return classified.select(F.inline(one))


def parse_survey_uploads(uploads: DataFrame) -> DataFrame:
    """One typed, cleaned record per (student_ref, wave) from the upload lines."""
    records = upload_records(classify_upload_lines(uploads))
    return latest_per_key(records, ["student_ref", "wave"], RECORD_ORDER).select(*PARSED_COLUMNS)


def quarantined_upload_lines(uploads: DataFrame) -> DataFrame:
    """Malformed lines with their upload, line number and reason."""
    return rejected_lines(classify_upload_lines(uploads))


def run_parse_survey_uploads(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Batch job: write ``<out_dir>/parsed`` and ``<out_dir>/quarantine``.

    Each table reads the lines once.  Looking for malformed lines needs no
    shuffle, which costs less than keeping the fields of all lines for it.
    """
    uploads = read_table(spark, base_dir, "survey_uploads")
    return {"parsed": write_table(parse_survey_uploads(uploads), os.path.join(out_dir, "parsed")),
            "quarantine": write_table(quarantined_upload_lines(uploads), os.path.join(out_dir, "quarantine"))}


def parse_survey_uploads_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the parsing job into a fresh work folder and return the written parsed table."""
    paths = run_parse_survey_uploads(spark, base_dir, work_path(spark, "parse_survey_uploads"))
    return spark.read.parquet(paths["parsed"]).select(*PARSED_COLUMNS)


def parsed_uploads_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed upload records as a lazy DataFrame."""
    return parse_survey_uploads(read_table(spark, base_dir, "survey_uploads"))


def upload_file_report(uploads: DataFrame) -> DataFrame:
    """Per upload: line counts by outcome, and whether the same file name arrived earlier.

    The first upload of each file name is an aggregate that is joined back, so
    a name that most uploads share is never gathered in one task.
    """
    classified = classify_upload_lines(uploads)
    per_upload = classified.groupBy("upload_id").agg(
        F.min_by(F.col("file_name"), F.col("line_no")).alias("file_name"),
        F.min_by(F.col("school_code"), F.col("line_no")).alias("school_code"),
        F.min("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "record", 1)).alias("records"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
    )
    arrival = F.struct("uploaded_at", "upload_id")
    first_of_name = per_upload.groupBy("file_name").agg(F.min(arrival).alias("__first"))
    return per_upload.join(first_of_name, on="file_name", how="left").select(
        "upload_id", "file_name", "school_code", "uploaded_at", "lines", "records", "rejected",
        (F.col("lines") - F.col("records") - F.col("rejected")).alias("skipped"),
        F.coalesce(arrival > F.col("__first"), F.lit(False)).alias("resent"))


def upload_file_report_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload audit of the received CSV files."""
    return upload_file_report(read_table(spark, base_dir, "survey_uploads"))


# --- reference SQL (DuckDB) ---------------------------------------------------------

def _sql_field(i: int) -> str:
    raw = f"trim(f[{i + 1}])"
    return f"nullif(regexp_replace({raw}, '^\"(.*)\"$', '\\1'), '')"


def _classified_sql() -> str:
    fields = []
    for i, name in enumerate(HEADER_FIELDS):
        t = _sql_field(i)
        if name == "submitted_at":
            e = (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                 f"THEN try_strptime({t} || ' +0000', '%Y-%m-%d %H:%M:%S %z') END")
        elif name in INTEGER_FIELDS:
            e = f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
        else:
            e = t
        fields.append(f"CASE WHEN len(f) = {FIELD_COUNT} THEN {e} END AS p_{name}")
    cleaned = []
    for name in HEADER_FIELDS:
        cleaned.append(f"{sql_clean_expr(name, 'p_' + name) if name in CLEANED_ANSWERS else 'p_' + name} AS {name}")
    return f"""t AS (SELECT *, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS s FROM survey_uploads),
sp AS (SELECT *, string_split(s, ';') AS f FROM t),
ty AS (SELECT upload_id, line_no, file_name, school_code, uploaded_at, line, s, f, {', '.join(fields)} FROM sp),
cls AS (SELECT *, CASE WHEN s = '' OR s = '{HEADER_LINE}' THEN 'skipped'
                       WHEN len(f) <> {FIELD_COUNT} OR p_student_ref IS NULL OR p_wave IS NULL
                            OR p_wave NOT BETWEEN 1 AND 6 OR p_submitted_at IS NULL THEN 'rejected'
                       ELSE 'record' END AS status FROM ty),
rec AS (SELECT {', '.join(cleaned)}, upper(trim(school_code)) AS school_code, upload_id, line_no, uploaded_at
        FROM cls WHERE status = 'record')"""


CLASSIFIED_UPLOADS_CTE = _classified_sql()

PARSE_SURVEY_UPLOADS_SQL = f"""WITH {CLASSIFIED_UPLOADS_CTE}
SELECT {', '.join(PARSED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY student_ref, wave
                               ORDER BY submitted_at DESC, uploaded_at, upload_id, line_no) AS rn
  FROM rec) WHERE rn = 1"""

UPLOAD_FILE_REPORT_SQL = f"""WITH {CLASSIFIED_UPLOADS_CTE},
u AS (SELECT upload_id, arg_min(file_name, line_no) AS file_name, arg_min(school_code, line_no) AS school_code,
             min(uploaded_at) AS uploaded_at, count(*) AS lines,
             count(*) FILTER (WHERE status = 'record') AS records,
             count(*) FILTER (WHERE status = 'rejected') AS rejected
      FROM cls GROUP BY upload_id)
SELECT upload_id, file_name, school_code, uploaded_at, lines, records, rejected,
       lines - records - rejected AS skipped,
       EXISTS (SELECT 1 FROM u AS o WHERE o.file_name = u.file_name
               AND (o.uploaded_at < u.uploaded_at OR (o.uploaded_at = u.uploaded_at AND o.upload_id < u.upload_id))) AS resent
FROM u"""
