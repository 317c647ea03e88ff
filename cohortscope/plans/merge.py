"""One survey table from both channels: form submissions and CSV uploads.

The cleaned forms and the parsed uploads are unioned and reduced to one row
per (student_ref, wave): the later submission wins, and on equal submission
times the form beats the upload.  The same rule drives the upsert into the
survey store, so merging the same inputs twice gives the same store and an
older submission never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import CLEANED_ANSWERS
from cohortscope.operators.latest import latest_per_key
from cohortscope.operators.store import read_store, upsert_latest
from cohortscope.plans.survey_cleaning import clean_survey_responses, cleaned_select_sql
from cohortscope.plans.sql_text import CURRENT_FORMS
from cohortscope.plans.uploads import PARSE_SURVEY_UPLOADS_SQL, parse_survey_uploads
from cohortscope.session import work_path
from cohortscope.sources import empty_table, read_table

MERGED_COLUMNS = ["student_ref", "wave", "school_code", "submitted_at", *CLEANED_ANSWERS, "source", "source_id"]
KEY = ["student_ref", "wave"]
# Later submission first; on a tie the form row (priority 1) before the upload row, then the larger id.


def _form_first():
    return F.when(F.col("source") == "form", 1).otherwise(0).desc()


MERGE_ORDER = ["submitted_at", _form_first, "source_id"]


def survey_sources(clean_forms: DataFrame, parsed_uploads: DataFrame,
                   answers: Sequence[str] = CLEANED_ANSWERS) -> DataFrame:
    """Both inputs in the merged layout, tagged with ``source`` and ``source_id``."""
    forms = clean_forms.select("student_ref", "wave", "school_code", "submitted_at", *answers,
                               F.lit("form").alias("source"), F.col("response_id").alias("source_id"))
    uploads = parsed_uploads.select("student_ref", "wave", "school_code", "submitted_at", *answers,
                                    F.lit("upload").alias("source"), F.col("upload_id").alias("source_id"))
    return forms.unionByName(uploads)


def merge_survey_sources(clean_forms: DataFrame, parsed_uploads: DataFrame,
                         answers: Sequence[str] = CLEANED_ANSWERS) -> DataFrame:
    """One row per (student_ref, wave) over both sources, with the ``answers`` named."""
    return latest_per_key(survey_sources(clean_forms, parsed_uploads, answers), KEY, MERGE_ORDER)


def merged_survey_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged survey as a lazy DataFrame (for downstream analyses)."""
    clean = clean_survey_responses(read_table(spark, base_dir, "survey_responses"),
                                   read_table(spark, base_dir, "schools"))
    parsed = parse_survey_uploads(read_table(spark, base_dir, "survey_uploads"))
    return merge_survey_sources(clean, parsed)


def upsert_survey_store(spark: SparkSession, base_dir: str, store_path: str, buckets: int | None = None) -> str:
    """Batch job: upsert both sources into the survey store keyed by (student_ref, wave)."""
    clean = clean_survey_responses(read_table(spark, base_dir, "survey_responses"),
                                   read_table(spark, base_dir, "schools"))
    parsed = parse_survey_uploads(read_table(spark, base_dir, "survey_uploads"))
    upsert_latest(survey_sources(clean, parsed), store_path, KEY, MERGE_ORDER, buckets)
    return store_path


def stored_survey(spark: SparkSession, store_path: str) -> DataFrame:
    """The current rows of the survey store."""
    forms, schools, uploads = (empty_table(spark, t) for t in ("survey_responses", "schools", "survey_uploads"))
    like = survey_sources(clean_survey_responses(forms, schools), parse_survey_uploads(uploads))
    return read_store(like, store_path, KEY, MERGE_ORDER).select(*MERGED_COLUMNS)


def merge_survey_sources_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert into a fresh survey store and return its rows."""
    store = upsert_survey_store(spark, base_dir, work_path(spark, "survey_store"))
    return stored_survey(spark, store)


MERGED_SURVEY_CTE = f"""{CURRENT_FORMS},
cl AS (SELECT {cleaned_select_sql('c')} FROM cur c),
forms AS (SELECT * FROM cl WHERE school_code IN (SELECT school_code FROM schools)),
parsed AS ({PARSE_SURVEY_UPLOADS_SQL}),
both_sources AS (
  SELECT student_ref, wave, school_code, submitted_at, {', '.join(CLEANED_ANSWERS)}, 'form' AS source,
         response_id AS source_id FROM forms
  UNION ALL
  SELECT student_ref, wave, school_code, submitted_at, {', '.join(CLEANED_ANSWERS)}, 'upload' AS source,
         upload_id AS source_id FROM parsed),
merged AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY student_ref, wave
                               ORDER BY submitted_at DESC, CASE WHEN source = 'form' THEN 1 ELSE 0 END DESC,
                                        source_id DESC) AS rn
  FROM both_sources) WHERE rn = 1)"""

MERGE_SURVEY_SOURCES_SQL = f"""WITH {MERGED_SURVEY_CTE}
SELECT {', '.join(MERGED_COLUMNS)} FROM merged"""
