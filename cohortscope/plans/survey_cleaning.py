"""Cleaning raw survey forms and reporting on their quality.

``clean_survey_responses`` keeps one form per (student, wave) -- the latest
submission -- normalises coded answers and school codes, turns out-of-range
integers into NULL, and sends forms of schools missing from the register to a
quarantine table.  ``survey_validation_report`` counts, per column, how many
values were missing, invalid or needed normalising.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import (
    CLEANED_ANSWERS,
    CODED_VALUES,
    INTEGER_RANGES,
    clean_answer,
    clean_school_code,
)
from cohortscope.operators.latest import current_forms
from cohortscope.operators.store import write_table
from cohortscope.plans.sql_text import CURRENT_FORMS
from cohortscope.session import work_path
from cohortscope.sources import SURVEY_RESPONSES, read_table

RESPONSE_COLUMNS = SURVEY_RESPONSES.fieldNames()
UNKNOWN_SCHOOL = "unknown school"


def _known_schools(schools: DataFrame) -> DataFrame:
    return schools.select("school_code", F.lit(True).alias("__known")).distinct()


def cleaned_columns() -> list[Column]:
    """The cleaning rules, as expressions over a raw survey row, in table order."""
    out = []
    for name in RESPONSE_COLUMNS:
        if name == "school_code":
            out.append(clean_school_code().alias(name))
        elif name == "channel" or name in CLEANED_ANSWERS:
            out.append(clean_answer(name).alias(name))
        else:
            out.append(F.col(name))
    return out


def with_known_schools(responses: DataFrame, schools: DataFrame) -> DataFrame:
    """Cleaned forms, each with whether its school is in the register."""
    known = schools.select("school_code", F.lit(True).alias("_known")).distinct()
    return responses.select(*cleaned_columns()).join(known, on="school_code", how="left").select(
        *RESPONSE_COLUMNS, F.coalesce(F.col("_known"), F.lit(False)).alias("_known"))


def _flagged(responses: DataFrame, schools: DataFrame) -> DataFrame:
    chosen = current_forms(responses).select(*cleaned_columns())
    return chosen.join(_known_schools(schools), on="school_code", how="left")


def clean_survey_responses(responses: DataFrame, schools: DataFrame) -> DataFrame:
    """One cleaned form per (student_ref, wave), known schools only, in the input's column layout."""
    flagged = _flagged(responses, schools)
    return flagged.where(F.col("__known")).select(*RESPONSE_COLUMNS)


def quarantined_survey_responses(responses: DataFrame, schools: DataFrame) -> DataFrame:
    """The chosen forms whose cleaned school code is not in the register, with ``quarantine_reason``."""
    flagged = _flagged(responses, schools)
    return flagged.where(F.col("__known").isNull()).select(
        *RESPONSE_COLUMNS, F.lit(UNKNOWN_SCHOOL).alias("quarantine_reason"))


def run_clean_survey_responses(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Batch job: write ``<out_dir>/clean`` and ``<out_dir>/quarantine``.

    A form is quarantined if it is the latest of those from unknown schools and
    its student and wave have no clean form, so only forms of unknown schools and
    the keys of the clean table are read for it.  Both tables are written with
    overwrite, so a re-run on the same input leaves the same tables.
    """
    responses = read_table(spark, base_dir, "survey_responses")
    schools = read_table(spark, base_dir, "schools")
    clean = write_table(clean_survey_responses(responses, schools), os.path.join(out_dir, "clean"))
    settled = spark.read.schema(SURVEY_RESPONSES).parquet(clean).selectExpr("student_ref _student", "wave _wave")
    unknown = responses.join(schools.select(F.col("school_code").alias("_code")),
                             clean_school_code() == F.col("_code"), "left_anti")
    left = quarantined_survey_responses(unknown, schools).join(
        settled, F.expr("student_ref <=> _student and wave <=> _wave"), "left_anti")
    return {"clean": clean, "quarantine": write_table(left, os.path.join(out_dir, "quarantine"))}


def clean_survey_responses_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh work folder and return the written clean table."""
    paths = run_clean_survey_responses(spark, base_dir, work_path(spark, "clean_survey_responses"))
    return spark.read.schema(SURVEY_RESPONSES).parquet(paths["clean"])


def clean_forms_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean survey table as a lazy DataFrame (for downstream jobs)."""
    return clean_survey_responses(read_table(spark, base_dir, "survey_responses"),
                                  read_table(spark, base_dir, "schools"))


# --- validation report -------------------------------------------------------------

VALIDATED_COLUMNS = ["school_code"] + CLEANED_ANSWERS


def survey_validation_report(responses: DataFrame, schools: DataFrame) -> DataFrame:
    """Per (column_name, problem): how many distinct forms had a missing, invalid or normalised value.

    Forms are counted once per response_id.  Two extra rows under column '*'
    count repeated deliveries and superseded forms.  Only counts above zero
    are reported.  Repeated deliveries are removed by grouping on the id and
    the validated answers only (short codes and integers; the free-text
    comment is never shuffled), with map-side combining of copies.  The
    distinct (student_ref, wave) pairs are counted on their own, so that the
    many counters are never grouped by them.
    """
    distinct_forms = (responses.select("response_id", "student_ref", "wave", *VALIDATED_COLUMNS)
                      .groupBy("response_id", "student_ref", "wave", *VALIDATED_COLUMNS)
                      .agg(F.count(F.lit(1)).alias("__copies")))
    known = _known_schools(schools).withColumnRenamed("school_code", "__clean_code")
    forms = (distinct_forms.withColumn("__clean_code", clean_school_code())
             .join(known, on="__clean_code", how="left"))
    aggs = [F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__ids")]
    problems = []
    for name in VALIDATED_COLUMNS:
        raw = F.col(name)
        if name == "school_code":
            valid = F.col("__known").isNotNull()
            cleaned = F.col("__clean_code")
        else:
            cleaned = clean_answer(name)
            valid = cleaned.isNotNull()
        checks = {"missing": raw.isNull(), "invalid": raw.isNotNull() & ~valid}
        if name == "school_code" or name in CODED_VALUES:
            checks["normalised"] = valid & (cleaned != raw)
        for problem, cond in checks.items():
            alias = f"__{name}__{problem}"
            aggs.append(F.count(F.when(cond, 1)).alias(alias))
            problems.append((name, problem, alias))
    totals = forms.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"), F.col(a).alias("n"))
               for c, p, a in problems]
    entries.append(F.struct(F.lit("*").alias("column_name"), F.lit("repeated_delivery").alias("problem"),
                            (F.col("__rows") - F.col("__ids")).alias("n")))
    entries.append(F.struct(F.lit("*").alias("column_name"), F.lit("superseded").alias("problem"),
                            F.col("__ids").alias("n")))
    long = totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    current = responses.select("student_ref", "wave").distinct().selectExpr(
        "'*' column_name", "'superseded' problem", "-1L n")
    return (long.unionByName(current).groupBy("column_name", "problem")
            .agg(F.sum("n").cast("long").alias("n")).where(F.col("n") > 0))


def survey_validation_report_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts of the raw survey forms."""
    return survey_validation_report(read_table(spark, base_dir, "survey_responses"),
                                    read_table(spark, base_dir, "schools"))


# --- reference SQL (DuckDB) ---------------------------------------------------------

def sql_clean_expr(name: str, expr: str) -> str:
    """The cleaning rule of one column as a DuckDB SQL expression over ``expr``."""
    if name == "school_code":
        return f"upper(trim({expr}))"
    if name in CODED_VALUES:
        cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in CODED_VALUES[name])
        return f"CASE lower(trim({expr})) {cases} END"
    if name in INTEGER_RANGES:
        lo, hi = INTEGER_RANGES[name]
        return f"CASE WHEN {expr} BETWEEN {lo} AND {hi} THEN {expr} END"
    return expr


def cleaned_select_sql(source_alias: str = "c") -> str:
    """SELECT list applying the cleaning rules to a raw survey row, in table order."""
    parts = []
    for name in RESPONSE_COLUMNS:
        if name == "school_code" or name == "channel" or name in CLEANED_ANSWERS:
            parts.append(f"{sql_clean_expr(name, f'{source_alias}.{name}')} AS {name}")
        else:
            parts.append(f"{source_alias}.{name}")
    return ", ".join(parts)


CLEAN_SURVEY_RESPONSES_SQL = f"""WITH {CURRENT_FORMS},
cl AS (SELECT {cleaned_select_sql('c')} FROM cur c)
SELECT * FROM cl WHERE school_code IN (SELECT school_code FROM schools)"""


def _validation_sql() -> str:
    rows = []
    for name in VALIDATED_COLUMNS:
        if name == "school_code":
            valid = "upper(trim(school_code)) IN (SELECT school_code FROM schools)"
            cleaned = "upper(trim(school_code))"
        else:
            cleaned = sql_clean_expr(name, name)
            valid = f"({cleaned}) IS NOT NULL"
        rows.append(f"SELECT '{name}' AS column_name, 'missing' AS problem, count(*) FILTER (WHERE {name} IS NULL) AS n FROM d")
        rows.append(f"SELECT '{name}', 'invalid', count(*) FILTER (WHERE {name} IS NOT NULL AND NOT ({valid})) FROM d")
        if name == "school_code" or name in CODED_VALUES:
            rows.append(f"SELECT '{name}', 'normalised', count(*) FILTER (WHERE ({valid}) AND ({cleaned}) <> {name}) FROM d")
    rows.append("SELECT '*', 'repeated_delivery', (SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM d)")
    rows.append("SELECT '*', 'superseded', (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT student_ref, wave FROM d))")
    body = "\nUNION ALL ".join(rows)
    return f"""WITH d AS (SELECT DISTINCT ON (response_id) * FROM survey_responses),
r AS ({body})
SELECT column_name, problem, CAST(n AS BIGINT) AS n FROM r WHERE n > 0"""


SURVEY_VALIDATION_REPORT_SQL = _validation_sql()
