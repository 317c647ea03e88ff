"""Profiles of the raw survey table, as delivered.

These views apply the generic operators to the raw ``survey_responses``
rows -- every delivered row, repeated deliveries included, values exactly as
stored -- to show what the cleaning jobs will have to deal with: how codes
are spelled, how forms spread over schools and waves, where absences are
extreme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators.distributions import box_outliers_by_class, box_stats_by_class, filter_class_range
from cohortscope.operators.frequencies import compare_measures, count_by_level, count_by_pair, mean_by_group
from cohortscope.plans.sql_text import box_sql
from cohortscope.sources import read_table

MODEL_PROJECTION = ["sex", "absences", "romantic", "freetime", "Walc"]


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "survey_responses")


def raw_sex_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored spelling of ``sex`` with its row count."""
    return count_by_level(_raw(spark, base_dir), "sex")


def raw_forms_by_school_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows per stored (school_code, wave)."""
    return count_by_pair(_raw(spark, base_dir), "school_code", "wave")


def raw_mean_absences_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stored absences per stored school code, out-of-range values included."""
    return mean_by_group(_raw(spark, base_dir), "school_code", "absences")


def raw_levels_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of Dalc, Walc and freetime levels per stored sex spelling."""
    return compare_measures(_raw(spark, base_dir), ["Dalc", "Walc", "freetime"], ["sex"])


def raw_absences_box_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of stored absences per wave 1..7 (7 is always empty)."""
    return box_stats_by_class(_raw(spark, base_dir), "wave", "absences", 1, 7)


def raw_absence_outliers_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered rows whose absences lie beyond their wave's box-plot whiskers."""
    return box_outliers_by_class(_raw(spark, base_dir), "wave", "absences", 1, 7)


def raw_model_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The survey model's raw columns (features, then the target) of every delivered row."""
    return _raw(spark, base_dir).select(*MODEL_PROJECTION)


def raw_forms_in_health_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows whose stored health is 2, 3 or 4."""
    return filter_class_range(_raw(spark, base_dir), "health", 2, 4)


# --- reference SQL (DuckDB) -------------------------------------------------------------

RAW_SEX_SPELLINGS_SQL = "SELECT sex, count(*) AS n FROM survey_responses GROUP BY sex"
RAW_FORMS_BY_SCHOOL_WAVE_SQL = "SELECT school_code, wave, count(*) AS n FROM survey_responses GROUP BY ALL"
RAW_MEAN_ABSENCES_BY_SCHOOL_SQL = "SELECT school_code, avg(absences) AS mean FROM survey_responses GROUP BY ALL"
RAW_LEVELS_BY_SEX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {m} AS level, sex, count(*) AS n FROM survey_responses GROUP BY ALL"
    for m in ("Dalc", "Walc", "freetime"))
RAW_ABSENCES_BOX_BY_WAVE_SQL = "WITH " + box_sql(
    "SELECT wave AS cls, CAST(absences AS DOUBLE) AS x FROM survey_responses "
    "WHERE wave BETWEEN 1 AND 7 AND absences IS NOT NULL", "wave", 1, 7)
RAW_ABSENCE_OUTLIERS_BY_WAVE_SQL = """WITH v AS (SELECT wave AS cls, CAST(absences AS DOUBLE) AS x FROM survey_responses
                  WHERE wave BETWEEN 1 AND 7 AND absences IS NOT NULL),
f AS (SELECT cls, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY cls),
l AS (SELECT cls, q1 - 1.5::DOUBLE * (q3 - q1) AS lo, q3 + 1.5::DOUBLE * (q3 - q1) AS hi FROM f)
SELECT r.*, CASE WHEN r.absences < l.lo THEN 'low' ELSE 'high' END AS side
FROM survey_responses r JOIN l ON r.wave = l.cls
WHERE r.absences < l.lo OR r.absences > l.hi"""
RAW_MODEL_PROJECTION_SQL = "SELECT sex, absences, romantic, freetime, Walc FROM survey_responses"
RAW_FORMS_IN_HEALTH_RANGE_SQL = "SELECT * FROM survey_responses WHERE health BETWEEN 2 AND 4"
