"""Sketch-based statistics for very large or very skewed inputs.

Exact quantiles need every distinct value of a group in one place; a
quantile sketch (``percentile_approx``) and a HyperLogLog++ distinct counter
(``approx_count_distinct``) are mergeable, so each task summarises its own
rows and only fixed-size sketches are shuffled, whatever the size of the
hottest group.  The rank error of the quantiles is about ``1 / accuracy``;
the relative standard error of the distinct counts is ``rsd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import clean_school_code
from cohortscope.operators.distributions import approx_box_stats_by_class, approx_quantiles
from cohortscope.operators.latest import current_forms
from cohortscope.sources import read_table

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_absences_box_by_health(responses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Box statistics of absences per health level 1..5 with sketch quartiles."""
    forms = current_forms(responses).select("health", "absences")
    return approx_box_stats_by_class(forms, "health", "absences", 1, 5, accuracy)


def approx_distinct_students_by_school(responses: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct students per cleaned school code (repeated rows never change it)."""
    return responses.groupBy(clean_school_code().alias("school_code")).agg(
        F.approx_count_distinct("student_ref", rsd).cast("long").alias("n_students"))


def approx_absence_percentiles_by_school(responses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of absences (0..300) per school over current forms."""
    forms = current_forms(responses).select(clean_school_code().alias("school_code"), "absences")
    valid = forms.where(F.col("absences").between(0, 300))
    q = approx_quantiles(valid, ["school_code"], "absences", [0.5, 0.9, 0.99], accuracy)
    return q.select("school_code", F.col("n").cast("long").alias("n"),
                    F.col("quantiles")[0].cast("double").alias("p50"),
                    F.col("quantiles")[1].cast("double").alias("p90"),
                    F.col("quantiles")[2].cast("double").alias("p99"))


def approx_box_stats_by_class_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch box statistics of absences per health level 1..5."""
    return approx_absences_box_by_health(read_table(spark, base_dir, "survey_responses"))


def approx_distinct_students_by_school_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct students per school."""
    return approx_distinct_students_by_school(read_table(spark, base_dir, "survey_responses"))


def approx_absence_percentiles_by_school_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch median, 90th and 99th percentile of absences per school."""
    return approx_absence_percentiles_by_school(read_table(spark, base_dir, "survey_responses"))
