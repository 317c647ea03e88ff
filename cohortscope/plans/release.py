"""A survey table for publication that singles nobody out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.latest import latest_per_key
from cohortscope.operators.store import write_table
from cohortscope.plans.merge import MERGED_SURVEY_CTE, merged_survey_from_tables
from cohortscope.session import work_path
from cohortscope.sources import read_table

TRAITS = ["district", "sex", "Medu", "Fedu"]
RELEASED_ANSWERS = ["romantic", "freetime", "health", "Dalc", "Walc", "absences"]
#: What is shown, from all traits to the sex alone.
SHOWN = [TRAITS, ["sex", "Medu", "Fedu"], ["sex"]]


def released_traits(combinations: DataFrame, least: int = 5) -> DataFrame:
    """For each combination of traits (with its number of rows, ``n``) the traits to show; others are withheld.

    Traits are hidden step by step.  Each step counts only what the steps before did not release.
    """
    done, left = [], combinations
    for shown in SHOWN:
        sizes = left.groupBy(*[F.col(t).alias(f"_{t}") for t in shown]).agg(F.sum("n").alias("_size"))
        same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in shown]
        counted = left.join(F.broadcast(sizes), same).select(*combinations.columns, "_size")  # a few thousand at most
        done.append(counted.where(F.col("_size") >= least).select(*TRAITS, *[
            (F.col(t) if t in shown else F.lit(None).cast(combinations.schema[t].dataType)).alias(f"shown_{t}")
            for t in TRAITS]))
        left = counted.where(F.col("_size") < least).drop("_size")
    return done[0].unionByName(done[1]).unionByName(done[2])


def anonymous_survey_release(merged_forms: DataFrame, schools: DataFrame, least: int = 5) -> DataFrame:
    """Each student's last form without ids, its family traits only as far as ``least`` students share them.

    The traits alone decide what is shown, so the choice is made once for each combination of them, of which
    there are few, and then joined to the forms.
    """
    last = latest_per_key(merged_forms, ["student_ref"], ["wave"]).join(
        schools.select("school_code", "district"), "school_code", "left").select(*TRAITS, *RELEASED_ANSWERS)
    shown = released_traits(last.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")), least).withColumnsRenamed(
        {t: f"_{t}" for t in TRAITS})
    return last.join(shown, [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]).select(
        *[F.col(f"shown_{t}").alias(t) for t in TRAITS], *RELEASED_ANSWERS)


def run_anonymous_survey_release(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Batch job: write the release table to ``<out_dir>/release``."""
    released = anonymous_survey_release(merged_survey_from_tables(spark, base_dir), read_table(spark, base_dir, "schools"))
    # Sorted by what is shown, so that the order of rows tells nothing about the order of students.
    columns = [*TRAITS, *RELEASED_ANSWERS]
    return write_table(released.repartitionByRange(*columns).sortWithinPartitions(*columns), os.path.join(out_dir, "release"))


def anonymous_survey_release_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the release table into a fresh work folder and return it."""
    path = run_anonymous_survey_release(spark, base_dir, work_path(spark, "anonymous_survey_release"))
    return spark.read.parquet(path).select(*TRAITS, *RELEASED_ANSWERS)


# --- reference SQL (DuckDB) -------------------------------------------------------------

ANONYMOUS_SURVEY_RELEASE_SQL = f"""WITH {MERGED_SURVEY_CTE},
i AS (SELECT s.district, m.* FROM (
        SELECT *, row_number() OVER (PARTITION BY student_ref ORDER BY wave DESC) AS place FROM merged) m
      LEFT JOIN schools s ON s.school_code = m.school_code WHERE place = 1),
a AS (SELECT *, count(*) OVER (PARTITION BY district, sex, Medu, Fedu) AS na FROM i),
b AS (SELECT *, count(*) OVER (PARTITION BY sex, Medu, Fedu) AS nb FROM a WHERE na < 5),
c AS (SELECT *, count(*) OVER (PARTITION BY sex) AS nc FROM b WHERE nb < 5)
SELECT district, sex, Medu, Fedu, {', '.join(RELEASED_ANSWERS)} FROM a WHERE na >= 5
UNION ALL SELECT NULL, sex, Medu, Fedu, {', '.join(RELEASED_ANSWERS)} FROM b WHERE nb >= 5
UNION ALL SELECT NULL, sex, NULL, NULL, {', '.join(RELEASED_ANSWERS)} FROM c WHERE nc >= 5"""
