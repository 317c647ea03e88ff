"""Answers that go together: frequent combinations, and heavy drinkers beside otherwise similar students."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.codes import CLEANED_ANSWERS, all_not_null
from cohortscope.plans.merge import merged_survey_from_tables
from cohortscope.plans.modelling import course_model_table_from_tables
from cohortscope.session import materialize

# --- combinations -------------------------------------------------------------------------


def count_together(held: DataFrame, sets: list[tuple[int, ...]]) -> list[int]:
    """How many rows of (held array<boolean>) hold all items of each set.

    Every task turns its rows into one bitmap for each item and counts a set as the bits left by all of its items.
    """
    def count(batches):
        counts = np.zeros(len(sets), np.int64)
        for batch in batches:
            column = batch.column("held")
            rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            bits = np.packbits(rows, axis=0).T.copy()
            first, common = None, None
            for i, items in enumerate(sets):  # sets that begin alike follow each other
                if items[:-1] != first:
                    first, common = items[:-1], np.bitwise_and.reduce(bits[list(items[:-1])], axis=0)
                counts[i] += np.bitwise_count(common & bits[items[-1]]).sum(dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(sets)), "n": counts})

    found = held.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    counts = dict(map(tuple, found))
    return [counts.get(i, 0) for i in range(len(sets))]


def common_answer_patterns(forms: DataFrame, answers: list[str] = CLEANED_ANSWERS, one_in: int = 5) -> DataFrame:
    """(items, size, n, lift) of every two or more answers that at least one form ``one_in`` holds together.

    An item reads column=value; missing answers give none.  ``lift`` compares the share of forms that hold all
    of them with the product of the single answers' shares.  Larger sets are made from smaller ones that are
    common, and each size is counted in one pass over the forms.  The driver holds sets, never forms.
    """
    answered = materialize(forms.select(*[F.col(c).cast("string").alias(c) for c in answers]))
    total = answered.count()
    single = (answered.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                                 for c in answers])))
              .where("value is not null").groupBy("column", "value").count().where(F.col("count") * one_in >= total))
    single = sorted((f"{r['column']}={r['value']}", r["column"], r["value"], r["count"]) for r in single.collect())
    held = materialize(answered.select(F.array(*[F.coalesce(F.col(c) == v, F.lit(False)) for _, c, v, _ in single])
                                       .alias("held"))) if single else answered
    found, common = [], [(i,) for i in range(len(single))]
    while common:
        known, sets = set(common), []
        for items in common:
            for last in range(items[-1] + 1, len(single)):
                if (*items[:-1], last) in known and single[items[-1]][1] != single[last][1]:
                    sets.append((*items, last))
        counted = [(items, n) for items, n in zip(sets, count_together(held, sets) if sets else []) if n * one_in >= total]
        common = [items for items, _ in counted]
        for items, n in counted:
            expected = math.prod(single[i][3] / total for i in items)
            found.append(([single[i][0] for i in items], len(items), n, n / total / expected))
    return forms.sparkSession.createDataFrame(found, "items array<string>, size int, n long, lift double")


def common_answer_patterns_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common combinations of all 28 answers."""
    return common_answer_patterns(merged_survey_from_tables(spark, base_dir))


# --- matched pairs --------------------------------------------------------------------------

TRAITS = ["sex", "age", "Medu", "Fedu", "studytime", "failures", "higher", "internet", "romantic", "goout", "health"]
COURSE = ["school_year", "subject"]


def trait_numbers() -> list:
    """The traits as numbers; F and yes count as 1, M and no as 0."""
    codes = ("sex", "higher", "internet", "romantic")
    return [(F.col(t).isin("F", "yes") if t in codes else F.col(t)).cast("double").alias(t) for t in TRAITS]


def matched_drinking_effect(courses: DataFrame, group_rows: int = 20_000, steps: int = 50) -> DataFrame:
    """Pairs of a heavy and a light weekend drinker of the same school year and subject who are otherwise alike.

    How likely the other answers make heavy drinking is estimated first; students for whom it is equally likely
    (to 1 / ``steps``) are alike on average in each of them.  Within such a group, and a share of it where it
    has more than ``group_rows`` courses, heavy and light drinkers are numbered at random and equal numbers form
    a pair.  Grades play no part, and no course is in two pairs.
    """
    heavy = F.when(F.col("Walc") >= 4, 1.0).when(F.col("Walc") <= 2, 0.0)
    rows = materialize(courses.where(all_not_null([*TRAITS, "Walc"])).where("Walc != 3").select(
        *COURSE, "student_ref", "G3", heavy.alias("heavy"), *trait_numbers()))
    if rows.select("heavy").distinct().count() < 2:
        return _pairs(rows.withColumn("number", F.lit(0)).limit(0), COURSE)
    model = Pipeline(stages=[VectorAssembler(inputCols=TRAITS, outputCol="traits"),
                             LogisticRegression(featuresCol="traits", labelCol="heavy")]).fit(rows)
    likely = F.floor(F.get(vector_to_array("probability"), F.lit(1)) * steps).cast("int")
    scored = materialize(model.transform(rows).select(*COURSE, "student_ref", "G3", "heavy", likely.alias("likely")))
    sizes = scored.groupBy(*COURSE, "likely").agg(F.ceil(F.count(F.lit(1)) / group_rows).alias("parts"))
    group = [*COURSE, "likely", "part"]
    dealt = scored.join(F.broadcast(sizes), [*COURSE, "likely"]).withColumn(  # at most ``steps`` rows for each course
        "part", F.pmod(F.xxhash64("student_ref"), F.col("parts")))
    order = Window.partitionBy(*group, "heavy").orderBy(F.xxhash64(F.lit(1), "student_ref"), "student_ref")
    return _pairs(dealt.withColumn("number", F.row_number().over(order)), group)


def _pairs(numbered: DataFrame, group: list[str]) -> DataFrame:
    sides = [numbered.where(F.col("heavy") == side).select(
        *group, "number", F.col("student_ref").alias(f"{name}_student"), F.col("G3").alias(f"{name}_g3"))
        for side, name in ((1.0, "heavy"), (0.0, "light"))]
    return sides[0].join(sides[1], [*group, "number"]).select(
        *COURSE, "heavy_student", "light_student", "heavy_g3", "light_g3")


def matched_drinking_effect_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched pairs over the course model table."""
    return matched_drinking_effect(course_model_table_from_tables(spark, base_dir))
