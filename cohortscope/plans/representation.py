"""How far the survey's answers speak for all students: weights for those who answered, and sure ranges of means."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import school_year_of_wave
from cohortscope.plans.grades import current_course_grades
from cohortscope.plans.merge import merged_survey_from_tables
from cohortscope.sources import read_table

# --- weights ------------------------------------------------------------------------------


def graded_students(grades: DataFrame, schools: DataFrame) -> DataFrame:
    """(student_ref, school_year, district, failed): every student with a course in a school year.

    The district is that of the school of the course whose subject sorts first; ``failed`` tells whether a
    final grade of the year is below 10.
    """
    students = current_course_grades(grades).groupBy("student_ref", "school_year").agg(
        F.min_by("school_code", "subject").alias("school_code"),
        F.coalesce(F.bool_or(F.col("G3") < 10), F.lit(False)).alias("failed"))
    return students.join(schools.select("school_code", "district"), "school_code", "left").select(
        "student_ref", "school_year", "district", "failed")


def fit_weights(cells: pd.DataFrame) -> pd.DataFrame:
    """The weights of one wave's respondents who passed and who failed, for each district.

    A weight is a factor of the district times one of ``failed``.  For a given ratio of the latter two, each
    district's factor follows from its number of students, and the weighted number of students who failed
    grows with the ratio, so halving an interval finds it.  Without a solution all weights are missing.
    """
    passed, failed = cells["passed"].to_numpy(float), cells["failed"].to_numpy(float)
    students, wanted = cells["students"].to_numpy(float), cells["students_failed"].sum()
    mixed = (passed > 0) & (failed > 0)

    def factors(log_ratio: float) -> tuple[np.ndarray, np.ndarray]:
        # Written so that neither a very small nor a very large ratio overflows.
        low, high = np.exp(min(0.0, -log_ratio)), np.exp(min(0.0, log_ratio))
        base = students / (passed * low + failed * high)
        return base * low, base * high

    only_failed = students[(passed == 0) & (failed > 0)].sum()
    solvable = only_failed < wanted < only_failed + students[mixed].sum() if mixed.any() else wanted == only_failed
    low, high = -50.0, 50.0
    while solvable and high - low > 1e-13:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if (factors(middle)[1] * failed).sum() < wanted:
            low = middle
        else:
            high = middle
    of_passed, of_failed = factors((low + high) / 2) if solvable else (np.nan, np.nan)
    return cells[["wave", "district"]].assign(of_passed=of_passed, of_failed=of_failed)


def response_weights(merged_forms: DataFrame, grades: DataFrame, schools: DataFrame) -> DataFrame:
    """Weights that let each wave's respondents stand for all graded students of that school year.

    In each wave the weights add up to the number of students in every district, and to those who failed a
    course and those who did not.  Districts without respondents are left out of a wave's totals; where no
    positive weights do this, the wave's weights are NULL.
    """
    students = graded_students(grades, schools)
    respondents = (merged_forms.select("wave", "student_ref", school_year_of_wave("wave").alias("school_year"))
                   .join(students, ["student_ref", "school_year"]))
    answered = respondents.groupBy("wave", "school_year", "district").agg(
        F.count_if(~F.col("failed")).alias("passed"), F.count_if("failed").alias("failed"))
    totals = students.groupBy(F.col("school_year").alias("year"), F.col("district").alias("place")).agg(
        F.count(F.lit(1)).alias("students"), F.count_if("failed").alias("students_failed"))
    cells = answered.join(totals, (F.col("school_year") == F.col("year")) & F.col("district").eqNullSafe(F.col("place")))
    # One row for each district, however many students there are.
    factors = cells.groupBy("wave").applyInPandas(
        fit_weights, "wave int, district string, of_passed double, of_failed double").withColumnsRenamed(
        {"wave": "of_wave", "district": "of_district"})
    weight = F.nanvl(F.when(F.col("failed"), F.col("of_failed")).otherwise(F.col("of_passed")), F.lit(None))
    return (respondents.join(factors, (F.col("wave") == F.col("of_wave"))
                             & F.col("district").eqNullSafe(F.col("of_district")))
            .select("wave", "student_ref", "district", "failed", weight.alias("weight")))


def response_weights_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of all survey answers by wave and student."""
    return response_weights(merged_survey_from_tables(spark, base_dir), read_table(spark, base_dir, "grade_records"),
                            read_table(spark, base_dir, "schools"))


# --- intervals ------------------------------------------------------------------------------

INTERVAL_MEASURES = ["Dalc", "Walc", "absences"]
RESAMPLES = 4000


def resampled_interval(kinds: pd.DataFrame) -> pd.DataFrame:
    """Mean and 95% interval of one district and measure, from how many students have which (total, forms).

    Drawing students with replacement is drawing how many of each kind there are.
    """
    first = kinds.iloc[0]
    students, total, forms = (kinds[c].to_numpy() for c in ("students", "total", "forms"))
    random = np.random.default_rng(zlib.crc32(f"{first['district']}:{first['measure']}".encode()))
    means, step = [], max(1, 2_000_000 // len(kinds))
    for start in range(0, RESAMPLES, step):
        drawn = random.multinomial(students.sum(), students / students.sum(), min(step, RESAMPLES - start))
        means.append(drawn @ total / (drawn @ forms))
    low, high = np.quantile(np.concatenate(means), [0.025, 0.975])
    return pd.DataFrame({"district": [first["district"]], "measure": [first["measure"]],
                         "n_forms": [(students * forms).sum()], "n_students": [students.sum()],
                         "mean": [(students * total).sum() / (students * forms).sum()], "low": [low], "high": [high]})


def survey_mean_intervals(merged_forms: DataFrame, schools: DataFrame) -> DataFrame:
    """Mean alcohol use and absences per district with 95% intervals that respect repeated answers.

    Students, not forms, are drawn again and again, each with all their forms in the district.  Answers are
    small numbers, so the students of a district shrink to a short table of how many gave which total in how
    many forms, and only that is resampled.
    """
    located = merged_forms.join(schools.select("school_code", "district"), "school_code", "left")
    answers = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value"))
                                 for m in INTERVAL_MEASURES]))
    by_student = located.select("student_ref", "district", answers).where("value is not null").groupBy(
        "district", "measure", "student_ref").agg(F.sum("value").alias("total"), F.count("value").alias("forms"))
    kinds = by_student.groupBy("district", "measure", "total", "forms").agg(F.count(F.lit(1)).alias("students"))
    return kinds.groupBy("district", "measure").applyInPandas(
        resampled_interval, "district string, measure string, n_forms long, n_students long, mean double, low double,"
                            " high double")


def survey_mean_intervals_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means with intervals over forms and uploads."""
    return survey_mean_intervals(merged_survey_from_tables(spark, base_dir), read_table(spark, base_dir, "schools"))
