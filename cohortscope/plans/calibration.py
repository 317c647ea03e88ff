"""Correcting grade forecasts by what earlier forecasts turned out to be worth."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.plans.grades import COURSE_KEY, current_course_grades, latest_grade_forecasts
from cohortscope.session import materialize
from cohortscope.sources import read_table

CALIBRATED_COLUMNS = [*COURSE_KEY, "forecast_grade", "calibrated_grade", "G3"]


def forecast_calibration(forecasts: DataFrame, grades: DataFrame, learn_year: str = "2024/25",
                         apply_year: str = "2025/26") -> DataFrame:
    """Every forecast of ``apply_year`` with the final grade that such forecasts led to in ``learn_year``.

    Per subject the correction is the non-falling function of the forecast with the least squared error.
    Courses are first averaged by forecast, so fitting meets each forecast grade once.  A subject that
    had no graded forecast to learn from gets NULL.
    """
    latest = latest_grade_forecasts(forecasts).where("forecast_grade is not null and not isnan(forecast_grade)")
    courses = latest.join(current_course_grades(grades).select(*COURSE_KEY, "G3"), COURSE_KEY, "left").select(
        *COURSE_KEY, "forecast_grade", "G3")
    learned = materialize(courses.where((F.col("school_year") == learn_year) & F.col("G3").isNotNull())
                          .groupBy("subject", "forecast_grade").agg(F.avg("G3").alias("mean_g3"),
                                                                    F.count(F.lit(1)).cast("double").alias("n")))
    wanted = courses.where(F.col("school_year") == apply_year)
    subjects = [r["subject"] for r in learned.select("subject").distinct().collect()]  # a handful
    fit = IsotonicRegression(featuresCol="forecast_grade", labelCol="mean_g3", weightCol="n",
                             predictionCol="calibrated_grade")
    parts = [fit.fit(learned.where(F.col("subject") == s)).transform(wanted.where(F.col("subject") == s))
             for s in subjects]
    unknown = wanted.where(~F.col("subject").isin(subjects)).withColumn("calibrated_grade", F.lit(None).cast("double"))
    return reduce(DataFrame.unionByName, [part.select(*CALIBRATED_COLUMNS) for part in [*parts, unknown]])


def forecast_calibration_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """This year's forecasts, corrected by last year's."""
    return forecast_calibration(read_table(spark, base_dir, "grade_forecasts"), read_table(spark, base_dir, "grade_records"))
