"""Monitoring and trend reports over the survey and grade tables.

Response monitoring (per school and wave, arrival lateness), survey trends
over waves, per-student histories and alcohol transitions between waves,
coverage of graded students by the survey, and how final grades relate to
alcohol use and parents' education.  All are aggregations with map-side
combining; per-student windows are bounded (a student has at most one merged
form per wave).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.codes import school_year_of_wave
from cohortscope.operators.distributions import box_stats_by_class
from cohortscope.plans.grades import COURSE_GRADES_CTE, current_course_grades
from cohortscope.plans.merge import MERGED_SURVEY_CTE, merged_survey_from_tables
from cohortscope.plans.modelling import SURVEY_MODEL_TABLE_SQL, course_model_table_from_tables
from cohortscope.plans.sql_text import box_sql
from cohortscope.plans.survey_cleaning import CLEAN_SURVEY_RESPONSES_SQL, clean_forms_from_tables
from cohortscope.sources import read_table

MICROS_PER_SECOND = 1_000_000
# Delay buckets of survey arrival: label and exclusive upper bound in seconds.
DELAY_BUCKETS = [("<1m", 60), ("<1h", 3600), ("<1d", 86400), ("<7d", 7 * 86400)]
LAST_BUCKET = ">=7d"


def alcohol_transitions(merged: DataFrame) -> DataFrame:
    """Counts of (measure, from_level, to_level) between each form and the student's next one."""
    by_student = Window.partitionBy("student_ref").orderBy("wave")
    pairs = (merged.select("student_ref", "wave", "Dalc", "Walc")
             .withColumn("__next_wave", F.lead("wave").over(by_student))
             .withColumn("__next_dalc", F.lead("Dalc").over(by_student))
             .withColumn("__next_walc", F.lead("Walc").over(by_student))
             .where(F.col("__next_wave").isNotNull()))
    steps = F.explode(F.array(
        F.struct(F.lit("Dalc").alias("measure"), F.col("Dalc").alias("from_level"),
                 F.col("__next_dalc").alias("to_level")),
        F.struct(F.lit("Walc").alias("measure"), F.col("Walc").alias("from_level"),
                 F.col("__next_walc").alias("to_level"))))
    return (pairs.select(steps.alias("s")).select("s.*")
            .groupBy("measure", "from_level", "to_level").agg(F.count(F.lit(1)).alias("n")))


def wave_trend(merged: DataFrame) -> DataFrame:
    """Per wave: forms and the means of Dalc, Walc and absences."""
    return merged.groupBy("wave").agg(
        F.count(F.lit(1)).alias("n_forms"), F.avg("Dalc").alias("mean_dalc"),
        F.avg("Walc").alias("mean_walc"), F.avg("absences").alias("mean_absences"))


def responses_by_school_wave(clean: DataFrame) -> DataFrame:
    """Per (school_code, wave): current forms, paper forms and forms received over a day late."""
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 24 HOURS")
    return clean.groupBy("school_code", "wave").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.count(F.when(F.col("channel") == "paper", 1)).alias("n_paper"),
        F.count(F.when(late, 1)).alias("n_late"))


def delay_bucket(submitted, received):
    """The arrival-delay bucket of a form from its submission and receipt times."""
    delay = F.unix_micros(received) - F.unix_micros(submitted)
    expr = None
    for label, seconds in DELAY_BUCKETS:
        cond = delay < F.lit(seconds * MICROS_PER_SECOND)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LAST_BUCKET))


def arrival_lateness_report(responses: DataFrame) -> DataFrame:
    """Delivered forms (each response_id once) per channel and delay bucket."""
    forms = responses.select("response_id", "channel", "submitted_at", "received_at").distinct()
    return (forms.withColumn("bucket", delay_bucket(F.col("submitted_at"), F.col("received_at")))
            .groupBy("channel", "bucket").agg(F.count(F.lit(1)).alias("n")))


def student_alcohol_profile(merged: DataFrame) -> DataFrame:
    """One row per student: latest school, waves answered and alcohol answers over time."""
    return merged.groupBy("student_ref").agg(
        F.max_by("school_code", "wave").alias("school_code"),
        F.count(F.lit(1)).alias("n_waves"), F.min("wave").alias("first_wave"), F.max("wave").alias("last_wave"),
        F.max("Dalc").alias("max_dalc"), F.max("Walc").alias("max_walc"), F.avg("Walc").alias("mean_walc"))


def school_response_coverage(grades: DataFrame, merged: DataFrame) -> DataFrame:
    """Per (school_code, school_year): graded students, how many answered a survey that year, and the share."""
    graded = current_course_grades(grades).select("school_code", "school_year", "student_ref").distinct()
    answered = (merged.select("student_ref", school_year_of_wave("wave").alias("school_year"))
                .where(F.col("school_year").isNotNull()).distinct()
                .withColumn("__answered", F.lit(1)))
    joined = graded.join(answered, on=["student_ref", "school_year"], how="left")
    return joined.groupBy("school_code", "school_year").agg(
        F.count(F.lit(1)).alias("n_graded"), F.count("__answered").alias("n_answered")).withColumn(
        "coverage", F.col("n_answered") / F.col("n_graded"))


def mean_grade_by_alcohol(model_table: DataFrame) -> DataFrame:
    """Per (subject, Walc): courses and mean final grade."""
    return model_table.groupBy("subject", "Walc").agg(F.count(F.lit(1)).alias("n"), F.avg("G3").alias("mean_g3"))


def grade_box_by_dalc(model_table: DataFrame) -> DataFrame:
    """Box statistics of final grades per workday alcohol level 1..5."""
    return box_stats_by_class(model_table.select("Dalc", "G3"), "Dalc", "G3", 1, 5)


def grade_by_parent_education(model_table: DataFrame) -> DataFrame:
    """Per (parent, education): courses, mean final grade and pass rate."""
    long = model_table.select("G3", "Medu", "Fedu").unpivot(["G3"], ["Medu", "Fedu"], "parent", "education")
    return long.groupBy("parent", "education").agg(
        F.count(F.lit(1)).alias("n"), F.avg("G3").alias("mean_g3"),
        F.avg((F.col("G3") >= 10).cast("double")).alias("pass_rate"))


def dropout_by_alcohol(model_table: DataFrame) -> DataFrame:
    """Per (measure, level): courses and the share that ended with a final grade of 0 (dropped out)."""
    long = model_table.select("G3", "Dalc", "Walc").unpivot(["G3"], ["Dalc", "Walc"], "measure", "level")
    return long.groupBy("measure", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("G3") == 0, 1)).alias("n_dropouts")).withColumn(
        "dropout_rate", F.col("n_dropouts") / F.col("n"))


# --- (spark, base_dir) entry points ----------------------------------------------------

def dropout_by_alcohol_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropout share per alcohol measure and level over the course model table."""
    return dropout_by_alcohol(course_model_table_from_tables(spark, base_dir))


def alcohol_transitions_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alcohol level transitions between a student's consecutive forms."""
    return alcohol_transitions(merged_survey_from_tables(spark, base_dir))


def wave_trend_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forms and mean alcohol and absences per wave."""
    return wave_trend(merged_survey_from_tables(spark, base_dir))


def responses_by_school_wave_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current, paper and late forms per school and wave."""
    return responses_by_school_wave(clean_forms_from_tables(spark, base_dir))


def arrival_lateness_report_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered forms per channel and delay bucket."""
    return arrival_lateness_report(read_table(spark, base_dir, "survey_responses"))


def student_alcohol_profile_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per student summarising their survey history."""
    return student_alcohol_profile(merged_survey_from_tables(spark, base_dir))


def school_response_coverage_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded students who answered a survey, per school and school year."""
    return school_response_coverage(read_table(spark, base_dir, "grade_records"),
                                    merged_survey_from_tables(spark, base_dir))


def mean_grade_by_alcohol_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean final grade per subject and weekend alcohol level."""
    return mean_grade_by_alcohol(course_model_table_from_tables(spark, base_dir))


def grade_box_by_dalc_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of final grades per workday alcohol level 1..5."""
    return grade_box_by_dalc(course_model_table_from_tables(spark, base_dir))


def grade_by_parent_education_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean final grade and pass rate per parent's education level."""
    return grade_by_parent_education(course_model_table_from_tables(spark, base_dir))


# --- reference SQL (DuckDB) -------------------------------------------------------------

ALCOHOL_TRANSITIONS_SQL = f"""WITH {MERGED_SURVEY_CTE},
s AS (SELECT Dalc, Walc, lead(wave) OVER w AS nw, lead(Dalc) OVER w AS nd, lead(Walc) OVER w AS nwa
      FROM merged WINDOW w AS (PARTITION BY student_ref ORDER BY wave))
SELECT 'Dalc' AS measure, Dalc AS from_level, nd AS to_level, count(*) AS n FROM s WHERE nw IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'Walc', Walc, nwa, count(*) FROM s WHERE nw IS NOT NULL GROUP BY ALL"""

WAVE_TREND_SQL = f"""WITH {MERGED_SURVEY_CTE}
SELECT wave, count(*) AS n_forms, avg(Dalc) AS mean_dalc, avg(Walc) AS mean_walc, avg(absences) AS mean_absences
FROM merged GROUP BY wave"""

RESPONSES_BY_SCHOOL_WAVE_SQL = f"""WITH c AS ({CLEAN_SURVEY_RESPONSES_SQL})
SELECT school_code, wave, count(*) AS n_forms, count(*) FILTER (WHERE channel = 'paper') AS n_paper,
       count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 24 HOURS) AS n_late
FROM c GROUP BY ALL"""

ARRIVAL_LATENESS_REPORT_SQL = """WITH d AS (SELECT DISTINCT response_id, channel, submitted_at, received_at FROM survey_responses),
b AS (SELECT channel, epoch_us(received_at) - epoch_us(submitted_at) AS us FROM d)
SELECT channel, CASE WHEN us < 60000000 THEN '<1m' WHEN us < 3600000000 THEN '<1h'
                     WHEN us < 86400000000 THEN '<1d' WHEN us < 604800000000 THEN '<7d' ELSE '>=7d' END AS bucket,
       count(*) AS n
FROM b GROUP BY ALL"""

STUDENT_ALCOHOL_PROFILE_SQL = f"""WITH {MERGED_SURVEY_CTE}
SELECT student_ref, arg_max(school_code, wave) AS school_code, count(*) AS n_waves, min(wave) AS first_wave,
       max(wave) AS last_wave, max(Dalc) AS max_dalc, max(Walc) AS max_walc, avg(Walc) AS mean_walc
FROM merged GROUP BY student_ref"""

SCHOOL_RESPONSE_COVERAGE_SQL = f"""WITH {MERGED_SURVEY_CTE}, {COURSE_GRADES_CTE},
g AS (SELECT DISTINCT school_code, school_year, student_ref FROM cg),
a AS (SELECT DISTINCT student_ref, CASE WHEN wave BETWEEN 1 AND 3 THEN '2024/25'
                                        WHEN wave BETWEEN 4 AND 6 THEN '2025/26' END AS school_year FROM merged)
SELECT g.school_code, g.school_year, count(*) AS n_graded, count(a.student_ref) AS n_answered,
       count(a.student_ref) / count(*) AS coverage
FROM g LEFT JOIN a ON g.student_ref = a.student_ref AND g.school_year = a.school_year GROUP BY ALL"""

MEAN_GRADE_BY_ALCOHOL_SQL = f"""SELECT subject, Walc, count(*) AS n, avg(G3) AS mean_g3
FROM ({SURVEY_MODEL_TABLE_SQL}) GROUP BY ALL"""

GRADE_BOX_BY_DALC_SQL = f"""WITH mt AS ({SURVEY_MODEL_TABLE_SQL}),
{box_sql("SELECT Dalc AS cls, CAST(G3 AS DOUBLE) AS x FROM mt WHERE Dalc BETWEEN 1 AND 5 AND G3 IS NOT NULL", "Dalc", 1, 5)}"""

GRADE_BY_PARENT_EDUCATION_SQL = f"""WITH mt AS ({SURVEY_MODEL_TABLE_SQL}),
p AS (SELECT 'Medu' AS parent, Medu AS education, G3 FROM mt UNION ALL SELECT 'Fedu', Fedu, G3 FROM mt)
SELECT parent, education, count(*) AS n, avg(G3) AS mean_g3, avg(CASE WHEN G3 >= 10 THEN 1.0 ELSE 0.0 END) AS pass_rate
FROM p GROUP BY ALL"""

DROPOUT_BY_ALCOHOL_SQL = f"""WITH mt AS ({SURVEY_MODEL_TABLE_SQL}),
p AS (SELECT 'Dalc' AS measure, Dalc AS level, G3 FROM mt UNION ALL SELECT 'Walc', Walc, G3 FROM mt)
SELECT measure, level, count(*) AS n, count(*) FILTER (WHERE G3 = 0) AS n_dropouts,
       count(*) FILTER (WHERE G3 = 0) / count(*) AS dropout_rate
FROM p GROUP BY ALL"""
