"""Course grades, teachers' forecasts and how well the forecasts hold up.

The grade feed sends several records per course (interim, final, later
corrections); the current grade of a course is its latest record.  Forecasts
work the same way.  Both reductions partition by the course key, so joining
current grades to current forecasts reuses that partitioning instead of
shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import clean_school_code, grade_band, in_range
from cohortscope.operators.distributions import approx_quantiles
from cohortscope.operators.latest import latest_per_key
from cohortscope.operators.metrics import class_counts, regression_metrics, report_from_counts, summary_from_counts
from cohortscope.operators.store import merge_batches, read_store, upsert_latest
from cohortscope.session import work_path
from cohortscope.sources import empty_table, read_table

COURSE_KEY = ["student_ref", "school_year", "subject"]
COURSE_COLUMNS = COURSE_KEY + ["school_code", "G1", "G2", "G3", "record_kind", "record_id", "recorded_at"]
FORECAST_COLUMNS = COURSE_KEY + ["forecast_id", "forecast_grade", "forecast_band", "made_by", "made_at"]
RECORD_ORDER = ["recorded_at", "record_id"]
FORECAST_ORDER = ["made_at", "forecast_id"]


def clean_grade_rows(records: DataFrame) -> DataFrame:
    """Grade records in the course-table layout: grades outside 0..20 are NULL, codes normalised."""
    return records.select(
        *COURSE_KEY, clean_school_code().alias("school_code"),
        *[in_range(g, 0, 20).alias(g) for g in ("G1", "G2", "G3")],
        "record_kind", "record_id", "recorded_at")


def current_course_grades(records: DataFrame) -> DataFrame:
    """One row per course: its latest record by (recorded_at, record_id)."""
    return latest_per_key(clean_grade_rows(records), COURSE_KEY, RECORD_ORDER).select(*COURSE_COLUMNS)


def upsert_course_grades(records: DataFrame, store_path: str, buckets: int | None = None,
                         batch: int | None = None) -> str:
    """Merge grade records into the course-grade store; an older record never replaces a newer one."""
    upsert_latest(clean_grade_rows(records), store_path, COURSE_KEY, RECORD_ORDER, buckets, batch)
    return store_path


def stored_course_grades(spark: SparkSession, store_path: str, **options) -> DataFrame:
    """The current course grades of a store; ``options`` are those of ``read_store``."""
    like = clean_grade_rows(empty_table(spark, "grade_records"))
    return read_store(like, store_path, COURSE_KEY, RECORD_ORDER, **options).select(*COURSE_COLUMNS)


def merge_course_grades(spark: SparkSession, store_path: str, buckets: int | None = None) -> None:
    """Merge the gathered batches of a course-grade store."""
    merge_batches(clean_grade_rows(empty_table(spark, "grade_records")), store_path, COURSE_KEY, RECORD_ORDER, buckets)


def upsert_grade_records_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the merge into a fresh course-grade store and return its rows."""
    store = upsert_course_grades(read_table(spark, base_dir, "grade_records"), work_path(spark, "course_grades"))
    return stored_course_grades(spark, store)


def course_grades_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current course grades as a lazy DataFrame."""
    return current_course_grades(read_table(spark, base_dir, "grade_records"))


def latest_grade_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per course: the latest forecast by (made_at, forecast_id), NULL values included."""
    return latest_per_key(forecasts, COURSE_KEY, FORECAST_ORDER).select(*FORECAST_COLUMNS)


def write_latest_forecasts(forecasts: DataFrame, store_path: str, buckets: int | None = None,
                           batch: int | None = None) -> str:
    """Merge forecasts into the current-forecast store."""
    upsert_latest(forecasts.select(*FORECAST_COLUMNS), store_path, COURSE_KEY, FORECAST_ORDER, buckets, batch)
    return store_path


def stored_forecasts(spark: SparkSession, store_path: str, **options) -> DataFrame:
    """The current forecasts of a store; ``options`` are those of ``read_store``."""
    like = empty_table(spark, "grade_forecasts").select(*FORECAST_COLUMNS)
    return read_store(like, store_path, COURSE_KEY, FORECAST_ORDER, **options)


def merge_forecasts(spark: SparkSession, store_path: str, buckets: int | None = None) -> None:
    """Merge the gathered batches of a current-forecast store."""
    like = empty_table(spark, "grade_forecasts").select(*FORECAST_COLUMNS)
    merge_batches(like, store_path, COURSE_KEY, FORECAST_ORDER, buckets)


def latest_grade_forecasts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current-forecast table into a fresh store and return its rows."""
    store = write_latest_forecasts(read_table(spark, base_dir, "grade_forecasts"), work_path(spark, "forecasts"))
    return stored_forecasts(spark, store)


def forecasts_with_grades(grades: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Current forecasts joined to current grades on the course key."""
    return current_course_grades(grades).join(latest_grade_forecasts(forecasts), on=COURSE_KEY, how="inner")


def forecast_accuracy(grades: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Error metrics of the latest forecast against the current final grade, per school year and subject."""
    pairs = forecasts_with_grades(grades, forecasts)
    return regression_metrics(pairs, "G3", "forecast_grade", by=["school_year", "subject"])


def _band_pairs(grades: DataFrame, forecasts: DataFrame) -> DataFrame:
    pairs = forecasts_with_grades(grades, forecasts)
    return pairs.where(F.col("forecast_band").isNotNull() & F.col("G3").isNotNull()).select(
        grade_band("G3").alias("band"), F.col("forecast_band").cast("int").alias("forecast_band"))


def forecast_band_report(grades: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per band: precision, recall, F1 and support of forecast bands against final-grade bands."""
    return report_from_counts(class_counts(_band_pairs(grades, forecasts), "band", "forecast_band"))


def forecast_band_summary(grades: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Accuracy with macro and weighted averages of the band report."""
    return summary_from_counts(class_counts(_band_pairs(grades, forecasts), "band", "forecast_band"))


def forecast_bias_by_author(grades: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per (school_year, subject, made_by): courses, mean signed and mean absolute forecast error.

    A positive ``mean_error`` means the latest forecasts ran above the final grade.
    """
    pairs = forecasts_with_grades(grades, forecasts).where(
        F.col("forecast_grade").isNotNull() & F.col("G3").isNotNull())
    err = F.col("forecast_grade") - F.col("G3").cast("double")
    return pairs.groupBy("school_year", "subject", "made_by").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_error"), F.avg(F.abs(err)).alias("mean_abs_error"))


def course_grade_summary(grades: DataFrame, schools: DataFrame) -> DataFrame:
    """Per (school_year, subject, district): courses, mean grades, dropouts and pass rate."""
    courses = current_course_grades(grades).join(
        schools.select("school_code", "district"), on="school_code", how="left")
    graded = F.col("G3").isNotNull()
    return courses.groupBy("school_year", "subject", "district").agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.avg("G1").alias("mean_g1"), F.avg("G2").alias("mean_g2"), F.avg("G3").alias("mean_g3"),
        F.count(F.when(F.col("G3") == 0, 1)).alias("n_dropouts"),
        F.try_divide(F.count(F.when(F.col("G3") >= 10, 1)), F.count(F.when(graded, 1))).alias("pass_rate"))


def grade_change_report(records: DataFrame) -> DataFrame:
    """Per school and school year: how many final grades changed after they were first reported.

    A course's first grade is its earliest valid G3, its current one that of
    its latest record.  Courses that never had a grade are left out.  Both come
    from one aggregation, which combines before the shuffle.
    """
    arrival = F.struct("recorded_at", "record_id")
    courses = clean_grade_rows(records).groupBy(*COURSE_KEY).agg(
        F.min_by("G3", F.when(F.col("G3").isNotNull(), arrival)).alias("first"),
        F.max_by(F.struct("school_code", "G3"), arrival).alias("current"))
    first, now = F.col("first"), F.col("current.G3")
    return (courses.where(first.isNotNull()).groupBy("current.school_code", "school_year").agg(
        F.count(F.lit(1)).alias("n_courses"), F.count_if(now != first).alias("n_changed"),
        F.count_if(now.isNull()).alias("n_withdrawn"), F.count_if((first < 10) & (now >= 10)).alias("n_now_passed"),
        F.count_if((first >= 10) & (now < 10)).alias("n_now_failed")))


def approx_grade_quantiles_by_subject(grades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles of current final grades per school year and subject (long format)."""
    deciles = [d / 10 for d in range(1, 10)]
    q = approx_quantiles(current_course_grades(grades).where(F.col("G3").isNotNull()),
                         ["school_year", "subject"], "G3", deciles, accuracy)
    return q.select("school_year", "subject", F.posexplode("quantiles").alias("i", "g3_quantile"), "n") \
        .select("school_year", "subject", (F.col("i") + 1).cast("int").alias("decile"),
                F.col("n").cast("long").alias("n"), F.col("g3_quantile").cast("double").alias("g3_quantile"))


# --- (spark, base_dir) entry points ----------------------------------------------------

def _gf(spark, base_dir):
    return read_table(spark, base_dir, "grade_records"), read_table(spark, base_dir, "grade_forecasts")


def forecast_accuracy_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast error metrics per school year and subject."""
    return forecast_accuracy(*_gf(spark, base_dir))


def forecast_band_report_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-band precision, recall, F1 and support of forecast bands."""
    return forecast_band_report(*_gf(spark, base_dir))


def forecast_band_summary_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy with macro and weighted averages of the forecast bands."""
    return forecast_band_summary(*_gf(spark, base_dir))


def forecast_bias_by_author_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean signed and absolute forecast error per year, subject and author."""
    return forecast_bias_by_author(*_gf(spark, base_dir))


def course_grade_summary_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade overview per school year, subject and district."""
    return course_grade_summary(read_table(spark, base_dir, "grade_records"), read_table(spark, base_dir, "schools"))


def grade_change_report_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed and withdrawn final grades per school and school year."""
    return grade_change_report(read_table(spark, base_dir, "grade_records"))


def approx_grade_quantiles_by_subject_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch deciles of final grades per school year and subject."""
    return approx_grade_quantiles_by_subject(read_table(spark, base_dir, "grade_records"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

COURSE_GRADES_CTE = """cg AS (
  SELECT student_ref, school_year, subject, upper(trim(school_code)) AS school_code,
         CASE WHEN G1 BETWEEN 0 AND 20 THEN G1 END AS G1, CASE WHEN G2 BETWEEN 0 AND 20 THEN G2 END AS G2,
         CASE WHEN G3 BETWEEN 0 AND 20 THEN G3 END AS G3, record_kind, record_id, recorded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY student_ref, school_year, subject
                                     ORDER BY recorded_at DESC, record_id DESC) AS rn FROM grade_records)
  WHERE rn = 1)"""

FORECASTS_CTE = """fc AS (
  SELECT student_ref, school_year, subject, forecast_id, forecast_grade, forecast_band, made_by, made_at
  FROM (SELECT *, row_number() OVER (PARTITION BY student_ref, school_year, subject
                                     ORDER BY made_at DESC, forecast_id DESC) AS rn FROM grade_forecasts)
  WHERE rn = 1)"""

UPSERT_GRADE_RECORDS_SQL = f"WITH {COURSE_GRADES_CTE} SELECT * FROM cg"
LATEST_GRADE_FORECASTS_SQL = f"WITH {FORECASTS_CTE} SELECT * FROM fc"

FORECAST_ACCURACY_SQL = f"""WITH {COURSE_GRADES_CTE}, {FORECASTS_CTE},
p AS (SELECT cg.school_year, cg.subject, CAST(cg.G3 AS DOUBLE) AS y, fc.forecast_grade AS yhat
      FROM cg JOIN fc USING (student_ref, school_year, subject)
      WHERE cg.G3 IS NOT NULL AND fc.forecast_grade IS NOT NULL),
a AS (SELECT school_year, subject, count(*) AS n, avg((y - yhat) * (y - yhat)) AS mse,
             avg(abs(y - yhat)) AS mae, var_pop(y) AS v FROM p GROUP BY ALL)
SELECT school_year, subject, n, sqrt(mse) AS rmse, mse, mae,
       CASE WHEN v <> 0 THEN 1 - mse / v END AS r2 FROM a"""

_BAND_SQL = "CASE WHEN G3 >= 16 THEN 4 WHEN G3 >= 14 THEN 3 WHEN G3 >= 12 THEN 2 WHEN G3 >= 10 THEN 1 ELSE 0 END"

BAND_COUNTS_CTE = f"""{COURSE_GRADES_CTE}, {FORECASTS_CTE},
p AS (SELECT {_BAND_SQL} AS y, fc.forecast_band AS yhat FROM cg JOIN fc USING (student_ref, school_year, subject)
      WHERE cg.G3 IS NOT NULL AND fc.forecast_band IS NOT NULL)"""


def _report_ctes(pairs_cte: str) -> str:
    return f"""{pairs_cte},
k AS (SELECT y AS label FROM p UNION SELECT yhat FROM p),
c AS (SELECT k.label,
             (SELECT count(*) FROM p WHERE p.y = k.label AND p.yhat = k.label) AS tp,
             (SELECT count(*) FROM p WHERE p.yhat = k.label) AS pred,
             (SELECT count(*) FROM p WHERE p.y = k.label) AS sup FROM k),
r AS (SELECT CAST(label AS INTEGER) AS label,
             CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
             CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS recall,
             CASE WHEN pred + sup = 0 THEN 0.0 ELSE 2 * tp / (pred + sup) END AS f1,
             CAST(sup AS BIGINT) AS support FROM c)"""


def report_sql(pairs_cte: str) -> str:
    """Per-class report from CTEs ending in ``p`` with (y, yhat) pairs."""
    return f"WITH {_report_ctes(pairs_cte)} SELECT * FROM r"


def summary_sql(pairs_cte: str) -> str:
    """Macro and weighted averages from CTEs ending in ``p`` with (y, yhat) pairs."""
    return f"""WITH {_report_ctes(pairs_cte)},
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = yhat) AS hits FROM p)
SELECT 'macro' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
       (SELECT hits / n FROM t) AS accuracy, (SELECT CAST(n AS BIGINT) FROM t) AS support FROM r
UNION ALL
SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), (SELECT hits / n FROM t), (SELECT CAST(n AS BIGINT) FROM t) FROM r"""


FORECAST_BAND_REPORT_SQL = report_sql(BAND_COUNTS_CTE)
FORECAST_BAND_SUMMARY_SQL = summary_sql(BAND_COUNTS_CTE)

COURSE_GRADE_SUMMARY_SQL = f"""WITH {COURSE_GRADES_CTE}
SELECT cg.school_year, cg.subject, s.district, count(*) AS n_courses, avg(G1) AS mean_g1, avg(G2) AS mean_g2,
       avg(G3) AS mean_g3, count(*) FILTER (WHERE G3 = 0) AS n_dropouts,
       count(*) FILTER (WHERE G3 >= 10) / nullif(count(G3), 0) AS pass_rate
FROM cg LEFT JOIN schools s ON cg.school_code = s.school_code GROUP BY ALL"""

GRADE_CHANGE_REPORT_SQL = f"""WITH {COURSE_GRADES_CTE},
fg AS (SELECT student_ref, school_year, subject, G3 AS f
       FROM (SELECT *, row_number() OVER (PARTITION BY student_ref, school_year, subject
                                          ORDER BY recorded_at, record_id) AS rn
             FROM grade_records WHERE G3 BETWEEN 0 AND 20) WHERE rn = 1)
SELECT cg.school_code, cg.school_year, count(*) AS n_courses, count(*) FILTER (WHERE G3 <> f) AS n_changed,
       count(*) FILTER (WHERE G3 IS NULL) AS n_withdrawn, count(*) FILTER (WHERE f < 10 AND G3 >= 10) AS n_now_passed,
       count(*) FILTER (WHERE f >= 10 AND G3 < 10) AS n_now_failed
FROM cg JOIN fg ON cg.student_ref IS NOT DISTINCT FROM fg.student_ref
                AND cg.school_year IS NOT DISTINCT FROM fg.school_year
                AND cg.subject IS NOT DISTINCT FROM fg.subject
GROUP BY ALL"""

FORECAST_BIAS_BY_AUTHOR_SQL = f"""WITH {COURSE_GRADES_CTE}, {FORECASTS_CTE}
SELECT cg.school_year, cg.subject, fc.made_by, count(*) AS n, avg(fc.forecast_grade - cg.G3) AS mean_error,
       avg(abs(fc.forecast_grade - cg.G3)) AS mean_abs_error
FROM cg JOIN fc USING (student_ref, school_year, subject)
WHERE cg.G3 IS NOT NULL AND fc.forecast_grade IS NOT NULL GROUP BY ALL"""
