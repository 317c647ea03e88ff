"""Model tables, feature preparation and random-forest jobs on the survey.

Two model tables exist:

* survey model rows -- one cleaned form per (student, wave) with the
  answers the alcohol models use; the target is weekend alcohol use (Walc);
* the course model table -- each course's current final grade joined with
  the student's last cleaned survey answers in that school year; targets are
  the final grade, pass/fail and the grade band.

Splits are keyed (``response_id`` or ``student_ref``) so they do not depend
on partitioning and keep all courses of a student on one side.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import combinations
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cohortscope.functions.codes import all_not_null, grade_band, school_year_of_wave
from cohortscope.operators.features import (
    ASSEMBLED,
    PREPARED,
    index_categories,
    preparation_pipeline,
    prepare_features,
    preview,
    vectors_as_arrays,
)
from cohortscope.operators.forests import (
    forest_params,
    rf_classification_predict,
    rf_classification_workflow,
    rf_regression_predict,
    rf_regression_workflow,
    rmse_by_depth,
)
from cohortscope.operators.latest import latest_per_key
from cohortscope.operators.sampling import is_train, split_side, train_test_split
from cohortscope.operators.store import write_table
from cohortscope.plans.grades import (
    COURSE_GRADES_CTE,
    COURSE_KEY,
    course_grades_from_tables,
    current_course_grades,
    latest_grade_forecasts,
)
from cohortscope.plans.merge import MERGED_SURVEY_CTE, merged_survey_from_tables
from cohortscope.plans.survey_cleaning import CLEAN_SURVEY_RESPONSES_SQL, clean_forms_from_tables
from cohortscope.session import materialize, work_path
from cohortscope.sources import read_table

# --- survey model -------------------------------------------------------------------

SURVEY_KEY = "response_id"
SURVEY_TARGET = "Walc"
SURVEY_FEATURES = ["sex", "absences", "romantic", "freetime", "goout", "Dalc"]
SURVEY_CATEGORICAL = ["sex", "romantic"]
SURVEY_REQUIRED = ["sex", "romantic", "absences", "freetime", "goout", "Dalc", "Walc"]
PREPARED_COLUMNS = [SURVEY_KEY, *SURVEY_FEATURES, SURVEY_TARGET, "idx_sex", "idx_romantic", ASSEMBLED, PREPARED]


def survey_model_rows(clean_forms: DataFrame) -> DataFrame:
    """The survey model's columns of the cleaned forms that have every answer it needs."""
    return clean_forms.where(all_not_null(SURVEY_REQUIRED)).select(SURVEY_KEY, *SURVEY_REQUIRED)


def _model_rows_once(rows: DataFrame) -> DataFrame:
    """The model rows written once, so fitting passes do not recompute cleaning and joins."""
    return materialize(rows)


def prepare_survey_features(clean_forms: DataFrame, fit_on: str = "all", seed: int = 0,
                            train_fraction: float = 0.8):
    """Prepared survey rows (vectors) and the fitted pipeline; ``fit_on='train'`` fits on the train side only.

    The model rows are written once first, so the indexer and scaler fits and
    the transform do not each recompute the cleaning.
    """
    rows = _model_rows_once(survey_model_rows(clean_forms))
    fit_rows = rows.where(is_train(SURVEY_KEY, seed, train_fraction)) if fit_on == "train" else None
    prepared, model = prepare_features(rows, SURVEY_TARGET, SURVEY_FEATURES, SURVEY_CATEGORICAL, SURVEY_KEY,
                                       fit_rows=fit_rows)
    return prepared.select(*PREPARED_COLUMNS), model


def prepare_features_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared survey model rows (fitted on all model rows), vectors as arrays."""
    prepared, _ = prepare_survey_features(clean_forms_from_tables(spark, base_dir))
    return vectors_as_arrays(prepared)


def prepare_features_train_fit_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared survey model rows fitted on the training side only."""
    prepared, _ = prepare_survey_features(clean_forms_from_tables(spark, base_dir), fit_on="train")
    return vectors_as_arrays(prepared)


def assemble_features_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assembled survey feature vectors per form."""
    prepared, _ = prepare_survey_features(clean_forms_from_tables(spark, base_dir))
    return vectors_as_arrays(prepared.select(SURVEY_KEY, ASSEMBLED))


def scale_features_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled survey feature vectors per form."""
    prepared, _ = prepare_survey_features(clean_forms_from_tables(spark, base_dir))
    return vectors_as_arrays(prepared.select(SURVEY_KEY, PREPARED))


def preview_features_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten prepared rows with the smallest response_id."""
    return preview(prepare_features_from_tables(spark, base_dir), 10, SURVEY_KEY)


def survey_code_indices_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-rank indices of the raw channel and school_code text over all survey rows."""
    raw = read_table(spark, base_dir, "survey_responses").select("response_id", "channel", "school_code")
    indexed, _ = index_categories(raw, ["channel", "school_code"])
    return indexed.select("response_id", "channel", "school_code", "idx_channel", "idx_school_code")


def response_split_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct response_id with its side of the keyed 80/20 split (seed 0)."""
    ids = read_table(spark, base_dir, "survey_responses").select("response_id").distinct()
    return ids.select("response_id", split_side("response_id").alias("side"))


def _survey_split(spark, base_dir):
    prepared, pipeline = prepare_survey_features(clean_forms_from_tables(spark, base_dir))
    train, test = train_test_split(prepared, 0.8, 0, SURVEY_KEY)
    return prepared, pipeline, train, test


def rf_regression_predict_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression forest for Walc on prepared survey features; the scored test rows."""
    _, _, train, test = _survey_split(spark, base_dir)
    _, scored = rf_regression_predict(train, test, SURVEY_TARGET)
    return scored.select(SURVEY_KEY, SURVEY_TARGET, "prediction")


def rf_classification_predict_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification forest for the Walc level; the scored test rows."""
    _, _, train, test = _survey_split(spark, base_dir)
    _, scored = rf_classification_predict(train, test, SURVEY_TARGET)
    return scored.select(SURVEY_KEY, SURVEY_TARGET, "prediction")


def preview_predictions_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten scored test rows of the regression forest with the smallest response_id."""
    _, _, train, test = _survey_split(spark, base_dir)
    _, scored = rf_regression_predict(train, test, SURVEY_TARGET)
    rows = vectors_as_arrays(scored.select(SURVEY_KEY, "prediction", SURVEY_TARGET, PREPARED))
    return preview(rows, 10, SURVEY_KEY)


def survey_regression_workflow(spark: SparkSession, base_dir: str):
    """The regression workflow for weekend alcohol use on the survey model rows."""
    rows = _model_rows_once(survey_model_rows(clean_forms_from_tables(spark, base_dir)))
    return rf_regression_workflow(rows, SURVEY_TARGET, SURVEY_FEATURES, SURVEY_CATEGORICAL, key=SURVEY_KEY)


def survey_classification_workflow(spark: SparkSession, base_dir: str):
    """The classification workflow for the weekend alcohol level on the survey model rows."""
    rows = _model_rows_once(survey_model_rows(clean_forms_from_tables(spark, base_dir)))
    return rf_classification_workflow(rows, SURVEY_TARGET, SURVEY_FEATURES, SURVEY_CATEGORICAL, key=SURVEY_KEY)


def rf_regression_workflow_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-set error metrics of the survey regression workflow."""
    return survey_regression_workflow(spark, base_dir).metrics


def rf_classification_workflow_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of the survey classification workflow on the test side."""
    return survey_classification_workflow(spark, base_dir).report


# --- course model -------------------------------------------------------------------

MODEL_ANSWERS = ["sex", "age", "Medu", "Fedu", "studytime", "failures", "higher", "internet", "romantic",
                 "goout", "Dalc", "Walc", "health", "absences"]
MODEL_TABLE_COLUMNS = COURSE_KEY + ["G1", "G2", "G3", "wave"] + MODEL_ANSWERS
GRADE_FEATURES = ["G1", "G2", "age", "Medu", "Fedu", "studytime", "failures", "goout", "Dalc", "Walc", "health",
                  "absences", "sex", "higher", "internet", "romantic", "subject"]
GRADE_CATEGORICAL = ["sex", "higher", "internet", "romantic", "subject"]


def with_last_form(courses: DataFrame, merged_forms: DataFrame, how: str = "inner") -> DataFrame:
    """Current courses joined to the student's highest-wave form of that school year."""
    forms = merged_forms.withColumn("school_year", school_year_of_wave("wave")).where(
        F.col("school_year").isNotNull())
    last_form = latest_per_key(forms, ["student_ref", "school_year"], ["wave"]).select(
        "student_ref", "school_year", "wave", *MODEL_ANSWERS)
    return courses.join(last_form, on=["student_ref", "school_year"], how=how).select(*MODEL_TABLE_COLUMNS)


def course_model_table(grades: DataFrame, merged_forms: DataFrame) -> DataFrame:
    """Courses with a final grade and the student's last survey answers of that school year."""
    return with_last_form(current_course_grades(grades).where(F.col("G3").isNotNull()), merged_forms)


def course_model_table_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The course model table as a lazy DataFrame."""
    return course_model_table(read_table(spark, base_dir, "grade_records"), merged_survey_from_tables(spark, base_dir))


def run_survey_model_table(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Batch job: write the course model table."""
    return write_table(course_model_table_from_tables(spark, base_dir), os.path.join(out_dir, "model_table"))


def survey_model_table_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the course model table into a fresh work folder and return it."""
    path = run_survey_model_table(spark, base_dir, work_path(spark, "survey_model_table"))
    return spark.read.parquet(path).select(*MODEL_TABLE_COLUMNS)


def _grade_model_rows(spark, base_dir):
    return _model_rows_once(course_model_table_from_tables(spark, base_dir).where(all_not_null(GRADE_FEATURES)))


def _prepare_courses(rows: DataFrame, target: str):
    """Index, assemble and scale the course features (fitted on all rows); split by student."""
    keep = rows.select(*COURSE_KEY, *[c for c in GRADE_FEATURES if c not in COURSE_KEY], target)
    model = preparation_pipeline(GRADE_FEATURES, GRADE_CATEGORICAL).fit(keep)
    prepared = model.transform(keep)
    flag = is_train("student_ref", 0, 0.8)
    return prepared.where(flag), prepared.where(~flag)


def final_grade_regression_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression forest for the final grade from period grades and survey answers; held-out students."""
    rows = _grade_model_rows(spark, base_dir)
    train, test = _prepare_courses(rows, "G3")
    _, scored = rf_regression_predict(train, test, "G3")
    return scored.select(*COURSE_KEY, "G3", "prediction")


def pass_fail_classification_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification forest for passing (final grade at least 10); held-out students."""
    rows = _grade_model_rows(spark, base_dir).withColumn("passed", (F.col("G3") >= 10).cast("int"))
    train, test = _prepare_courses(rows, "passed")
    _, scored = rf_classification_predict(train, test, "passed")
    return scored.select(*COURSE_KEY, "passed", "prediction")


def grade_band_classification_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification forest for the five-level grade band; held-out students."""
    rows = _grade_model_rows(spark, base_dir).withColumn("band", grade_band("G3"))
    train, test = _prepare_courses(rows, "band")
    _, scored = rf_classification_predict(train, test, "band")
    return scored.select(*COURSE_KEY, "band", "prediction")


def compare_forecasts_with_model(scored: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Errors of the latest staff forecast and of a model's prediction on the same courses.

    ``scored`` holds the course key, G3 and prediction; courses without a
    forecast grade are left out.  ``model_closer`` is the share of courses
    whose prediction is strictly nearer to the final grade.
    """
    pairs = scored.join(latest_grade_forecasts(forecasts), on=COURSE_KEY, how="inner").where(
        F.col("forecast_grade").isNotNull())
    staff, model = F.abs(F.col("forecast_grade") - F.col("G3")), F.abs(F.col("prediction") - F.col("G3"))
    return pairs.groupBy("school_year", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(staff * staff)).alias("staff_rmse"), F.avg(staff).alias("staff_mae"),
        F.sqrt(F.avg(model * model)).alias("model_rmse"), F.avg(model).alias("model_mae"),
        F.avg((model < staff).cast("double")).alias("model_closer"))


def compare_forecasts_with_model_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff forecasts against the final-grade forest on held-out students."""
    return compare_forecasts_with_model(final_grade_regression_from_tables(spark, base_dir),
                                        read_table(spark, base_dir, "grade_forecasts"))


def save_grade_model(courses: DataFrame, path: str) -> None:
    """Fit preparation and forest on all complete graded courses and save them as one pipeline."""
    preparation = preparation_pipeline(GRADE_FEATURES, GRADE_CATEGORICAL, keep_unseen=True)
    forest = RandomForestRegressor(**forest_params("G3"))
    rows = courses.where(all_not_null([*GRADE_FEATURES, "G3"]))
    Pipeline(stages=[*preparation.getStages(), forest]).fit(rows).write().overwrite().save(path)


def score_courses(courses: DataFrame, path: str) -> DataFrame:
    """Predict final grades with a saved model; courses with a missing feature get a NULL prediction."""
    columns = [*COURSE_KEY, "G3"]
    complete = all_not_null(GRADE_FEATURES)
    scored = PipelineModel.load(path).transform(courses.where(complete)).select(*columns, "prediction")
    return scored.unionByName(courses.where(~complete).select(*columns, F.lit(None).cast("double").alias("prediction")))


def score_next_school_year_from_tables(spark: SparkSession, base_dir: str, train_year: str = "2024/25",
                                       score_year: str = "2025/26") -> DataFrame:
    """Learn final grades from one school year, save the model, and score the next year's courses with it."""
    courses = _model_rows_once(with_last_form(course_grades_from_tables(spark, base_dir),
                                              merged_survey_from_tables(spark, base_dir)))
    out = work_path(spark, "score_next_school_year")
    save_grade_model(courses.where(F.col("school_year") == train_year), os.path.join(out, "model"))
    scored = score_courses(courses.where(F.col("school_year") == score_year), os.path.join(out, "model"))
    return spark.read.schema(scored.schema).parquet(write_table(scored, os.path.join(out, "scored")))


def tune_grade_forest(courses: DataFrame, path: str, depths: Sequence[int] = (3, 5, 8),
                      tree_counts: Sequence[int] = (20, 50), folds: int = 3, at_once: int = 4) -> DataFrame:
    """Cross-validate forest settings for the final grade; save the best one, refitted, with its preparation.

    One row per setting.  The training side of the keyed split is divided into
    folds by student; ties go to fewer trees, then to the smaller depth.  Only
    the chosen setting meets the held-out students, once: its ``test_rmse``.
    For each fold and tree count one forest is grown to the largest depth and
    measured at every depth.  ``at_once`` forests are fitted side by side.
    """
    spark, depths, tree_counts = courses.sparkSession, sorted(depths), sorted(tree_counts)
    preparation = preparation_pipeline(GRADE_FEATURES, GRADE_CATEGORICAL).fit(courses)
    # Held-out students have no fold.
    fold = F.when(is_train("student_ref", 0, 0.8), F.pmod(F.xxhash64("student_ref"), F.lit(folds)).cast("int"))
    prepared = materialize(preparation.transform(courses).select(PREPARED, "G3", fold.alias("fold")))
    train, test = prepared.where("fold IS NOT NULL"), prepared.where("fold IS NULL")
    work = work_path(spark, "tune_grade_forest")

    def fitted(rows: DataFrame, depth: int, trees: int):
        # With cached node ids, a level need not send each row down every tree again.
        forest = forest_params("G3", max_depth=depth, num_trees=trees)
        return RandomForestRegressor(**forest, cacheNodeIds=True).fit(rows)

    def fold_errors(trees: int, held: int) -> list[float]:
        model = fitted(train.where(F.col("fold") != held), depths[-1], trees)
        return rmse_by_depth(model, train.where(F.col("fold") == held), "G3", depths,
                             os.path.join(work, f"{trees}-trees-without-fold-{held}"))

    tasks = [(trees, held) for trees in reversed(tree_counts) for held in range(folds)]
    with ThreadPool(at_once) as pool:
        jobs = [pool.apply_async(inheritable_thread_target(spark)(fold_errors), task) for task in tasks]
        errors = {task: job.get() for task, job in zip(tasks, jobs)}
    grid = [(depth, trees, float(np.mean([errors[trees, held][i] for held in range(folds)])))
            for trees in tree_counts for i, depth in enumerate(depths)]

    best = min(grid, key=lambda setting: setting[2])
    model = fitted(train, *best[:2])
    PipelineModel([preparation, model]).write().save(path)
    test_rmse = RegressionEvaluator(labelCol="G3", metricName="rmse").evaluate(model.transform(test))
    return spark.createDataFrame(
        [(*setting, setting is best, test_rmse if setting is best else None) for setting in grid],
        "max_depth int, number_trees int, cv_rmse double, chosen boolean, test_rmse double")


def tune_final_grade_forest_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the forest settings that predict final grades best, and save the winner."""
    path = os.path.join(work_path(spark, "tune_final_grade_forest"), "model")
    return tune_grade_forest(_grade_model_rows(spark, base_dir), path)


# --- correlations -------------------------------------------------------------------------

MEASURES = ["G1", "G2", "G3", "age", "Medu", "Fedu", "studytime", "failures", "goout", "Dalc", "Walc", "health",
            "absences"]


def _pair_sums(batches):
    """Per subject and pair of measures: count, sums, squares and products over the rows that have both."""
    first, second = np.triu_indices(len(MEASURES), 1)
    names = np.array(MEASURES, object)
    for batch in batches:
        for subject, rows in batch.groupby("subject", dropna=False):
            values = rows[MEASURES].to_numpy(float)
            known = (~np.isnan(values)).astype(float)
            values = np.nan_to_num(values)
            total, squares = values.T @ known, (values ** 2).T @ known
            yield pd.DataFrame({
                "subject": None if pd.isna(subject) else subject, "measure_a": names[first], "measure_b": names[second],
                "n": (known.T @ known)[first, second], "x": total[first, second], "y": total[second, first],
                "xx": squares[first, second], "yy": squares[second, first], "xy": (values.T @ values)[first, second]})


def survey_grade_correlations(courses: DataFrame) -> DataFrame:
    """Pearson correlation of every two measures per subject, over the courses that have both.

    Tasks add up all pairs of a batch of courses at once, so the shuffle
    carries one row per batch, subject and pair.  Measures are whole numbers,
    whose sums are exact.  ``r`` is NULL where one of the two does not vary.
    """
    sums = ["n", "x", "y", "xx", "yy", "xy"]
    parts = courses.select("subject", *[F.col(m).cast("double") for m in MEASURES]).mapInPandas(
        _pair_sums, "subject string, measure_a string, measure_b string, " + ", ".join(f"{s} double" for s in sums))
    totals = parts.groupBy("subject", "measure_a", "measure_b").agg(*[F.sum(s).alias(s) for s in sums])
    return totals.select("subject", "measure_a", "measure_b", F.col("n").cast("long").alias("n"),
                         F.expr("try_divide(n * xy - x * y, sqrt(n * xx - x * x) * sqrt(n * yy - y * y))").alias("r"))


def survey_grade_correlations_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations of grades and survey answers per subject."""
    return survey_grade_correlations(course_model_table_from_tables(spark, base_dir))


# --- reference SQL (DuckDB) -------------------------------------------------------------

def train_rule_sql(key_sql: str, seed: int = 0, fraction: float = 0.8) -> str:
    """The keyed md5 training-side rule in DuckDB SQL."""
    return (f"CAST('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8) AS BIGINT)"
            f" < {fraction} * 4294967296")


_MODEL_ROWS = (f"SELECT response_id, sex, absences, romantic, freetime, goout, Dalc, Walc "
               f"FROM ({CLEAN_SURVEY_RESPONSES_SQL}) c WHERE "
               + " AND ".join(f"{c} IS NOT NULL" for c in SURVEY_REQUIRED))
_SLOTS = ["absences", "freetime", "goout", "Dalc", "idx_sex", "idx_romantic"]


def _prepared_sql(train_only: bool) -> str:
    where = f" WHERE {train_rule_sql('response_id')}" if train_only else ""
    index = []
    for c in SURVEY_CATEGORICAL:
        index.append(f"ix_{c} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE)"
                     f" AS idx FROM fit GROUP BY {c})")
    joins = " ".join(f"LEFT JOIN ix_{c} ON m.{c} = ix_{c}.v" for c in SURVEY_CATEGORICAL)
    idx_cols = ", ".join(f"coalesce(ix_{c}.idx, (SELECT CAST(count(*) AS DOUBLE) FROM ix_{c})) AS idx_{c}"
                         for c in SURVEY_CATEGORICAL)
    sds = ", ".join(f"stddev_samp({s}) AS sd_{s}" for s in _SLOTS)
    assembled = ", ".join(f"CAST({s} AS DOUBLE)" for s in _SLOTS)
    scaled = ", ".join(f"CASE WHEN coalesce(sd_{s}, 0) = 0 THEN 0.0 ELSE {s} / sd_{s} END" for s in _SLOTS)
    return f"""WITH m AS ({_MODEL_ROWS}),
fit AS (SELECT * FROM m{where}),
{', '.join(index)},
a AS (SELECT m.*, {idx_cols} FROM m {joins}),
fa AS (SELECT * FROM a{where}),
sd AS (SELECT {sds} FROM fa)
SELECT response_id, sex, absences, romantic, freetime, goout, Dalc, Walc, idx_sex, idx_romantic,
       [{assembled}] AS features_assembled, [{scaled}] AS prepared_features
FROM a, sd"""


PREPARE_FEATURES_SQL = _prepared_sql(train_only=False)
PREPARE_FEATURES_TRAIN_FIT_SQL = _prepared_sql(train_only=True)
ASSEMBLE_FEATURES_SQL = f"SELECT response_id, features_assembled FROM ({PREPARE_FEATURES_SQL})"
SCALE_FEATURES_SQL = f"SELECT response_id, prepared_features FROM ({PREPARE_FEATURES_SQL})"
PREVIEW_FEATURES_SQL = f"SELECT * FROM ({PREPARE_FEATURES_SQL}) ORDER BY response_id LIMIT 10"

INDEX_CATEGORIES_SQL = """WITH
ic AS (SELECT channel AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, channel) - 1 AS DOUBLE) AS idx
       FROM survey_responses GROUP BY channel),
isc AS (SELECT school_code AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, school_code) - 1 AS DOUBLE) AS idx
        FROM survey_responses GROUP BY school_code)
SELECT r.response_id, r.channel, r.school_code, ic.idx AS idx_channel, isc.idx AS idx_school_code
FROM survey_responses r JOIN ic ON r.channel = ic.v JOIN isc ON r.school_code = isc.v"""

TRAIN_TEST_SPLIT_SQL = f"""SELECT DISTINCT response_id,
       CASE WHEN {train_rule_sql('response_id')} THEN 'train' ELSE 'test' END AS side
FROM survey_responses"""

SURVEY_MODEL_TABLE_SQL = f"""WITH {MERGED_SURVEY_CTE}, {COURSE_GRADES_CTE},
fy AS (SELECT *, CASE WHEN wave BETWEEN 1 AND 3 THEN '2024/25' WHEN wave BETWEEN 4 AND 6 THEN '2025/26' END
                 AS school_year FROM merged),
lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_ref, school_year ORDER BY wave DESC) AS rn
                      FROM fy WHERE school_year IS NOT NULL) WHERE rn = 1)
SELECT cg.student_ref, cg.school_year, cg.subject, cg.G1, cg.G2, cg.G3, lf.wave,
       {', '.join('lf.' + c for c in MODEL_ANSWERS)}
FROM cg JOIN lf ON cg.student_ref = lf.student_ref AND cg.school_year = lf.school_year
WHERE cg.G3 IS NOT NULL"""

_PAIR_SQL = "\nUNION ALL ".join(
    f"SELECT subject, '{a}' AS measure_a, '{b}' AS measure_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM m"
    for a, b in combinations(MEASURES, 2))
SURVEY_GRADE_CORRELATIONS_SQL = f"""WITH m AS ({SURVEY_MODEL_TABLE_SQL}), p AS ({_PAIR_SQL}),
b AS (SELECT subject, measure_a, measure_b, CASE WHEN y IS NOT NULL THEN x END AS x,
             CASE WHEN x IS NOT NULL THEN y END AS y FROM p)
SELECT subject, measure_a, measure_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r FROM b GROUP BY ALL"""

# The held-out courses that every course forest scores.
COURSE_TEST_ROWS_SQL = f"""SELECT student_ref, school_year, subject, G3 FROM ({SURVEY_MODEL_TABLE_SQL}) m
WHERE {' AND '.join(c + ' IS NOT NULL' for c in GRADE_FEATURES)} AND NOT ({train_rule_sql('student_ref')})"""

# The test rows of the survey split: the rows (and Walc) every survey forest scores.
SURVEY_TEST_ROWS_SQL = f"""SELECT response_id, Walc FROM ({_MODEL_ROWS}) m WHERE NOT ({train_rule_sql('response_id')})"""
