"""Feature preparation, keyed splits, model tables and forests."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cohortscope.operators import features as FE
from cohortscope.operators import sampling as S
from cohortscope.plans import modelling as MO
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (MO.prepare_features_from_tables, MO.PREPARE_FEATURES_SQL),
    (MO.prepare_features_train_fit_from_tables, MO.PREPARE_FEATURES_TRAIN_FIT_SQL),
    (MO.assemble_features_from_tables, MO.ASSEMBLE_FEATURES_SQL),
    (MO.scale_features_from_tables, MO.SCALE_FEATURES_SQL),
    (MO.preview_features_from_tables, MO.PREVIEW_FEATURES_SQL),
    (MO.survey_code_indices_from_tables, MO.INDEX_CATEGORIES_SQL),
    (MO.response_split_from_tables, MO.TRAIN_TEST_SPLIT_SQL),
    (MO.survey_model_table_from_tables, MO.SURVEY_MODEL_TABLE_SQL),
    (MO.survey_grade_correlations_from_tables, MO.SURVEY_GRADE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    base = data_dir(scale)
    assert_same_rows(fn(spark, base), duck(base), sql)


def test_index_ties_and_numeric_text(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "z", "z", "B"]], "c string")
    out, _ = FE.index_categories(df, ["c"])
    got = {r["c"]: r["idx_c"] for r in out.distinct().collect()}
    assert got == {"z": 0.0, "B": 1.0, "a": 2.0, "b": 3.0}
    nums = spark.createDataFrame([("2",), ("10",), ("1",)], "c string")
    out, model = FE.index_categories(nums, ["c"])
    assert model.stages[0].labelsArray[0] == ["1", "10", "2"]


def test_slot_order_and_scaling(spark):
    df = spark.createDataFrame([("M", 1, "no", 5, 1), ("F", 2, "yes", 5, 2), ("F", 3, "no", 5, 3)],
                               "sex string, absences int, romantic string, freetime int, Walc int")
    prepared, _ = FE.prepare_features(df, "Walc", ["sex", "absences", "romantic", "freetime"],
                                      ["romantic", "sex"])
    rows = FE.vectors_as_arrays(prepared).orderBy("absences").collect()
    # absences, freetime, idx_romantic, idx_sex
    assert rows[0]["features_assembled"] == [1.0, 5.0, 0.0, 1.0]
    scaled = [r["prepared_features"] for r in rows]
    assert [s[1] for s in scaled] == [0.0, 0.0, 0.0]
    assert scaled[0][0] == pytest.approx(1.0) and scaled[2][0] == pytest.approx(3.0)


def test_missing_feature_raises(spark):
    df = spark.createDataFrame([("M", None, 1)], "sex string, absences int, Walc int")
    with pytest.raises(Exception):
        FE.prepare_features(df, "Walc", ["sex", "absences"], ["sex"])[0].collect()


def test_column_checks():
    with pytest.raises(ValueError):
        FE._check_columns("Walc", ["sex"], ["romantic"])
    with pytest.raises(ValueError):
        FE._check_columns("Walc", ["Walc", "sex"], [])


def test_passthrough_rejects_non_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 3)], "k long, prepared_features array<double>, y int")
    with pytest.raises(TypeError):
        FE.prepared_passthrough(df, "y", key="k")


def test_keyed_split_independent_of_partitioning(spark, sf001):
    from cohortscope.sources import read_table
    ids = read_table(spark, sf001, "survey_responses").select("response_id").distinct()
    a = ids.repartition(1).select("response_id", S.split_side("response_id").alias("s"))
    b = ids.repartition(7, "response_id").select("response_id", S.split_side("response_id").alias("s"))
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()
    train, test = S.train_test_split(ids, 0.8, 0, "response_id")
    assert train.count() + test.count() == ids.count()
    assert train.join(test, "response_id").count() == 0
    with pytest.raises(ValueError):
        S.train_test_split(ids, 1.0, 0, "response_id")


def test_survey_forests_beat_baselines(spark, sf001):
    con = duck(sf001)
    test_rows = con.execute(MO.SURVEY_TEST_ROWS_SQL).fetchall()
    reg = MO.rf_regression_predict_from_tables(spark, sf001)
    got = reg.collect()
    assert sorted((r["response_id"], r["Walc"]) for r in got) == sorted(test_rows)
    prepared, _ = MO.prepare_survey_features(MO.clean_forms_from_tables(spark, sf001))
    train = prepared.where(S.is_train("response_id"))
    stats = train.agg(F.min("Walc"), F.max("Walc"), F.avg("Walc")).collect()[0]
    lo, hi, mean = stats
    assert all(lo <= r["prediction"] <= hi for r in got)
    rmse = (sum((r["Walc"] - r["prediction"]) ** 2 for r in got) / len(got)) ** 0.5
    base = (sum((r["Walc"] - mean) ** 2 for r in got) / len(got)) ** 0.5
    assert rmse < base
    cls = MO.rf_classification_predict_from_tables(spark, sf001).collect()
    assert sorted((r["response_id"], r["Walc"]) for r in cls) == sorted(test_rows)
    first = MO.preview_predictions_from_tables(spark, sf001).collect()
    assert [(r["response_id"], r["Walc"]) for r in first] == sorted(test_rows)[:10]
    assert all(lo <= r["prediction"] <= hi for r in first)
    seen = {r[0] for r in train.select("Walc").distinct().collect()}
    assert all(int(r["prediction"]) in seen for r in cls)
    top = train.groupBy("Walc").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert sum(r["Walc"] == r["prediction"] for r in cls) / len(cls) > top


def test_workflows(spark, sf001):
    res = MO.survey_regression_workflow(spark, sf001)
    m = res.metrics.collect()[0]
    assert m["mse"] == pytest.approx(m["rmse"] ** 2) and m["r2"] > 0 and m["mae"] <= m["rmse"]
    assert res.feature_preview.count() == 10 and res.prediction_preview.count() == 10
    cres = MO.survey_classification_workflow(spark, sf001)
    rep = cres.report.collect()
    n_test = cres.predictions.count()
    assert sum(r["support"] for r in rep) == n_test
    summ = {r["average"]: r for r in cres.summary.collect()}
    assert summ["weighted"]["recall"] == pytest.approx(summ["weighted"]["accuracy"])


def test_grade_models(spark, sf001):
    rows = MO._grade_model_rows(spark, sf001)
    train = rows.where(S.is_train("student_ref"))
    stats = train.agg(F.min("G3"), F.max("G3"), F.avg("G3")).collect()[0]
    lo, hi, mean = stats
    reg = MO.final_grade_regression_from_tables(spark, sf001).collect()
    assert reg and all(lo <= r["prediction"] <= hi for r in reg)
    rmse = (sum((r["G3"] - r["prediction"]) ** 2 for r in reg) / len(reg)) ** 0.5
    base = (sum((r["G3"] - mean) ** 2 for r in reg) / len(reg)) ** 0.5
    assert rmse < base
    held_out = {r[:3]: r[3] for r in duck(sf001).execute(MO.COURSE_TEST_ROWS_SQL).fetchall()}
    assert {tuple(r[:3]): r["G3"] for r in reg} == held_out
    test_students = {r["student_ref"] for r in reg}
    assert not test_students & {r[0] for r in train.select("student_ref").distinct().collect()}

    n_train = train.count()
    passed_share = train.where("G3 >= 10").count() / n_train
    pf = MO.pass_fail_classification_from_tables(spark, sf001).collect()
    assert sum(r["passed"] == r["prediction"] for r in pf) / len(pf) > max(passed_share, 1 - passed_share)
    assert {tuple(r[:3]): r["passed"] for r in pf} == {k: int(g >= 10) for k, g in held_out.items()}

    from cohortscope.functions.codes import grade_band
    top_band = train.groupBy(grade_band("G3").alias("b")).count().orderBy(F.desc("count")).first()["count"] / n_train
    band = MO.grade_band_classification_from_tables(spark, sf001).collect()
    assert all(r["prediction"] in (0.0, 1.0, 2.0, 3.0, 4.0) for r in band)
    assert {tuple(r[:3]) for r in band} == set(held_out)
    assert sum(r["band"] == r["prediction"] for r in band) / len(band) > top_band


def test_null_category_raises_when_fitted_on_the_train_side(spark):
    rows = spark.createDataFrame([("M", 1, 1), ("F", 2, 2), (None, 3, 3)], "sex string, absences int, Walc int")
    prepared, _ = FE.prepare_features(rows, "Walc", ["sex", "absences"], ["sex"], fit_rows=rows.where("sex is not null"))
    with pytest.raises(Exception, match="NULL category in sex"):
        prepared.collect()


def test_forecasts_against_model(spark, sf001):
    rows = MO.compare_forecasts_with_model_from_tables(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["n"] > 0 and 0 <= r["model_closer"] <= 1
        assert r["staff_mae"] <= r["staff_rmse"] + 1e-9 and r["model_mae"] <= r["model_rmse"] + 1e-9


def test_next_year_is_scored_by_a_saved_model(spark, sf001):
    got = MO.score_next_school_year_from_tables(spark, sf001).collect()
    courses = MO.with_last_form(MO.course_grades_from_tables(spark, sf001), MO.merged_survey_from_tables(spark, sf001))
    wanted = courses.where("school_year = '2025/26'").select(
        *MO.COURSE_KEY, "G3", MO.all_not_null(MO.GRADE_FEATURES).alias("complete")).collect()
    assert sorted((*r[:3], r["prediction"] is not None) for r in got) == sorted((*r[:3], r["complete"]) for r in wanted)
    learned = [r["G3"] for r in courses.where("school_year = '2024/25' and G3 is not null").collect()]
    mean = sum(learned) / len(learned)
    pairs = [(r["G3"], r["prediction"]) for r in got if r["G3"] is not None and r["prediction"] is not None]
    assert sum((g - p) ** 2 for g, p in pairs) < sum((g - mean) ** 2 for g, _ in pairs)


def test_tuned_grade_forest(spark, sf001, tmp_path):
    courses = MO._grade_model_rows(spark, sf001)
    path = str(tmp_path / "model")
    got = MO.tune_grade_forest(courses, path, depths=(5, 2), tree_counts=(6, 3)).collect()
    assert [(r["number_trees"], r["max_depth"]) for r in got] == [(3, 2), (3, 5), (6, 2), (6, 5)]
    chosen, = [r for r in got if r["chosen"]]
    assert chosen["cv_rmse"] == min(r["cv_rmse"] for r in got)
    assert all((r["test_rmse"] is None) != r["chosen"] for r in got)
    train, test = MO.train_test_split(courses, 0.8, 0, "student_ref")
    mean = train.agg({"G3": "avg"}).first()[0]
    assert all(r["cv_rmse"] < train.selectExpr(f"sqrt(avg(pow(G3 - {mean}, 2)))").first()[0] for r in got)
    assert chosen["test_rmse"] < test.selectExpr(f"sqrt(avg(pow(G3 - {mean}, 2)))").first()[0]
    # The saved model, loaded again, makes the same errors on the held-out students.
    scored = MO.score_courses(test, path).selectExpr("sqrt(avg(pow(G3 - prediction, 2)))").first()[0]
    assert abs(scored - chosen["test_rmse"]) < 1e-9


def test_tuning_grows_one_forest_per_fold_and_tree_count(spark, tmp_path, monkeypatch):
    """All depths are measured on the deepest forest, with the errors of forests grown to each depth alone."""
    rng = np.random.default_rng(3)
    rows = [(f"s{i}", "Math" if i % 3 else "Art", int(g), int(a), int(min(20, max(0, g + a % 5 - 2 + e))))
            for i, (g, a, e) in enumerate(zip(rng.integers(0, 20, 900), rng.integers(0, 30, 900), rng.integers(-2, 3, 900)))]
    answers = [c for c in MO.GRADE_FEATURES if c not in ("G1", "absences", "subject")]
    courses = spark.createDataFrame(rows, "student_ref string, subject string, G1 int, absences int, G3 int").select(
        "*", *[F.expr("'yes'" if c in MO.GRADE_CATEGORICAL else f"abs(hash(student_ref, '{c}')) % 5").alias(c)
               for c in answers])
    fits, fit = [], MO.RandomForestRegressor.fit
    monkeypatch.setattr(MO.RandomForestRegressor, "fit", lambda self, *args: fits.append(self) or fit(self, *args))
    depths = (1, 4, 6)
    both = MO.tune_grade_forest(courses, str(tmp_path / "all"), depths=depths, tree_counts=(3, 5)).collect()
    assert len(fits) == 3 * 2 + 1
    alone = [MO.tune_grade_forest(courses, str(tmp_path / str(d)), depths=(d,), tree_counts=(3, 5)).collect()
             for d in depths]
    wanted = {(r["max_depth"], r["number_trees"]): r["cv_rmse"] for found in alone for r in found}
    assert {(r["max_depth"], r["number_trees"]): r["cv_rmse"] for r in both} == pytest.approx(wanted, abs=1e-9)
    assert len({round(v, 6) for v in wanted.values()}) == 6


def test_errors_by_depth_are_those_of_forests_of_that_depth(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(Vectors.dense(x), float(x[0] * x[1] + x[2])) for x in rng.random((600, 4)).tolist()],
                                 ["prepared_features", "y"]).repartition(3).localCheckpoint()

    def forest(depth):
        return MO.RandomForestRegressor(**MO.forest_params("y", max_depth=depth, num_trees=4)).fit(rows)

    rmse = RegressionEvaluator(labelCol="y", metricName="rmse")
    wanted = [rmse.evaluate(forest(depth).transform(rows)) for depth in (0, 2, 5)]
    assert MO.rmse_by_depth(forest(5), rows, "y", [0, 2, 5], str(tmp_path / "forest")) == pytest.approx(wanted, abs=1e-9)
    with pytest.raises(ValueError, match="no rows"):
        MO.rmse_by_depth(forest(2), rows.where("y < 0"), "y", [2], str(tmp_path / "none"))


def test_correlations_do_not_multiply_courses(spark):
    """All pairs of a course are added up side by side; missing answers and constant measures stay out of r."""
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 20, size=(300, len(MO.MEASURES))).astype(object)
    rows[rng.random(rows.shape) < 0.2] = None
    rows[:, 3] = 17
    courses = spark.createDataFrame([("Math" if i % 3 else "Art", *r) for i, r in enumerate(rows.tolist())],
                                    "subject string, " + ", ".join(f"{m} int" for m in MO.MEASURES)).repartition(4)
    result = MO.survey_grade_correlations(courses)
    assert "Generate" not in result._jdf.queryExecution().toString()
    found = {(r["subject"], r["measure_a"], r["measure_b"]): (r["n"], r["r"]) for r in result.collect()}
    assert len(found) == 2 * 78
    for (subject, a, b), (n, r) in found.items():
        pair = [(row[MO.MEASURES.index(a)], row[MO.MEASURES.index(b)]) for i, row in enumerate(rows)
                if ("Math" if i % 3 else "Art") == subject]
        pair = np.array([p for p in pair if None not in p], float)
        assert n == len(pair)
        assert r is None if "age" in (a, b) else r == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-12)
