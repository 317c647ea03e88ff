"""School effects, common answers and matched pairs, against planted values and direct computations."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.plans import patterns as P
from cohortscope.plans import school_effects as S
from cohortscope.plans.merge import merged_survey_from_tables
from cohortscope.plans.modelling import course_model_table_from_tables
from tests.conftest import data_dir

RANDOM = np.random.default_rng(5)


def made_up_grades(spark, sizes, effects):
    """Courses of made-up schools whose grades follow the model, with the given effects."""
    rows, i = [], 0
    for school, (size, effect) in enumerate(zip(sizes, effects)):
        for _ in range(size):
            g1, level = int(RANDOM.integers(4, 18)), int(RANDOM.integers(2))
            g3 = int(np.clip(round(1 + level + 0.8 * g1 + effect + RANDOM.normal() * 1.5), 0, 20))
            rows.append((i, f"ST{i}", f"SC{school:03d}", "2024/25", ("language", "mathematics")[level], g1, g3))
            i += 1
    data = spark.createDataFrame(rows, "record_id long, student_ref string, school_code string, school_year string, "
                                       "subject string, G1 int, G3 int")
    return data.selectExpr("*", "G1 G2", "'final' record_kind", "timestamp'2025-01-01' recorded_at"), rows


def direct_effects(rows):
    """The same model from whole covariance matrices, for few courses."""
    schools = sorted({r[2] for r in rows})
    own = np.array([[r[2] == s for s in schools] for r in rows], float)
    x = np.array([[r[4] == "language", r[4] == "mathematics", r[5]] for r in rows], float)
    y = np.array([r[6] for r in rows], float)
    best = (np.inf,)
    for share in np.exp(np.linspace(-8, 4, 1201)):  # variance between schools over that of the rests
        v = np.eye(len(y)) + share * own @ own.T
        inverse = np.linalg.inv(v)
        b = np.linalg.solve(x.T @ inverse @ x, x.T @ inverse @ y)
        e = y - x @ b
        loss = len(y) * np.log(e @ inverse @ e) + np.linalg.slogdet(v)[1]
        if loss < best[0]:
            best = (loss, dict(zip(schools, share * own.T @ inverse @ e)))
    return best[1]


def test_school_effects_equal_the_direct_model(spark):
    grades, rows = made_up_grades(spark, [2, 5, 5, 9, 30, 14, 1, 20], [2, -2, 1, 0, 1.5, -1, 3, -1.5])
    found = {r["school_code"]: r["effect"] for r in S.school_grade_effects(grades).collect()}
    want = direct_effects(rows)
    assert found.keys() == want.keys() and all(abs(found[s] - want[s]) < 0.005 for s in want)


def test_school_effects_recover_planted_ones_and_shrink(spark):
    effects = RANDOM.normal(size=60)
    effects -= effects[1::2].mean()  # what all schools add belongs to the levels
    grades, _ = made_up_grades(spark, [3, 200] * 30, effects)
    found = [r["effect"] for r in S.school_grade_effects(grades).orderBy("school_code").collect()]
    assert np.abs(np.array(found[1::2]) - effects[1::2]).mean() < 0.2
    assert np.std(found[::2]) < np.std(found[1::2])
    assert S.school_grade_effects(grades.limit(0)).count() == 0
    assert S.school_grade_effects_from_tables(spark, data_dir("odd")).where("effect is null or isnan(effect)").count() == 0


def test_patterns_equal_a_direct_count(spark):
    rows = [tuple(None if RANDOM.random() < 0.1 else int(RANDOM.random() < p) for p in (0.9, 0.6, 0.5, 0.3))
            for _ in range(35)] + [(None,) * 4]
    data = spark.createDataFrame(rows, "a int, b int, c int, d int")
    sets = [{f"{c}={v}" for c, v in zip("abcd", r) if v is not None} for r in rows]
    every = sorted(set().union(*sets))
    share = {item: sum(item in s for s in sets) / len(sets) for item in every}
    want = {}
    for size in (2, 3, 4):
        for items in combinations(every, size):
            n = sum(s.issuperset(items) for s in sets)
            if 5 * n >= len(sets):
                want[items] = (size, n, n / len(sets) / np.prod([share[i] for i in items]))
    found = P.common_answer_patterns(data, list("abcd")).collect()
    assert {tuple(r["items"]): (r["size"], r["n"], pytest.approx(r["lift"])) for r in found} == want
    assert P.common_answer_patterns(data.limit(0), list("abcd")).count() == 0


def test_patterns_of_the_survey(spark):
    base = data_dir("sf0.001")
    forms = merged_survey_from_tables(spark, base).cache()
    found = P.common_answer_patterns_from_tables(spark, base).cache()
    total = forms.count()
    assert found.select("items").distinct().count() == found.count() > 100
    for r in found.orderBy(F.xxhash64("items")).limit(15).collect():
        where = " and ".join(f"{c} = '{v}'" for c, v in (item.split("=") for item in r["items"]))
        assert forms.where(where).count() == r["n"] >= total / 5


@pytest.mark.parametrize("group_rows", [20_000, 100])
def test_matched_students_are_alike(spark, group_rows):
    courses = course_model_table_from_tables(spark, data_dir("sf0.1" if group_rows > 100 else "sf0.01")).cache()
    pairs = P.matched_drinking_effect(courses, group_rows).cache()
    n = pairs.count()
    assert n > 0
    for side in ("heavy_student", "light_student"):
        assert pairs.select(*P.COURSE, side).distinct().count() == n
    used = courses.where("Walc != 3").dropna(subset=["Walc", *P.TRAITS])
    heavy = used.where("Walc > 3").count()
    means = {}
    for side, levels in (("heavy", "Walc > 3"), ("light", "Walc < 3")):
        own = used.where(levels).join(pairs.select(*P.COURSE, F.col(f"{side}_student").alias("student_ref"), f"{side}_g3"),
                                      [*P.COURSE, "student_ref"])
        assert own.where(f"G3 <=> {side}_g3").count() == n
        means[side] = own.select(*P.trait_numbers()).agg(*[F.avg(t) for t in P.TRAITS]).first()
    if heavy >= 1000:
        spread = used.select(*P.trait_numbers()).agg(*[F.stddev(t) for t in P.TRAITS]).first()
        assert 2 * n >= heavy
        assert all(abs(a - b) < 0.15 * s for a, b, s in zip(means["heavy"], means["light"], spread))
    assert P.matched_drinking_effect(courses.limit(0)).count() == 0
