"""Scrambled columns and the ranking of answers behind weekend drinking."""

from collections import Counter

import pytest

from cohortscope.functions.codes import CLEANED_ANSWERS
from cohortscope.operators.sampling import numbered, scrambled
from cohortscope.plans import drivers as D
from cohortscope.plans.merge import MERGE_SURVEY_SOURCES_SQL
from cohortscope.plans.modelling import train_rule_sql
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("n", [0, 1, 2, 500])
def test_scrambled_slots_hold_the_same_values(spark, n):
    rows = [(i, [float(i), float(i % 3), 100.0 + i]) for i in range(n)]
    data = spark.createDataFrame(rows, "id long, numbers array<double>").repartition(5)
    ordered, total = numbered(data, ["id"], seed=3)
    assert total == n and sorted(r["number"] for r in ordered.collect()) == list(range(n))
    found = scrambled(data, "numbers", 3, ["id"], seed=3).collect()
    assert {r["id"]: r["numbers"] for r in found} == dict(rows)
    for slot in range(3):
        assert Counter(r["scrambled"][slot] for r in found) == Counter(values[slot] for _, values in rows)
    if n == 500:
        moved = [(r["scrambled"][0] - r["id"]) % n for r in found]
        assert len(set(moved)) > 200  # a permutation of its own, not a shift of the table
        assert sum(r["scrambled"][2] - 100 == r["scrambled"][0] for r in found) < 20  # and another for each slot


def test_ranking_of_answers(spark):
    base = data_dir("sf0.01")
    found = D.weekend_alcohol_drivers_from_tables(spark, base).orderBy("position").collect()
    con = duck(base)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in CLEANED_ANSWERS)
    side = train_rule_sql("student_ref")
    n, spread = con.execute(f"""WITH m AS (SELECT * FROM ({MERGE_SURVEY_SOURCES_SQL}) WHERE {complete}),
        t AS (SELECT avg(Walc) AS mean FROM m WHERE {side})
        SELECT count(*), sqrt(avg((Walc - mean) ** 2)) FROM m, t WHERE NOT {side}""").fetchone()
    assert sorted(r["feature"] for r in found) == sorted(set(CLEANED_ANSWERS) - {"Walc"})
    assert [r["position"] for r in found] == list(range(1, 28))
    assert {r["n"] for r in found} == {n} and len({r["rmse"] for r in found}) == 1
    assert found[0]["rmse"] < spread and found[0]["scrambled_rmse"] > found[0]["rmse"]
    assert [(-r["scrambled_rmse"], r["feature"]) for r in found] == sorted((-r["scrambled_rmse"], r["feature"]) for r in found)
    assert found[0]["feature"] == "Dalc"  # workday drinking goes with weekend drinking

