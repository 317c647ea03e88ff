"""Vector searches, near-duplicate groups and the pipeline, against direct computations on small rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from cohortscope.llm.components import connected_components
from cohortscope.llm.curve_search import curve_neighbours, hilbert_index
from cohortscope.llm.exact_search import choose_pivots, exact_top_k, regions_in_reach, regions_of
from cohortscope.llm.near_duplicates import linked_sets, near_duplicates, without_near_duplicates
from cohortscope.llm.toxicity import toxicity_from_tables

VECTOR_TYPE = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with ties, a repeated row, a short one, and rows that can't take part."""
    rows = np.random.default_rng(3).normal(size=(300, 12)).astype(np.float32).tolist()
    rows[7] = rows[8] = rows[9]
    rows[10] = rows[10][:5]
    rows[11], rows[12], rows[13], rows[14] = None, [None, 1.0], [float("nan")] * 12, [0.0] * 12
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)] + [(9, rows[9], "clash")], VECTOR_TYPE)


def brute_force(vectors, k: int, quantised: bool) -> dict:
    usable = {}
    for r in vectors.collect():
        v = r["embedding"]
        if v is not None and None not in v and np.isfinite(v).all() and (quantised or any(v)):
            v = np.array([*v, *[0.0] * (12 - len(v))])
            usable[r["vec_id"]] = np.floor(256 * v) if quantised else v
    return {q: sorted(((-float((v * usable[q]).sum()), i) for i, v in usable.items() if i != q))[:k]
            for q in usable if q % 10 == 0}


@pytest.mark.parametrize("search, k, quantised", [(exact_top_k, 5, True), (curve_neighbours, 20, False)])
def test_searches_equal_brute_force(vectors, search, k, quantised):
    found = {}
    for r in search(vectors, "vec_id % 10 = 0", k=k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-float(r["score"]), r["vec_id"]))
    want = brute_force(vectors, k, quantised)
    assert found.keys() == want.keys()
    for q in want:
        assert [i for _, i in found[q]] == [i for _, i in want[q]]
    assert search(vectors.limit(0), "vec_id % 10 = 0", k=k).count() == 0


def test_exact_search_skips_regions_and_stays_exact(spark):
    """Clusters far from each other, cut into many blocks of queries and candidates."""
    rng = np.random.default_rng(7)
    rows = (rng.normal(size=(12, 8)) * 20)[rng.integers(12, size=2000)] + rng.normal(size=(2000, 8))
    rows[:700] = rows[0]  # a third of all rows is one vector
    data = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    whole = np.floor(256 * rows).astype(np.int64)
    scores = whole @ whole.T
    found = {}
    for r in exact_top_k(data, "vec_id % 10 = 0", query_block=30, candidate_block=90).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert len(found) == 200
    for q, best in found.items():
        order = [i for i in np.lexsort((np.arange(2000), -scores[q])) if i != q][:5]
        assert best == [(i, scores[q, i]) for i in order]
    pivots = choose_pivots(whole[:1000].astype(float), 12)
    distances = np.linalg.norm(whole[:, None] - pivots, axis=2)
    regions = [distances.argmin(axis=1) == i for i in range(12)]
    lows, highs = (np.array([of(distances[r], axis=0) for r in regions]) for of in (np.min, np.max))
    squares = np.array([(whole[r] ** 2).sum(axis=1).max() for r in regions])
    reach = [len(regions_in_reach(distances[q], (whole[q] ** 2).sum(), found[q][-1][1], lows, highs, squares))
             for q in found]
    assert np.mean(reach) < 6  # of 12


def test_exact_search_over_many_partitions(spark):
    """Blocks meet their counterparts however many partitions the shuffle leaves."""
    rows = np.random.default_rng(8).normal(size=(600, 6))
    data = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    whole = np.floor(256 * rows).astype(np.int64)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in
                 exact_top_k(data, "vec_id % 50 = 0", query_block=5, candidate_block=90).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = {}
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want |= {(q, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert found == want


def test_regions_out_of_reach():
    assert regions_of([5, 1, 9, 0, 3], 6).tolist() == [0, 0, 1, 2, 2]
    # One pivot at 0; a query at 10 with a score of 90 at hand; rows at 9 to 11, and at 1 to 2.
    reach = regions_in_reach(np.array([10.0]), 100.0, 90.0, np.array([[9.0], [1.0]]), np.array([[11.0], [2.0]]),
                             np.array([121.0, 4.0]))
    assert reach.tolist() == [0]


def test_curves_show_different_copies_of_a_common_vector(spark):
    rows = np.random.default_rng(4).normal(size=(1500, 12))
    rows[::3] = 3 * rows[0]
    data = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = curve_neighbours(data, "vec_id in (300, 600, 900, 1200)", cell_rows=75).collect()
    first = set(range(0, 60, 3))  # the 20 copies of smallest id
    assert len(found) == 80 and sum(r["vec_id"] in first for r in found) >= 76


def test_recall_over_many_cells(spark):
    """Random directions are the hardest case; with 50 cells on each curve no query meets all rows by chance."""
    rows = np.random.default_rng(6).normal(size=(3000, 32))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    data = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = curve_neighbours(data, "vec_id % 20 = 0", cell_rows=60).collect()
    scores, hits = rows @ rows.T, 0
    np.fill_diagonal(scores, -np.inf)
    for r in found:
        hits += r["vec_id"] in np.argsort(-scores[r["query_id"]])[:20]
    assert len(found) == 150 * 20
    assert hits >= 0.9 * len(found)


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_index(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, 9), (9, 5), (7, 7), (900, 5)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 131)}, 5: 5, 9: 5, 900: 5}


def test_components_of_random_links_and_a_hub(spark):
    links = [*map(tuple, np.random.default_rng(4).integers(0, 400, (250, 2)).tolist()),
             *((1000, i) for i in range(1001, 1400)), (1200, 2)]
    want = {i: i for a, b in links if a != b for i in (a, b)}
    for a, b in links:
        if a != b:
            a, b = sorted((want[a], want[b]))
            want = {i: a if c == b else c for i, c in want.items()}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(want) and {r["node"]: r["component"] for r in found} == want


def test_near_duplicate_groups(spark):
    base = [f"w{i}" for i in range(200)]
    edited = [*base[:100], "other", *base[101:]]
    chain = [*edited[:30], "new", "words", *edited[32:]]
    texts = {1: None, 2: "", 3: "  ", 10: " ".join(base), 11: " ".join(base).upper(), 12: " ".join(edited),
             13: " ".join(chain), 20: "single", 21: "Single", 30: " ".join(base[:120] + [f"x{i}" for i in range(80)])}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(10, texts[10], "clash"), (None, "no id", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    sets = {i: {tuple(w[a:a + 2]) for a in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set()
            for i, t in texts.items()}
    want = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    for blocks in (300_000, 150):  # one block, and several compared with each other
        found = near_duplicates(data, length=2, block_shingles=blocks).collect()
        assert len(found) == len(rows)
        for r in found:
            if r["doc_id"] is not None:
                assert (r["component_id"], r["n_shingles"]) == (want[r["doc_id"]], len(sets[r["doc_id"]]))


def test_texts_under_one_id_are_judged_apart(spark):
    copy, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"x{i}" for i in range(60))
    rows = [(1, copy), (2, copy + " end"), (2, other), (2, other), (3, None), (3, None), (None, copy), (None, "alone"),
            (4, ""), (5, other + " end")]
    data = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, hash string").repartition(3)
    kept = without_near_duplicates(data)
    assert kept.columns == data.columns
    left = [(r["doc_id"], r["text"]) for r in kept.collect()]
    # (2, other) or (5, other + " end") stands for the other one, depending on which text of id 2 comes first.
    others = [r for r in left if r[1] and r[1].startswith("x")]
    assert len(others) == 1
    assert sorted(map(str, set(left) - set(others))) == sorted(map(str, [(1, copy), (3, None), (None, "alone"), (4, "")]))
    assert len(left) == 5 and without_near_duplicates(data.limit(0)).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(1, 1), (2, 1)]])
def test_without_usable_labels_no_document_goes(spark, tmp_path, labels):
    docs = spark.createDataFrame([(1, "a text"), (2, None), (3, "")], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = toxicity_from_tables(spark, str(tmp_path)).collect()
    assert len(found) == 3 and all(r["predicted"] == 0 and 0 <= r["score"] < 0.3 for r in found)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_sets_of_different_groups_are_compared():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6], [7, 8], [7, 8], [1, 2, 3, 4, 6])]
    assert linked_sets([10, 11, 12, 13, 14], [10, 10, 12, 12, 14], sets, 80) == [(14, 11)]
    assert linked_sets([10, 11, 12, 13], [10, 10, 10, 10], sets[:4], 80) == []
    assert len(linked_sets([10, 11, 12, 13, 14], [10, 11, 12, 13, 14], sets, 80)) == 3


def test_pipeline_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert left.columns == docs.columns and 0 < left.count() <= docs.count(), name
        docs = left
    assert docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
