"""Fingerprints, periodic runs and spelling variants against direct computations on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.llm import fingerprints, periodic_runs, spelling_variants
from cohortscope.llm.words import WordHashes

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnop") for _ in range(RANDOM.randint(2, 9))) for _ in range(4000)]


def prose(first: int, n: int) -> str:
    return " ".join(WORDS[(first + i) % len(WORDS)] for i in range(n))


def test_entropy_of_every_window():
    data = np.frombuffer((prose(0, 40) + "-" * 50 + "日本語の文章です" * 5).encode(), np.uint8)
    levels = fingerprints.entropy_levels(data)
    size = fingerprints.WINDOW
    assert len(levels) == len(data) - size + 1
    for i, level in enumerate(levels):
        share = np.bincount(data[i:i + size])
        share = share[share > 0] / size
        assert abs(level - 1024 * -(share * np.log2(share)).sum() / np.log2(size)) <= 1.01


def test_likeness_follows_the_shared_part(spark):
    text = prose(0, 600)
    half = len(text) // 2
    pairs = [("same", text, text, 1.0, 1.0), ("half", text, text[:half] + prose(2000, 300), 0.4, 0.65),
             ("moved", text, prose(3000, 60) + " " + text, 0.6, 0.99), ("other", text, prose(1000, 600), 0.0, 0.08),
             ("short", "a short line of text", "a short line of test", 0.3, 1.0), ("repeated", "ab" * 5000, "ab" * 9, 0.3, 1.0),
             ("empty", None, "", 1.0, 1.0), ("half empty", "", text, 0.0, 0.0)]
    rows = spark.createDataFrame(pairs, "name string, text string, other string, low double, high double")
    rows = rows.unionAll(rows).repartition(3)
    levels = fingerprints.improbable_levels(rows)
    assert sorted(levels) == list(range(fingerprints.LEVELS))
    fingerprint = fingerprints.fingerprint_with(levels)
    found = (rows.withColumn("found", fingerprint("text", "other")).withColumn("back", fingerprint("other", "text"))
             .select("name", "low", "high", "found.fingerprint", F.expr("found.others[0].likeness").alias("near"),
                     F.expr("back.others[0].likeness").alias("back")).collect())
    assert len(found) == 2 * len(pairs)
    for r in found:
        assert r["low"] <= r["near"] <= r["high"], r["name"]
        assert abs(r["near"] - r["back"]) < 1e-9
    assert len({r["fingerprint"] for r in found}) == 4  # of the long text, two short ones and the empty one


def test_fingerprints_do_not_depend_on_neighbours():
    ranks = np.random.default_rng(2).permutation(fingerprints.LEVELS)
    texts = [prose(i * 50, n).encode() for i, n in enumerate([1, 5, 20, 60, 300, 9000, 2, 40])] + [b"", b"x"]
    assert fingerprints.digests(texts, ranks) == [fingerprints.digests([t], ranks)[0] for t in texts]


def test_ranks_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    fingerprint = fingerprints.fingerprint_with(fingerprints.improbable_levels(rows))
    assert rows.select(fingerprint("text")).count() == 0


def runs_of(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """All (start, length, period), by extending every period from every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text() -> str:
    words = [str(RANDOM.randrange(RANDOM.choice([1, 2, 3, 20]))) for _ in range(RANDOM.choice([0, 1, 12, 40, 150]))]
    if words and RANDOM.random() < 0.6:
        period = RANDOM.randint(1, max(1, len(words) // 2))
        words = [words[i % period] for i in range(len(words))]
        words[RANDOM.randrange(len(words))] = RANDOM.choice("0x")
    return " ".join(words)


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_direct_search(least):
    texts = [periodic_text() for _ in range(400)]
    texts.append("a b c " * 700 + "end")
    thue = "a"
    for _ in range(9):
        thue += thue.translate(str.maketrans("ab", "ba"))
    texts.append(" ".join(thue))  # squares, but nothing that repeats more than twice
    for i, runs in periodic_runs._runs_of_texts(texts, WordHashes(), least):
        assert list(map(tuple, runs.tolist())) == runs_of(texts[i].split(), least), texts[i]


def test_periodic_runs_of_odd_rows(spark):
    line = "again and again the same line "
    texts = [None, "", " \t\n", "few words", "start " + line * 4 + "end", "x " * 12, "x " * 11, "\xa0 " * 12]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash"), (None, "no id", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = periodic_runs.periodic_runs(data).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    runs = {i: [tuple(x) for x in r["runs"]] for i, r in by_id.items()}
    assert runs == {**dict.fromkeys([None, 0, 1, 2, 3, 6], []), 4: [(1, 24, 6)], 5: [(0, 12, 1)], 7: [(0, 12, 1)]}
    assert by_id[4]["collapsed_text"] == "start again and again the same line end"
    assert (by_id[5]["collapsed_text"], by_id[0]["collapsed_text"], by_id[0]["n_words"]) == ("x", "", 0)
    assert periodic_runs.periodic_runs(data.limit(0)).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_position_index_equals_comparing_all():
    words = sorted({"".join(RANDOM.choice("abé") for _ in range(RANDOM.randint(0, 5))) for _ in range(300)})
    index = spelling_variants.PositionIndex(words)
    for word in [*words, "zz", "abcab"]:
        assert index.near(word) == [i for i, other in enumerate(words) if one_apart(word, other)]


@pytest.mark.parametrize("block_words", [20_000, 7])
def test_variants_equal_comparing_all(spark, block_words):
    counts = {"".join(RANDOM.choice("abñ") for _ in range(RANDOM.randint(4, 7))): RANDOM.choice([2, 3, 30, 31, 400, 9000])
              for _ in range(500)}
    data = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    found = spelling_variants.spelling_variants(data, block_words=block_words).collect()
    assert len(found) == len(counts)
    for r in found:
        root = r["word"]
        while root in form:
            root = form[root]
        want = form.get(r["word"])
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (
            counts[r["word"]], len(near[r["word"]]), want, counts.get(want), root)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straßen straßen STRAßEN", "letters, Letters; letter", None, "", "ÉCOLIERS écoliers", "seventh"]
    data = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = dict(map(tuple, spelling_variants.word_counts(data).collect()))
    assert found == {"straßen": 3, "letters": 2}
    none = spelling_variants.spelling_variants(spelling_variants.word_counts(data.limit(0)))
    assert none.count() == 0
