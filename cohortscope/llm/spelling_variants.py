"""Words that differ by one letter, grouped around the spelling that is used most.

Two words one letter apart agree in their first or in their last half, so the
vocabulary is dealt out by these halves.  Each group is indexed by bitsets, one
for every position and letter, and a word is compared with all others of its
group at once: letter by letter, four bitsets hold the words that have matched
so far without an error, with a letter replaced, with one too few and, looked
up one position further, with one too many.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.common import staged

HELD_WORDS = 500_000


def word_counts(documents: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n): how often each word of at least ``letters`` letters occurs, from ``least`` times on.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF in ``text``; only A-Z become lower case.
    Null texts have none, repeated rows count again, and other columns are ignored.
    """
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % letters)

    def run(batches):
        counts = Counter()

        def counted() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                                pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(pattern.findall((text or "").encode().lower().decode()))
                if len(counts) >= HELD_WORDS:
                    yield counted()
        yield counted()

    return (documents.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class PositionIndex:
    """Bitsets over a list of words: which have a certain letter at a certain position, and which have a length."""

    def __init__(self, words: list[str]):
        self._having, self._ending, self._all = defaultdict(int), defaultdict(int), (1 << len(words)) - 1
        for i, word in enumerate(words):
            self._ending[len(word)] |= 1 << i
            for place in enumerate(word):
                self._having[place] |= 1 << i

    def near(self, word: str) -> list[int]:
        """The places of all words that differ from ``word`` by exactly one replaced, missing or additional letter."""
        same, replaced, shorter, longer = self._all, 0, 0, 0
        for i, letter in enumerate(word):
            here = self._having.get((i, letter), 0)
            longer = (longer | same) & self._having.get((i + 1, letter), 0)
            shorter = shorter & self._having.get((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
        size = len(word)
        found = (replaced & self._ending.get(size, 0) | shorter & self._ending.get(size - 1, 0)
                 | (longer | same) & self._ending.get(size + 1, 0))
        places = []
        while found:
            places.append((found & -found).bit_length() - 1)
            found &= found - 1
        return places


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves it may share with another: (size, head, shared, rest, word, n).

    ``size`` is the length of the longer word of a pair, so each word stands under its own length and the next.
    ``head`` tells which half is shared; the other one, in which the pair differs, is ``rest``.
    """
    places = F.explode(F.expr("""
        flatten(transform(array(length(word), length(word) + 1), size -> array(
            struct(size, true as head, substring(word, 1, size div 2) as shared,
                   substring(word, size div 2 + 1) as rest),
            struct(size, false as head, substring(word, length(word) - (size - size div 2) + 1) as shared,
                   substring(word, 1, length(word) - (size - size div 2)) as rest))))"""))
    return words.select("word", "n", places.alias("place")).select("place.*", "word", "n")


def _near_in_groups(members: DataFrame) -> DataFrame:
    """(word, n_near, best): what each word finds in each of its groups; every pair is found in one group only."""
    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for (size, head, _, _), group in groupby(rows(), key=lambda row: row[:4]):
            group = list(group)
            held = [row for row in group if row[7]]
            index = PositionIndex([row[4] for row in held])
            found = []
            for *_, rest, word, _, _ in group:
                near = []
                for place in index.near(rest):
                    other, n = held[place][5:7]
                    differ = len(os.path.commonprefix([word, other]))
                    if max(len(word), len(other)) == size and (differ >= size // 2) == head:
                        near.append((-n, other))
                if near:
                    rarer, best = min(near)
                    found.append({"word": word, "n_near": len(near), "best_n": -rarer, "best": best})
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
    columns = ["size", "head", "shared", "block", "rest", "word", "n", "held"]
    return (members.select(columns).repartition(*columns[:4]).sortWithinPartitions(*columns[:4])
            .mapInArrow(run, "word string, n_near long, best_n long, best string"))


def near_words(words: DataFrame, block_words: int = 20_000) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one letter away, and the most frequent of them.

    Ties go to the first in code-point order.  Words without such a neighbour are left out.  A group of more
    than ``block_words`` words is indexed in blocks, with each of which all its words are compared.
    """
    halves = _halves(words)
    groups = (halves.groupBy("size", "head", "shared").agg(F.count("*").alias("members")).where("members > 1")
              .selectExpr("size", "head", "shared", f"cast(ceil(members / {block_words}) as int) blocks"))
    members = (halves.join(groups, ["size", "head", "shared"])
               .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
               .withColumn("held", F.expr("block = pmod(xxhash64(word), blocks)")))
    return (_near_in_groups(members).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("best_n"), "best")).alias("first"))
            .selectExpr("word", "n_near", "first.best near", "-first.col1 near_n"))


def spelling_variants(words: DataFrame, ratio: int = 10, block_words: int = 20_000) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for a vocabulary of (word, n), each word once.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter.  The most frequent of
    them is the word's ``form`` if it occurs at least ``ratio`` (above 1) times as often; otherwise the word has
    none.  ``root`` follows forms to the last one.  An empty vocabulary gives an empty table.
    """
    words = staged(words.select("word", "n"), "vocabulary")
    found = staged(words.join(near_words(words, block_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("near_n") >= ratio * F.col("n"), F.col(c)).alias(name)
          for c, name in (("near", "form"), ("near_n", "form_n"))]), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken, and each step multiplies n by the ratio
        roots = staged(roots, "roots")
        further = roots.join(roots.selectExpr("word root", "root next"), "root")
        if further.isEmpty():
            return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        roots = (roots.join(roots.selectExpr("word root", "root next"), "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root")))
