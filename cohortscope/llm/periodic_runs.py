"""Runs of words that repeat with a fixed period, such as a line pasted again and again.

Every completed block of 2**k words gets a catcher for the periods from
2**(k+1) - 1 to 2**(k+2) - 2, the first half of whose squares must hold such a
block.  With each appended word the catchers in range compare the last 2**k
words with their block; two catchers of each size are in range at any word, so
a text of n words takes about 2 n log n comparisons.  Squares found by
neighbouring blocks merge into runs, whose ends lie less than a block further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.words import WordHashes, scrambled, words_of

RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"
GROUP_WORDS = 1 << 17


def _block_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to half of ``longest``, a hash of that many words from each place on."""
    hashes = [words]
    while 4 << len(hashes) <= longest + 2:
        half = 1 << (len(hashes) - 1)
        hashes.append(scrambled(hashes[-1][:-half] * np.uint64(0x9E3779B97F4A7C15) + hashes[-1][half:]))
    return hashes


def _caught(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, period) of every catcher of ``size`` words that finds its block again."""
    blocks, periods = [], []
    for nearest in (2 * size - 1, 3 * size - 1):  # the two catchers in range of each word
        suffixes = hashes[nearest:]
        suffixes = np.concatenate((suffixes, np.zeros(-len(suffixes) % size, np.uint64))).reshape(-1, size)
        found, further = np.nonzero(suffixes == hashes[::size][:len(suffixes), None])
        blocks.append(found)
        periods.append(further + nearest)
    return np.concatenate(blocks), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` words and two periods.

    ``words`` are hashes of the words of one or more texts, with a hash of its
    own between any two texts, the longest of which has ``longest`` words.
    """
    hashes = _block_hashes(words, longest)
    found = [np.empty((0, 3), np.int64)]
    for level in range(len(hashes)):
        size = 1 << level
        block, period = _caught(hashes[level], size)
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        first = np.flatnonzero(np.diff(block, prepend=-2) - 1 | np.diff(period, prepend=-1))
        last = np.append(first[1:], len(block))[:len(first)] - 1
        start, end, period = block[first] * size, (block[last] + 1) * size, period[first]
        for part in range(level - 1, -1, -1):  # what is left on either side is shorter than a block
            step, known = 1 << part, hashes[part]
            before = np.maximum(start - step, 0)
            start = np.where((start >= step) & (known[before] == known[before + period]), before, start)
            after = np.minimum(end + period, len(known) - 1)
            end = np.where((end + period < len(known)) & (known[after - period] == known[after]), end + step, end)
        length = end - start + period
        found.append(np.stack((start, length, period), 1)[length >= np.maximum(least, 2 * period)])
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # Multiples of a run's period span the same words.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[str | None], hashes: WordHashes, least: int):
    """(place, words, runs) of each text; texts of similar length are searched together."""
    words = [hashes.of(text) for text in texts]
    group, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(words[i])):
        group.append(i)
        size += len(words[i])
        if size >= GROUP_WORDS:
            yield from _runs_of_group(group, words, least)
            group, size = [], 0
    yield from _runs_of_group(group, words, least)


def _runs_of_group(group: list[int], words: list[np.ndarray], least: int):
    if not group:
        return
    between = scrambled(np.arange(1, len(group) + 1, dtype=np.uint64)).reshape(-1, 1)
    joined = np.concatenate([part for i, end in zip(group, between) for part in (words[i], end)])
    ends = np.cumsum([len(words[i]) + 1 for i in group])
    runs = find_runs(joined, len(words[group[-1]]), least)
    bounds = np.searchsorted(runs[:, 0], np.append(0, ends)).tolist()
    for i, end, first, last in zip(group, ends.tolist(), bounds, bounds[1:]):
        yield i, runs[first:last] - [end - 1 - len(words[i]), 0, 0]


def collapsed(text: str | None, runs: np.ndarray) -> str:
    """The words of a text with each run cut down to its first period."""
    words = words_of(text)
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(documents: DataFrame, least_words: int = 12) -> DataFrame:
    """(doc_id, n_words, runs, collapsed_text): where each text repeats itself, and the text without that.

    A run is a stretch of words in which words a period apart are equal, with
    the smallest such period, two periods or more and at least ``least_words``
    words long, and as long as it can be.  Runs are ordered by start and
    period; starts are word numbers from 0.  ``collapsed_text`` keeps each run's
    first period and joins the words left by one space.  Null texts and texts
    without words have no runs and collapse to an empty text.  Repeated rows
    give equal results, other columns are ignored, and an empty table gives an
    empty one.
    """
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found, left, sizes = [None] * len(texts), [None] * len(texts), [0] * len(texts)
            for i, runs in _runs_of_texts(texts, hashes, least_words):
                found[i] = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
                left[i] = collapsed(texts[i], runs)
                sizes[i] = len(words_of(texts[i]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(found, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                 pa.array(left, pa.string())], names=["doc_id", "n_words", "runs", "collapsed_text"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, n_words long, runs {RUNS_TYPE}, collapsed_text string")
