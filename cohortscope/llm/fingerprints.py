"""Fingerprints that tell how much of their bytes two texts have in common.

Short windows of bytes are ranked by how rarely windows of their entropy occur in
the corpus.  The most improbable window of every stretch of neighbouring windows is
a feature of its text.  Features go into Bloom filters, a new one whenever the
last is full, and two texts are compared by the bits that their filters share
beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.words import scrambled

WINDOW = 32
STRETCH = 32  # neighbouring windows that are ranked against each other
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
LEVELS = 1025  # entropy of a window in 1024ths of the most that it can have
PLAIN = 256  # windows below this level, such as separator lines, are features only where there is nothing else
PIECE = 1 << 18
ROWS = 500  # texts that are held at a time

_TERMS = np.array([0, *(round(n * np.log2(n) / (WINDOW * np.log2(WINDOW)) * 2 ** 26) for n in range(1, WINDOW + 1))],
                  np.int32)
_STEPS = np.diff(_TERMS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that begins at each byte, as far as windows fit."""
    levels = np.empty(max(0, len(data) - WINDOW + 1), np.int16)
    for start in range(0, len(levels), PIECE):
        levels[start:start + PIECE] = _piece_levels(data[start:start + PIECE + WINDOW - 1])
    return levels


def _piece_levels(data: np.ndarray) -> np.ndarray:
    """A window differs from the one before it by a byte that leaves and one that enters."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):  # how often each byte occurs among those just before and after it
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += equal
        after[:-lag] += equal
    total = np.cumsum(np.concatenate((_TERMS[np.bincount(data[:WINDOW])].sum(keepdims=True),
                                      _STEPS[before[WINDOW:]] - _STEPS[after[:-WINDOW]])), dtype=np.int32)
    return (LEVELS - 1) - (total >> 16)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after the other, and where each begins.

    Filler in front of each lets a window end at every byte and a stretch at every window, so short texts
    have features too.
    """
    filler = b"\xff" * (WINDOW + STRETCH - 2)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(filler)
    return np.frombuffer(filler + filler.join(texts), np.uint8), np.cumsum(sizes) - sizes


def _groups(texts: list[bytes]):
    """Lists of the places of non-empty texts that together have about ``PIECE`` bytes."""
    group, size = [], 0
    for i, text in enumerate(texts):
        if text:
            group.append(i)
            size += len(text)
            if size >= PIECE:
                yield group
                group, size = [], 0
    if group:
        yield group


def _inside(starts: np.ndarray, length: int, before: int, after: int) -> np.ndarray:
    """All places but the first ``before`` and the last ``after`` of each text."""
    inside = np.ones(length, bool)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), length]):
        inside[start:start + before] = False
        inside[end - after:end] = False
    return inside


def improbable_levels(documents: DataFrame) -> list[int]:
    """For each entropy level its rank, 0 for the rarest, counted over every window of ``text``.

    Levels that never occur rank as the rarest; plain windows come last.  Null
    and empty texts have no windows; without any text all ranks are still defined.
    """
    def count(batches):
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            for group in _groups(texts):
                data, starts = _joined([texts[i] for i in group])
                levels = entropy_levels(data)
                whole = _inside(starts, len(data), STRETCH - 1, WINDOW - 1)[:len(levels)]
                counts += np.bincount(levels[whole], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "n": counts})

    found = documents.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect()
    counts = dict(map(tuple, found))  # at most one row for each level
    order = sorted(range(LEVELS), key=lambda level: (level < PLAIN, counts.get(level, 0), level))
    return np.argsort(order).tolist()


def features(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the features of joined texts begin; every text has at least one."""
    levels = entropy_levels(data)
    last = np.int64(LEVELS) << 32
    best = np.full(len(data) + STRETCH - 1, last)
    best[:len(levels)] = (ranks[levels] << 32) + np.arange(len(levels))
    best[:len(data)][~_inside(starts, len(data), STRETCH - 1, WINDOW - 1)] = last
    width = 1
    while width < STRETCH:  # the most improbable of twice as many windows, the first of equal ones
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    taken = np.zeros(len(data), bool)
    taken[best[_inside(starts, len(data), 0, WINDOW + STRETCH - 2)] & 0xFFFFFFFF] = True
    return np.flatnonzero(taken)


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The Bloom filters of each text, one after the other; none for an empty text."""
    found = [b""] * len(texts)
    for group in _groups(texts):
        data, starts = _joined([texts[i] for i in group])
        places = features(data, starts, ranks)
        owner = np.searchsorted(starts, places, "right") - 1
        words = np.ascontiguousarray(data[places[:, None] + np.arange(WINDOW)]).view(np.uint64)
        content = np.zeros(len(places), np.uint64)
        for column in words.T:
            content = scrambled(content * np.uint64(0x9E3779B97F4A7C15) + column)
        # Equal windows of one text count once.
        once = np.sort(np.unique(scrambled(content + owner.astype(np.uint64)), return_index=True)[1])
        owner, content = owner[once], content[once]
        sizes = np.bincount(owner, minlength=len(group))
        filters = -(-sizes // FILTER_FEATURES)
        offsets = np.cumsum(filters) - filters
        order = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
        bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
        for part in range(FEATURE_BITS):
            bits[offsets[owner] + order // FILTER_FEATURES,
                 (content >> np.uint64(11 * part)) % np.uint64(FILTER_BITS)] = True
        packed = np.packbits(bits, axis=1)
        for i, offset, size in zip(group, offsets.tolist(), filters.tolist()):
            found[i] = packed[offset:offset + size].tobytes()
    return found


def shared_share(one: bytes, other: bytes) -> float:
    """How alike two digests are, from 0 (no more than by chance) to 1 (equal).

    Each filter counts with its best partner on the other side, weighted by its bits.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(d, np.uint64).reshape(-1, FILTER_BITS // 64) for d in (one, other))
    size_a, size_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    for i, row in enumerate(a):
        chance = size_a[i] * size_b / FILTER_BITS
        common = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        share = np.clip((common - chance) / ((size_a[i] + size_b) / 2 - chance), 0, 1)
        best_a[i] = share.max()
        np.maximum(best_b, share, out=best_b)
    return float((best_a @ size_a + best_b @ size_b) / (size_a.sum() + size_b.sum()))


def fingerprint_with(levels: list[int]) -> Callable[..., Column]:
    """A column function (text, *others) for texts that are compared under the same ``levels``.

    It gives a struct of the text's ``fingerprint`` and, for each other text, an entry of ``others`` with its
    ``fingerprint`` and ``likeness`` to the first, from 0 to 1.  Equal texts have equal fingerprints and a
    likeness of 1; a null or empty text has an empty fingerprint, unlike any but another empty one.
    """
    ranks = np.array(levels, np.int64)
    other = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])
    result = pa.struct([("fingerprint", pa.string()), ("others", pa.list_(other))])

    @F.arrow_udf("fingerprint string, others array<struct<fingerprint: string, likeness: double>>")
    def fingerprint(*columns: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(columns[0]), ROWS):
            rows = list(zip(*(column.slice(start, ROWS).cast(pa.binary()).to_pylist() for column in columns)))
            texts = list({text or b"": None for row in rows for text in row})  # equal ones are read once
            known = dict(zip(texts, digests(texts, ranks)))
            for first, *others in ([known[text or b""] for text in row] for row in rows):
                found.append({"fingerprint": base64.b64encode(first).decode(), "others": [
                    {"fingerprint": base64.b64encode(d).decode(), "likeness": shared_share(first, d)} for d in others]})
        return pa.array(found, result)

    return fingerprint
