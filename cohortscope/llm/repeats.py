"""Remove passages that repeat: every word of a run that already stood somewhere earlier.

Two places that share a run of words share every suffix that begins in it.  So
a few suffixes are enough: each run is represented by the suffix in it whose
first words have the smallest hash, the same one wherever the run stands.  The
suffixes are divided by these first words, their prefix.  A prefix is short at
first; where too many suffixes share it, their runs are represented by longer
ones, up to the whole run, until a group fits a task.  A group is a subtree of
the suffix tree.  Its suffixes are sorted by their surroundings, and those that
stand together for a whole run are the leaves below one deep node: a repeat.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.llm.common import read_input, staged
from cohortscope.llm.words import WordHashes, run_hashes, words_of

PREFIX = 5  # words of the shortest prefix
RUN_BYTES = 8  # a run's whole hash: the pairs it must tell apart grow with the square of a common prefix
PARTS = 1024  # a whole run that is very common is divided further, by document
LEAF_TYPES = [("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("repeated", pa.int64()),
              ("prefix", pa.int64()), ("run", pa.int64())]
_PIECES = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def _batch(rows: list[tuple], types: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)],
                                      names=[name for name, _ in types])


def prefix_lengths(window: int) -> list[int]:
    """Lengths that a prefix takes in turn, in words."""
    return sorted({PREFIX, (PREFIX + window) // 2, window})


def _chosen(words: np.ndarray, window: int, length: int):
    """For each run the smallest hash of ``length`` words in it, and where these stand."""
    prefixes = run_hashes(words, length)
    inside = np.lib.stride_tricks.sliding_window_view(prefixes, window - length + 1)
    places = inside.argmin(axis=1) + np.arange(len(inside))
    return prefixes[places], places


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values if len(known) else \
        np.zeros(len(values), bool)


def _suffixes(words: np.ndarray, window: int, common: np.ndarray):
    """Of the suffixes that represent a text's runs: prefixes, whether these stay common, first runs; all runs' hashes."""
    prefixes, places = _chosen(words, window, PREFIX)
    crowded = _among(prefixes, common)
    for length in prefix_lengths(window)[1:]:
        if not crowded.any():
            break
        longer, at = _chosen(words, window, length)
        prefixes, places = np.where(crowded, longer, prefixes), np.where(crowded, at, places)
        crowded &= _among(prefixes, common)
    firsts = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(prefixes, prepend=prefixes[:1]) != 0))
    return prefixes[firsts], crowded[firsts], firsts, run_hashes(words, window).astype("<u8").view(np.uint8)


def common_prefixes(documents: DataFrame, window: int, sample_rows: int = 4000, often: int = 32) -> np.ndarray:
    """Prefixes, of every length, that stand more than ``often`` times in about ``sample_rows`` documents.

    They only decide how suffixes are divided, never which runs are found.
    """
    def prefixes(batches):
        hashes = WordHashes()
        for batch in batches:
            texts = [words for words in map(hashes.of, batch.column("text").to_pylist()) if len(words) >= window]
            for length in prefix_lengths(window) if texts else ():
                for words in texts:
                    found, places = _chosen(words, window, length)
                    found = found[np.diff(places, prepend=-1) != 0].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found)], names=["prefix"])

    sample = documents.select("text").sample(min(1.0, sample_rows / max(documents.count(), 1)), seed=1)
    common = sample.mapInArrow(prefixes, "prefix long").groupBy("prefix").count().where(F.col("count") > often)
    return np.sort(np.array([r["prefix"] for r in common.select("prefix").collect()], np.int64).view(np.uint64))


def deep_nodes(suffixes: pa.Table, open_prefix: int | None) -> pa.RecordBatch:
    """Repeats below the prefixes of a sorted block, and each run's first leaf where others may have the prefix too."""
    prefixes = suffixes["prefix"].to_numpy()
    opened = suffixes["common"].to_numpy() | (prefixes == open_prefix)
    same = prefixes[1:] == prefixes[:-1]
    # A suffix alone below its prefix repeats nothing.
    kept = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False) | opened)
    rows, opened = suffixes.take(kept).combine_chunks(), opened[kept]
    if not len(rows):
        return _batch([], LEAF_TYPES)
    changes = {c: rows[c].fill_null(0).to_numpy() for c in ("prefix", "doc_id", "text_key", "first")}
    changes["no_id"] = rows["doc_id"].is_null().to_numpy()
    changes = {c: np.append(True, v[1:] != v[:-1]) for c, v in changes.items()}
    subtree = np.cumsum(changes["prefix"])
    place = np.cumsum(np.logical_or.reduce(list(changes.values())))  # rows that are there twice are one place
    runs = rows["runs"].chunk(0)
    bounds = np.frombuffer(runs.buffers()[1], np.int32)[runs.offset:runs.offset + len(runs) + 1] // RUN_BYTES
    leaves = np.frombuffer(runs.buffers()[2], "<u8")[bounds[0]:bounds[-1]]
    starts = bounds[:-1] - bounds[0]
    row = np.repeat(np.arange(len(rows)), np.diff(bounds))
    step = np.arange(len(leaves)) - starts[row]

    order = np.lexsort((leaves, subtree[row]))  # stable: the earliest leaf of a node comes first
    begins = np.append(True, (np.diff(leaves[order]) != 0) | (np.diff(subtree[row[order]]) != 0))
    heads = order[begins]
    head = heads[np.cumsum(begins) - 1]
    repeated = np.empty(len(leaves), bool)
    repeated[order] = (place[row[order]] != place[row[head]]) | (step[order] != step[head])
    bits = np.add.reduceat(np.where(repeated, np.left_shift(1, step), 0), starts)

    found = np.flatnonzero(bits)
    heads = heads[opened[row[heads]]]
    owner = np.append(found, row[heads])
    first = rows["first"].to_numpy()[owner]
    first[len(found):] += step[heads].astype(np.int32)
    inner = np.arange(len(owner)) < len(found)
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].chunk(0).take(pa.array(owner)), rows["text_key"].chunk(0).take(pa.array(owner)),
         pa.array(first), pa.array(np.append(bits[found], np.zeros(len(heads), np.int64)), mask=~inner),
         pa.array(rows["prefix"].to_numpy()[owner], mask=inner),
         pa.array(np.append(np.zeros(len(found), np.int64), leaves[heads].view(np.int64)), mask=inner)],
        names=[name for name, _ in LEAF_TYPES])


def repeated_runs(documents: DataFrame, window: int = 20, group_rows: int = 100_000) -> DataFrame:
    """(doc_id, text_key, repeats): the runs of ``window`` words that also stand earlier.

    ``repeats`` lists (first, repeated): bit i of ``repeated`` is set if the run from
    word ``first + i`` on is a repeat.  A task holds about ``group_rows`` suffixes at once.
    """
    if not PREFIX <= window <= 60 + PREFIX:
        raise ValueError(f"window must be from {PREFIX} to {60 + PREFIX} words")
    common = common_prefixes(documents, window)

    def cut(batches):
        hashes = WordHashes()
        for batch in batches:
            texts = [hashes.of(text) for text in batch.column("text").to_pylist()]
            long = [i for i, words in enumerate(texts) if len(words) >= window]
            if not long:
                continue
            prefixes, crowded, firsts, runs = zip(*(_suffixes(texts[i], window, common) for i in long))
            # A text's suffixes share its runs out between them, in order, so the bytes stay as they are.
            before = np.cumsum([0, *map(len, runs)])
            ends = np.concatenate([*(f * RUN_BYTES + b for f, b in zip(firsts, before)), before[-1:]])
            owner = pa.array(np.repeat(long, [len(f) for f in firsts]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(prefixes).view(np.int64)), pa.array(np.concatenate(crowded)),
                 batch.column("doc_id").take(owner), batch.column("text_key").take(owner),
                 pa.array(np.concatenate(firsts).astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                     None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.concatenate(runs))])],
                names=["prefix", "common", "doc_id", "text_key", "first", "runs"])

    def grow(batches):
        """Build one subtree after another; a prefix of more suffixes than a block holds is settled afterwards."""
        held, rows, open_prefix = [], 0, None
        for batch in batches:
            held, rows = [*held, batch], rows + len(batch)
            if rows < group_rows:
                continue
            block = pa.Table.from_batches(held)
            last = block["prefix"][-1].as_py()
            whole = int(np.searchsorted(block["prefix"].to_numpy(), last))
            if not whole:
                open_prefix = last
            whole = whole or rows
            yield deep_nodes(block.slice(0, whole), open_prefix)
            held, rows = block.slice(whole).to_batches(), rows - whole
        if rows:
            yield deep_nodes(pa.Table.from_batches(held), open_prefix)

    suffixes = documents.select("doc_id", "text_key", "text").mapInArrow(
        cut, "prefix long, common boolean, doc_id long, text_key long, first int, runs binary")
    part = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(PARTS)))
    leaves = staged(suffixes.repartition("prefix", part)
                    .sortWithinPartitions("prefix", "doc_id", "text_key", "first").mapInArrow(
        grow, "doc_id long, text_key long, first int, repeated long, prefix long, run long"), "repeats")
    # Of a run that several blocks saw first, only the very first stays; a block has one row for it.
    later = leaves.where("prefix is not null").selectExpr(
        "doc_id", "text_key", "first", "1L repeated",
        "rank() over (partition by prefix, run order by doc_id, text_key, first) place").where("place > 1")
    return (leaves.where("prefix is null").select("doc_id", "text_key", "first", "repeated")
            .unionByName(later.drop("place"))
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "repeated")).alias("repeats")))


def covered(words: int, repeats, window: int) -> np.ndarray:
    """Which of a text's words lie in a repeated run."""
    edges = np.zeros(words + 1, np.int64)
    for repeat in repeats or ():
        first, repeated = repeat["first"], repeat["repeated"]
        while repeated:
            low = repeated & -repeated
            start = first + low.bit_length() - 1
            edges[start] += 1
            edges[start + window] -= 1
            repeated ^= low
    return np.cumsum(edges[:-1]) > 0


def kept_text(text: str, removed: np.ndarray) -> str:
    """The text without the removed words and the white space before them."""
    pieces = _PIECES.findall(text.encode())
    return b"".join(p for p, gone in zip(pieces, [*removed, False]) if not gone).decode()


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """(document, n_words, n_removed, kept_text, kept_sha256) for every row.

    ``document`` holds the row's columns without the text.

    A word goes if a run of ``window`` words that covers it also begins earlier,
    in a document of smaller id or before it in the same one.  A null text has
    no words and stays null; texts shorter than a run stay whole.  A row that
    is there twice is one document, and both give the same result; different
    texts under one id are ordered by a hash.
    """
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.xxhash64("text").alias("text_key"),
                             F.struct([c for c in documents.columns if c != "text"]).alias("document"))
    repeats = repeated_runs(keyed, window).withColumnsRenamed({"doc_id": "of", "text_key": "of_key"})

    def remove(batches):
        types = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
                 ("kept_sha256", pa.string())]
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
                words = words_of(text)
                gone = covered(len(words), found, window)
                kept = b" ".join(w for w, g in zip(words, gone) if not g) if found else b" ".join(words)
                out.append((len(words), int(gone.sum()), kept_text(text, gone) if found else text,
                            hashlib.sha256(kept).hexdigest()))
            yield _batch(out, types).add_column(0, "document", batch.column("document"))

    joined = keyed.join(repeats, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")),
                        "left").select("document", "text", "repeats")
    results = T.StructType.fromDDL("n_words long, n_removed long, kept_text string, kept_sha256 string")
    return joined.mapInArrow(remove, T.StructType([joined.schema["document"], *results.fields]))


def repeats_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all documents without the runs of 20 words that stood earlier."""
    documents = read_input(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("document.doc_id", "n_words", "n_removed", "kept_sha256")
