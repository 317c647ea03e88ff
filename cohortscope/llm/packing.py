"""Pack tokenised documents into training sequences of equal length.

Documents are packed where they are read: a task keeps the ends of its
documents until they fill a set of windows, spreads them over the windows by
Karmarkar-Karp differencing, and cuts what exceeds a window to fill those that
have room.  No token leaves its task, so nothing is shuffled, and a task holds
one set of windows at a time.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortscope.llm.common import SPLIT_PATTERN, rank_table, read_input, shared_bytes, tokenizer_path

ID_BYTES = 4
END_OF_TEXT = {"<|endoftext|>": 50256}
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


class Piece(NamedTuple):
    """Consecutive ids of one document (little-endian, 32 bits each)."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over windows of nearly equal sums; returns the items of each window.

    Each item starts as a partition of its own.  The two partitions with the
    largest imbalance are merged, the fullest window of one with the emptiest
    of the other, until one partition is left.
    """
    queue = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(queue)
    for tie in range(len(sizes), 2 * len(sizes) - 1):
        _, _, first = heapq.heappop(queue)
        _, _, second = heapq.heappop(queue)
        free = windows - len(first)  # windows that the first leaves empty take the second's fullest
        merged = second[:free] + first[:max(0, windows - len(second))]
        merged += [(a + b, x + y) for (a, x), (b, y) in
                   zip(first[max(0, windows - len(second)):], reversed(second[free:]))]
        merged.sort(key=lambda w: -w[0])
        if len(merged) == windows and (least := merged[-1][0]):
            merged = [(total - least, items) for total, items in merged]
        heapq.heappush(queue, (-(merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)), tie, merged))
    filled = [items for _, items in queue[0][2]] if queue else []
    return filled + [[] for _ in range(windows - len(filled))]


def fill_windows(pieces: list[Piece], limit: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of exactly ``limit`` ids, as many as the pieces fill, and the pieces left over.

    The number of windows rises with the total, so that what exceeds the
    capacity of a window always finds room in another or stays for the next set.
    """
    windows = sum(p.length for p in pieces) // limit
    if not windows:
        return [], pieces
    full, short, excess = [], [], []
    for members in differencing([p.length for p in pieces], windows):
        window, room = [], limit
        for piece in (pieces[i] for i in members):
            kept, over = piece.cut(min(room, piece.length))
            room -= kept.length
            window += [kept] if kept.length else []
            excess += [over] if over.length else []
        (short if room else full).append((window, room))
    for window, room in short:
        while room:
            kept, over = excess.pop().cut(room) if excess[-1].length > room else (excess.pop(), None)
            window.append(kept)
            room -= kept.length
            excess += [over] if over else []
        full.append((window, 0))
    return [window for window, _ in full], excess


def power_of_two_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut a last, part-filled window at powers of two: such sequences need no padding."""
    out, left = [], sum(p.length for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            kept, over = pieces.pop().cut(room)
            window.append(kept)
            room -= kept.length
            pieces += [over] if over.length else []
        out.append(window)
    return out


def pack_documents(documents: DataFrame, rank_path: str, special_tokens: Mapping[str, int] = END_OF_TEXT,
                   limit: int = 2048, end_id: int = 1, windows: int = 64) -> DataFrame:
    """Pack all documents into sequences of at most ``limit`` ids; one row for each piece.

    Each document is its text's ids and then ``end_id``; a null text counts as
    empty, so its document is the end id alone.  Sequences are full, except
    for the last few of a task, whose lengths are powers of two.  Repeated
    rows are documents of their own; other columns are ignored.  ``windows``
    is how many windows a task fills at a time; ``special_tokens`` are the ids
    of strings that are tokens of their own where a text holds them.
    """
    rank_file, special_tokens = shared_bytes(documents.sparkSession, rank_path), dict(special_tokens)

    def run(batches):
        tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_table(rank_file.value),
                                      special_tokens=special_tokens)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        waiting, waiting_ids = [], 0

        def rows(filled):
            nonlocal sequence
            out = []
            for window in filled:
                offset = 0
                for p in window:
                    out.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, sequence, offset))
                    offset += p.length
                sequence += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or
                                              [pa.array([], pa.int64())] * len(names), names=names)

        for batch in batches:
            filled = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer.encode_to_numpy(text or "", allowed_special="all").tobytes() + end
                rest = Piece(doc_id, len(ids) // ID_BYTES, 0, ids)
                while rest.length >= limit:
                    whole, rest = rest.cut(limit)
                    filled.append([whole])
                if rest.length:
                    waiting.append(rest)
                    waiting_ids += rest.length
                if waiting_ids >= windows * limit:
                    packed, waiting = fill_windows(waiting, limit)
                    waiting_ids = sum(p.length for p in waiting)
                    filled += packed
            yield rows(filled)
        packed, waiting = fill_windows(waiting, limit)
        yield rows(packed + power_of_two_windows(waiting))

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def packed_sequences_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 byte-level ids."""
    return pack_documents(read_input(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
