"""Byte-level BPE as a tree reduction.

Encoded strings form a monoid: two neighbours are joined by encoding a window
around their boundary again and growing it until its outermost tokens are
those that stood there before.  A BPE encoding is right when each two
neighbouring tokens are what BPE makes of their own bytes, so tokens beyond an
unchanged one cannot change any more.  Long strings are halved recursively and
joined on the way up; decoding concatenates on the way up.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cohortscope.llm.common import SPLIT_PATTERN, Memo, chunks, rank_table, read_input, shared_bytes, tokenizer_path

ENCODING_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class ByteBpe:
    """Encoder and decoder for a rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN, leaf: int = 32):
        self._ranks = rank_table(rank_file)
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._split, self._leaf = regex.compile(split_pattern), leaf
        self._chunks, self._parts = Memo(self._chunk_ids), Memo(self.encode_part)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._chunks.__getitem__, chunks(text)))

    def _chunk_ids(self, chunk: str) -> bytes:
        ids = [i for part in self._split.findall(chunk) for i in self._parts[part.encode()]]
        return np.array(ids, "<u4").tobytes()

    def encode_part(self, part: bytes) -> list[int]:
        """Encode one match of the split pattern."""
        whole = self._ranks.get(part)
        if whole is not None:
            return [whole]
        if len(part) <= self._leaf:
            return self._merge(part)
        half = len(part) // 2
        return self._join(self.encode_part(part[:half]), self.encode_part(part[half:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        reach = 2
        while True:
            cut, end = max(0, len(left) - reach), min(reach, len(right))
            window = self._merge(self.decode(left[cut:] + right[:end]))
            if (cut == 0 or window[0] == left[cut]) and (end == len(right) or window[-1] == right[end - 1]):
                return left[:cut] + window + right[end:]
            reach *= 2

    def _merge(self, part: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        if len(part) > 4 * self._leaf:
            return self._merge_long(part)
        get, none = self._ranks.get, len(self._ranks)
        cuts = list(range(len(part) + 1))
        pairs = [get(part[i:i + 2], none) for i in range(len(part) - 1)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            del cuts[at + 1], pairs[at]
            if at < len(pairs):
                pairs[at] = get(part[cuts[at]:cuts[at + 2]], none)
            if at:
                pairs[at - 1] = get(part[cuts[at - 1]:cuts[at + 1]], none)
        return [get(part[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, part: bytes) -> list[int]:
        """The same with a queue of pairs, for windows that grow long (runs of one character)."""
        ranks, size = self._ranks, len(part)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        queue = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := part[i:i + 2]) in ranks]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not 0 < middle < size or ends[middle] != end:
                continue  # one of the two has been joined with another since
            ends[start], ends[middle], before[end] = end, 0, start
            for a, b in ((before[start], end), (start, ends[end] if end < size else 0)):
                if a >= 0 and b and (token := part[a:b]) in ranks:
                    heappush(queue, (ranks[token], a, b))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[part[at:ends[at]]])
            at = ends[at]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids."""
        return b"".join(map(self._tokens.__getitem__, ids))


def encode_and_decode(documents: DataFrame, rank_path: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every text.

    The decoded digest equals that of the text's own UTF-8 bytes.  A null text
    counts as empty; repeated rows give repeated results; special strings are
    ordinary text; other columns are ignored.
    """
    rank_file = shared_bytes(documents.sparkSession, rank_path)

    def run(batches):
        codec = ByteBpe(rank_file.value, split_pattern)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(np.frombuffer(ids, "<u4").tolist())).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, ENCODING_SCHEMA)


def byte_bpe_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all documents with the multilingual byte-level ranks."""
    return encode_and_decode(read_input(spark, base_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
