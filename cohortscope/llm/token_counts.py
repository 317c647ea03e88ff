"""Exact token counts of every prefix of a text, for truncation and token budgets.

White space always separates tokens of the word-level vocabulary, so the count
of a prefix is a recurrence over the text: the count up to the last space
before its end, plus the tokens of the piece since that space.  One pass fills
the table of counts; totals and budgets are then look-ups in it.  Only a piece
that a cut goes through is encoded again, to find the token to cut behind.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cohortscope.llm.common import Memo, read_input, shared_bytes, tokenizer_path

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"


class PrefixCounts:
    """Token counts of a text's prefixes under one vocabulary (no special tokens are added)."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._pieces = Memo(self._encode_length)

    def _encode_length(self, piece: str) -> int:
        return len(self._tokenizer.encode(piece, add_special_tokens=False))

    def table(self, text: str) -> list[int]:
        """Counts up to the end of each space-separated piece: the dynamic programme's cells."""
        return list(accumulate(map(self._pieces.__getitem__, text.split(" "))))

    def count(self, text: str, end: int, table: list[int] | None = None) -> int:
        """The exact number of tokens of ``text[:end]``."""
        head = text[:end]
        done = head.count(" ")
        cells = table or self.table(head)
        return (cells[done - 1] if done else 0) + self._pieces[head.rpartition(" ")[2]]

    def fitting(self, text: str, table: list[int], limit: int) -> int:
        """Characters of the text that fit ``limit`` tokens, up to the end of a token.

        A word or a text without spaces may be cut inside; what is left of it
        still has at most ``limit`` tokens when it is encoded on its own.
        """
        if table[-1] <= limit:
            return len(text)
        pieces = text.split(" ")
        whole = bisect_right(table, limit)
        start = sum(map(len, pieces[:whole])) + whole
        piece, left = pieces[whole], limit - (table[whole - 1] if whole else 0)
        ends = [end for _, end in self._tokenizer.encode(piece, add_special_tokens=False).offsets[:left]]
        while ends and self._pieces[piece[:ends[-1]]] > left:  # a cut word can take more tokens than it had there
            ends.pop()
        return start + ends[-1] if ends else max(0, start - 1)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, whether it exceeds ``limit``, and how much of it would fit.

    ``vocabulary`` is the path of a tokenizer definition whose tokens never
    span white space.  A null text counts as empty (no bytes, no tokens);
    repeated rows give repeated results; other columns are ignored.
    """
    definition = shared_bytes(documents.sparkSession, vocabulary)

    def run(batches):
        counts = PrefixCounts(definition.value.decode())
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                table = counts.table(text)
                rows.append((len(text.encode()), table[-1], table[-1] > limit, counts.fitting(text, table, limit)))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, COUNT_SCHEMA)


def token_counts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents under the lower-casing word vocabulary, against a 2048-token limit."""
    return count_tokens(read_input(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
