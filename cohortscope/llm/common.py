"""Helpers shared by the text operations: reading, staging and cutting text."""

from __future__ import annotations

import base64
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.session import work_path

# Unicode's White_Space characters, as the tokenizers' \s sees them (Python's own \s differs).
WHITE_SPACE = "\t-\r\x20\x85\xa0  -     　"
# The split pattern published with the rank files; \s and \S are spelled out as Unicode's White_Space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^WS\p{L}\p{N}]+|[WS]+(?![^WS])|[WS]+"
                 .replace("WS", WHITE_SPACE))
_RARE_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing ``df`` again, and may read it several times.
    """
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_bytes(spark: SparkSession, path: str):
    """A vocabulary file, read once on the driver and broadcast (a few MB, whatever the corpus)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def rank_table(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file (lines of base64 token and rank) with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def in_fold(key: str, folds: int, fold: int):
    """Whether crc32 of a key as text, modulo ``folds``, is ``fold``; a null key counts as ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def chunks(text: str) -> list[str]:
    """Cut a text where every byte-level split pattern cuts it too: between a character and white space.

    Encoding the chunks one by one gives the ids of the whole text, and most
    chunks (a space and a word) come again and again, so their ids can be kept.
    """
    single = len(text.split()) == text.count(" ") + text.count("\n") + 1
    # Without other white space, which could balance surplus spaces, no two meet: every space begins a chunk.
    if single and "\0" not in text and not any(c in text for c in _RARE_SPACES):
        return text.replace(" ", "\0 ").split("\0")
    return _CHUNK.findall(text)


class Memo(dict):
    """Results by key, computed when missing.

    Memory is bounded by two generations of at most ``limit`` entries: when
    the younger is full it becomes the older, and what is asked for again moves
    back, so frequent keys stay.
    """

    def __init__(self, compute, limit: int = 300_000):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value
