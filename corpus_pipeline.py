"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept.  All but the last return
the columns of ``documents``; every result is written to the shared folder, so
a lost executor costs no finished stage.  An empty table passes through every
stage and packs into nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import read_input, staged, tokenizer_path
from cohortscope.llm.near_duplicates import without_near_duplicates
from cohortscope.llm.packing import pack_documents
from cohortscope.llm.repeats import remove_repeats
from cohortscope.llm.secrets import redact_secrets
from cohortscope.llm.toxicity import fit_toxicity, without_toxic


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, follows the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from all labels finds toxic.

    Null and empty texts are judged like a text of unknown words.  Without labels of both kinds nothing can
    be learned, and every document stays.
    """
    return without_toxic(docs, fit_toxicity(docs, read_input(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates.

    Rows are judged by their text, so different texts under one id don't stand for each other, and texts
    without an id are compared too.  Of equal rows one stays; null and empty texts are in no group.
    """
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stood earlier; a document that consists of nothing else goes.

    Null and empty texts have no passages and stay as they are.
    """
    left = remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    return _with_length(left.select("document.*", F.col("kept_text").alias("text")).select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, tokens and keys; every document stays, null and empty texts unchanged."""
    return _with_length(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 ids; a null or empty text is its end mark alone."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the pieces of the packed sequences."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
