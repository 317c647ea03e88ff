"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip-pairs.

The weights are learned online with FTRL-proximal: every coordinate has a
learning rate of its own, and an L1 penalty keeps most weights at zero, so the
model is small enough to broadcast and a text's score is a sum over the few
features that count.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import Memo, in_fold, read_input

SCORE_SCHEMA = "doc_id long, score double, predicted int"
FEATURE_BITS = 22
THRESHOLD = 0.3
# ASCII letters in lower case; other ASCII characters end a word; what is beyond ASCII belongs to words.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Features:
    """The hashed features of a text: its words, neighbouring words, and words with one between them."""

    def __init__(self):
        self._words = Memo(zlib.crc32)

    def of(self, text: str) -> np.ndarray:
        words = np.array(list(map(self._words.__getitem__, text.encode().translate(_LETTERS).split())), np.uint64)
        mixed = [words * np.uint64(0x9E3779B97F4A7C15)]
        for gap, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
            mixed.append((words[:-gap] * np.uint64(factor) + words[gap:]) * np.uint64(0x9E3779B97F4A7C15))
        return np.unique(np.concatenate(mixed) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int = 4, rate: float = 1.0, beta: float = 1.0,
         l1: float = 3.0, l2: float = 0.1) -> tuple[float, np.ndarray]:
    """Learn (bias, weights) from (features, label) pairs, in their order, ``passes`` times."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias, bias_n = 0.0, 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / rate + l2))

    for _ in range(passes):
        for features, label in examples:
            w = weights(z[features], n[features])
            gradient = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            grown = n[features] + gradient * gradient
            z[features] += gradient - (np.sqrt(grown) - np.sqrt(n[features])) / rate * w
            n[features] = grown
            bias_n += gradient * gradient
            bias -= rate * gradient / (beta + np.sqrt(bias_n))
    return bias, weights(z, n)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """Learn the weights (feature, weight; the bias has feature -1) from labelled documents.

    ``max_examples`` bounds the sample of labelled rows, taken by a hash of
    their ids; labels that are null or without a document teach nothing, and of
    a document's repeated labels the largest counts.  Unless both kinds of label
    are left the model is empty, and an empty model finds no text toxic.
    """
    sample = (labels.selectExpr("cast(doc_id as long) label_id", "toxic").dropna()
              .groupBy("label_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(max_examples))
    rows = (documents.selectExpr("cast(doc_id as long) label_id", "text")
            .join(F.broadcast(sample), "label_id").repartition(1)
            .sortWithinPartitions(F.xxhash64("label_id"), "label_id", "text"))

    def learn(batches):
        features, examples = Features(), []
        for batch in batches:
            examples += [(features.of(text or ""), toxic) for text, toxic in
                         zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())]
        if len({toxic for _, toxic in examples}) < 2:
            return
        bias, weights = ftrl(examples)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used], pa.int64()),
                                          pa.array([bias, *weights[used]], pa.float64())],
                                         names=["feature", "weight"])

    return rows.mapInArrow(learn, "feature long, weight double")


def _scorer(model: DataFrame):
    """A function that makes, inside a task, a function from texts to probabilities."""
    rows = model.collect()  # at most one weight for each of the 2**FEATURE_BITS features, few of them not zero
    learned = model.sparkSession.sparkContext.broadcast(
        (np.array([r["feature"] for r in rows], np.int64), np.array([r["weight"] for r in rows])))

    def load():
        used, values = learned.value
        weights, features = np.zeros(1 << FEATURE_BITS), Features()
        weights[used[used >= 0]] = values[used >= 0]
        bias = values[used < 0].sum()

        def score(texts: list[str | None]) -> np.ndarray:
            if not len(used):
                return np.zeros(len(texts))
            total = np.array([bias + weights[features.of(text or "")].sum() for text in texts], float)
            return 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return score
    return load


def score_toxicity(documents: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each text's probability of being toxic, and whether it reaches ``threshold``.

    A null text counts as empty and gets the score of a text without any known
    feature; under an empty model all texts score 0 and none is predicted toxic; repeated rows give repeated results; other columns are ignored.
    """
    load = _scorer(model)

    def run(batches):
        score = load()
        for batch in batches:
            scores = score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(scores >= threshold).cast("int32")],
                names=["doc_id", "score", "predicted"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCORE_SCHEMA)


def without_toxic(documents: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, whatever their columns, whose text scores below ``threshold``; all under an empty model."""
    load = _scorer(model)

    def run(batches):
        score = load()
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column("text").to_pylist()) < threshold))

    return documents.mapInArrow(run, documents.schema)


def toxicity_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; every fourth fold of the labels is held out from learning."""
    documents, labels = (read_input(spark, base_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(~in_fold("doc_id", 4, 2)))
    return (score_toxicity(documents, model)
            .select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", "predicted"))
