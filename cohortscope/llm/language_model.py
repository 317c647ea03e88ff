"""Score texts with a unigram model over an existing subword vocabulary.

A word can be cut into pieces of the vocabulary in many ways.  Its probability
is the sum over all of them, which a forward pass over its characters finds in
log space.  Pieces never span words, so a text's probability is the product of
those of its words and of its end, and each distinct word is worked out once.

Word statistics stay distributed.  Only words with at least a given share of
all tokens are broadcast, of which there can be no more than that share's
inverse; rare words, none of them hot, meet their documents in a join.
"""

from __future__ import annotations

from collections import Counter
from hashlib import md5
from math import exp, log, log10

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import in_fold, read_input, shared_bytes, staged, tokenizer_path

WORD_START = "▁"
SCORE_TYPES = [("row", pa.int64()), ("word", pa.binary()), ("times", pa.int64()), ("doc_id", pa.int64()),
               ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
               ("base", pa.float64()), ("model", pa.float64())]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_words(documents: DataFrame, most: int = 400_000) -> DataFrame:
    """(word, learned, seen): how often each word occurs in training and in all texts.

    A task adds up its words before it passes them on, ``most`` at a time.
    """
    def run(batches):
        learned, seen = Counter(), Counter()

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.binary()), pa.array([learned[w] for w in seen], pa.int64()),
                 pa.array(seen.values(), pa.int64())], names=["word", "learned", "seen"])
            learned.clear()
            seen.clear()
            return out

        for batch in batches:
            for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
                words = _words(text)
                seen.update(words)
                if not held_out:
                    learned.update(words)
                if len(seen) >= most:
                    yield flush()
        yield flush()

    return (documents.select("text", "held_out").mapInArrow(run, "word binary, learned long, seen long")
            .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")))


def count_pieces(words: DataFrame, vocabulary) -> dict[int, int]:
    """How often the training texts use each piece of the vocabulary (at most its size in rows)."""
    def run(batches):
        pieces, used = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value), Counter()
        for batch in batches:
            texts = [w.decode() for w in batch.column("word").to_pylist()]
            for ids, times in zip(pieces.encode(texts, num_threads=1), batch.column("learned").to_pylist()):
                for i in ids:
                    used[i] += times
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(used.values(), pa.int64())],
                                         names=["piece", "times"])

    counted = words.where("learned > 0").mapInArrow(run, "piece long, times long")
    return {r["piece"]: r["times"] for r in counted.groupBy("piece").agg(F.sum("times").alias("times")).collect()}


class Lattice:
    """Marginal probabilities of words over all their segmentations."""

    def __init__(self, vocabulary: bytes, used: dict[int, int], ends: int):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        size = pieces.get_piece_size()
        total = sum(used.values()) + ends + 0.5 * (size + 1)
        self.end = log((ends + 0.5) / total)
        self._pieces, self._bytes = {}, [0.0] * 256
        for i in range(size):
            weight = log((used.get(i, 0) + 0.5) / total)
            if pieces.is_byte(i):
                self._bytes[int(pieces.id_to_piece(i)[3:-1], 16)] = weight
            elif not pieces.is_control(i) and not pieces.is_unknown(i):
                self._pieces[pieces.id_to_piece(i)] = weight
        self._longest = max(map(len, self._pieces))

    def log_probability(self, word: str) -> float:
        """log P(word): the forward recursion over its characters."""
        text, known = WORD_START + word, self._pieces
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [forward[start] + known[piece] for start in range(max(0, end - self._longest), end)
                    if (piece := text[start:end]) in known]
            if text[end - 1] not in known:  # a character beyond the vocabulary is spelled in bytes
                ways.append(forward[-1] + sum(self._bytes[b] for b in text[end - 1].encode()))
            top = max(ways)
            forward.append(top + log(sum(exp(way - top) for way in ways)))
        return forward[-1]


def score_texts(documents: DataFrame, held_out, vocabulary_path: str, common_share: float = 5e-6) -> DataFrame:
    """Log10 probability of every text under the subword model and under a plain word model.

    ``held_out`` is a condition on the rows that nothing is learned from.
    Letters A-Z count as lower case.  A null text counts as empty and consists
    of its end alone; repeated rows each count and are each scored; without
    training rows all words are unknown; other columns are ignored.
    """
    spark = documents.sparkSession
    vocabulary = shared_bytes(spark, vocabulary_path)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    counts = staged(count_words(documents), "word-counts")
    ends = documents.where("not held_out").count()
    train_tokens, distinct, seen = counts.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0),
                                              F.coalesce(F.sum("seen"), F.lit(0))).first()
    train_tokens, distinct = train_tokens + ends, distinct + (ends > 0)
    used = count_pieces(counts, vocabulary)

    def weigh(batches):
        lattice = Lattice(vocabulary.value, used, ends)
        for batch in batches:
            weights = [lattice.log_probability(w.decode()) / log(10) for w in batch.column("word").to_pylist()]
            yield batch.append_column("weight", pa.array(weights, pa.float64()))

    words = staged(counts.mapInArrow(weigh, "word binary, learned long, seen long, weight double"), "word-weights")
    # At most 1 / common_share words reach this share of all tokens; those over 64 bytes are known by their digest.
    frequent = words.where(F.col("seen") >= common_share * seen).select(
        F.expr("if(octet_length(word) <= 64, word, unhex(md5(word)))").alias("word"), "learned", "weight")
    common = spark.sparkContext.broadcast({bytes(r["word"]): (r["learned"], r["weight"]) for r in frequent.collect()})
    unit = log10(train_tokens + 0.5 * (distinct + 1))
    end = Lattice(vocabulary.value, used, ends).end / log(10)

    def score(batches):
        """A row with what the common words give for each text, and one for each of its rare words."""
        known = common.value
        for batch in batches:
            out = []
            for row, doc_id, held, text in zip(*(batch.column(c).to_pylist() for c in
                                                 ("row", "doc_id", "held_out", "text"))):
                times = Counter(_words(text))
                n_tokens, n_known = sum(times.values()) + 1, int(ends > 0)
                base, model = log10(ends + 0.5) - n_tokens * unit, end
                for word, n in times.items():
                    if found := known.get(word if len(word) <= 64 else md5(word).digest()):
                        n_known += n if found[0] else 0
                        base += n * log10(found[0] + 0.5)
                        model += n * found[1]
                    else:
                        out.append((row, word, n, None, None, None, None, None, None))
                # No word holds white space: this one matches nothing and spreads the rows evenly.
                out.append((row, b" %d" % row, 0, doc_id, held, n_tokens, n_known, base, model))
            columns = list(zip(*out)) or [()] * len(SCORE_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, SCORE_TYPES)],
                                             names=[name for name, _ in SCORE_TYPES])

    parts = documents.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, "row long, word binary, times long, doc_id long, held_out boolean, n_tokens long, n_known long, "
               "base double, model double")
    rare = parts.join(words.select("word", "learned", "weight"), "word", "left")
    return (rare.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.expr("sum(coalesce(n_known, if(learned > 0, times, 0)))").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.expr("sum(coalesce(base, times * log10(coalesce(learned, 0) + 0.5D)))").alias("base_score"),
        F.expr("sum(coalesce(model, times * weight))").alias("score")).drop("row"))


def text_scores_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; every fifth fold is held out from learning."""
    return score_texts(read_input(spark, base_dir, "documents"), in_fold("doc_id", 5, 1),
                       tokenizer_path("piece_bpe_32k.model"))
