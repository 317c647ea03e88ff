"""Groups of near-duplicate documents by MinHash.

Texts with the same set of word shingles form one class from the start.  Each
class gets a one-permutation MinHash: one hash for each shingle, the smallest
of every bin, and empty bins borrow from full ones.  Bands of bins put similar
classes into the same buckets, and a bucket adds only a star of candidate
links, from its members to its smallest one.

Full sets decide in two passes.  First each class meets the smallest partner it
has in any bucket, which joins nearly all copies at a cost that grows with
their number.  Then only buckets whose members are still in several groups are
compared, across these groups and block by block, so no link between classes
that share a bucket is lost and no bucket is expanded into pairs.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import read_input, staged
from cohortscope.llm.components import connected_components
from cohortscope.llm.words import WordHashes, run_hashes, scrambled

BANDS, BAND_BINS = 40, 6  # sets with a similarity of 0.8 share no band once in 200,000 times


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of words; a shorter text is one run."""
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else np.empty(0, np.uint64)


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bin, the order in which it asks the others when it is empty."""
    random = np.random.default_rng(11)
    return np.array([random.permutation(BANDS * BAND_BINS) for _ in range(BANDS * BAND_BINS)])


def band_hashes(sketched: np.ndarray) -> np.ndarray:
    """One hash for each band of a non-empty set's MinHash."""
    bins = BANDS * BAND_BINS
    hashes = np.sort(scrambled(sketched))
    own, first = np.unique((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32), return_index=True)
    values, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    own = own.astype(np.int64)
    values[own], full[own] = hashes[first], True
    empty = np.flatnonzero(~full)
    asked = _lenders()[empty]
    values[empty] = values[asked[np.arange(len(empty)), full[asked].argmax(axis=1)]]
    return run_hashes_of_rows(values.reshape(BANDS, BAND_BINS))


def run_hashes_of_rows(rows: np.ndarray) -> np.ndarray:
    """A hash for each row; equal rows at different places differ."""
    total = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        total = scrambled(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total.view(np.int64)


def sketch(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands); texts without words have neither digest nor bands."""
    def run(batches):
        hashes = WordHashes(lower=True)
        for batch in batches:
            sets = [shingles(hashes.of(text), length) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([band_hashes(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def linked_sets(nodes: list[int], known: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets: pairs that connect all that are similar enough.

    Sets of one ``known`` group are connected already and not compared.
    """
    members = Counter(known)
    # The largest group comes last: the others are compared with it, and nothing is left to do inside it.
    order = sorted(range(len(sets)), key=lambda i: (members[known[i]], known[i]))
    nodes, known, sets = ([column[i] for i in order] for column in (nodes, known, sets))
    sizes = np.array(list(map(len, sets)))
    starts = np.cumsum(sizes) - sizes
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parent = list(map({group: i for i, group in enumerate(known)}.__getitem__, known))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(sets) - members[known[-1]]):
        if len(links) == len(members) - 1:
            break  # all are connected
        held = np.zeros(ids.max() + 1, bool)
        held[ids[starts[i]:starts[i] + sizes[i]]] = True
        rest = starts[i + 1]
        shared = np.add.reduceat(held[ids[rest:]], starts[i + 1:] - rest, dtype=np.int64)
        for j in (np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared)) + i + 1).tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                links.append((nodes[i], nodes[j]))
    return links


def compare_parts(members: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) inside each part of (part, node, known) rows; a task holds one part at a time."""
    def run(batches):
        hashes, current, nodes, groups, sets = WordHashes(lower=True), None, [], [], []

        def links() -> pa.RecordBatch:
            found = list(zip(*linked_sets(nodes, groups, sets, percent))) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found or ([], [])], names=["a", "b"])

        for batch in batches:
            for part, node, known, text in zip(*(batch.column(c).to_pylist()
                                                 for c in ("part", "node", "known", "text"))):
                if part != current:
                    yield links()
                    current, nodes, groups, sets = part, [], [], []
                found = shingles(hashes.of(text), length)
                if len(found):
                    nodes.append(node)
                    groups.append(known)
                    sets.append(found)
        yield links()

    return (members.join(texts, "node").select("part", "node", "known", "text")
            .repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long"))


def partner_parts(shared: DataFrame, block_shingles: int) -> DataFrame:
    """(part, node, known): every class beside the smallest class it shares a bucket with.

    The classes around a much shared one are dealt out to several parts, each with a copy of it.
    """
    partners = staged(shared.where("hub < node").groupBy("node").agg(
        F.min("hub").alias("hub"), F.first("n_shingles").alias("n_shingles")), "partners")
    # Written before the join, so that adaptive execution can split a hub that very many classes share.
    hubs = staged(partners.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("parts")), "hubs")
    around = partners.join(hubs, "hub").selectExpr("xxhash64(hub, pmod(xxhash64(node), parts)) part", "node")
    own = (hubs.select("hub", F.explode(F.expr("sequence(0L, parts - 1)")).alias("copy"))
           .selectExpr("xxhash64(hub, copy) part", "hub node"))
    return around.unionByName(own).withColumn("known", F.col("node"))


def split_bucket_parts(shared: DataFrame, groups: DataFrame, block_shingles: int) -> DataFrame:
    """(part, node, known): the members of buckets that hold several groups, every two blocks of a bucket once."""
    members = staged(shared.join(groups, "node", "left").select(
        "bucket", "node", "n_shingles", F.coalesce("component", "node").alias("known")), "members")
    split = members.groupBy("bucket").agg(
        F.min("known").alias("least"), F.max("known").alias("most"), F.count("*").alias("size"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("content"),
        F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks")).where("least < most")
    # Similar classes meet in many buckets; of buckets with the same members one is enough.
    split = staged(split.groupBy("size", "content").agg(F.min("bucket").alias("bucket"),
                                                        F.first("blocks").alias("blocks")), "split-buckets")
    return (members.join(split, "bucket").withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                    "node", "known"))


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80,
                    block_shingles: int = 300_000) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group, named by its smallest id.

    Documents are linked if their sets of ``length``-word shingles have at
    least ``percent`` / 100 of their union in common; letters A-Z count as
    lower case.  Texts with fewer words are one shingle; null texts and texts
    without words are linked with nothing.  Repeated rows are copies of each
    other and give equal results; a document without an id is linked with
    nothing new; other columns are ignored.  A task compares texts of about
    ``block_shingles`` shingles, or twice as many, at a time.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(sketch(documents, length), "sketches")
    classes = staged(sketches.where("digest is not null and doc_id is not null").groupBy("digest")
                     .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                          F.first("bands").alias("bands")), "classes")
    buckets = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = staged(buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                  .where("hub < last").drop("last"), "buckets")
    shared = staged(buckets.join(hubs, "bucket"), "shared-buckets")

    texts = documents.withColumnRenamed("doc_id", "node")
    groups = connected_components(compare_parts(partner_parts(shared, block_shingles), texts, length, percent))
    links = compare_parts(split_bucket_parts(shared, groups, block_shingles), texts, length, percent)
    components = connected_components(groups.selectExpr("node a", "component b").unionByName(links))

    named = (classes.select("digest", "node").join(components, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows, whatever their columns, without all but one text of each group: the one of smallest id.

    Rows are judged by their text: of rows equal in id and text one stays, but different texts under one id,
    and texts without an id, are documents of their own that come after all others.  Null texts and texts
    without words are in no group.  An empty table stays empty.
    """
    own = F.expr("4611686018427387904 + shiftrightunsigned(xxhash64(doc_id, text), 2)")  # from 2**62 on
    hashed = documents.select(F.col("doc_id").alias("shared_id"), F.xxhash64("text").alias("hash"))
    # Written first: Spark then knows how few ids are shared, and need not shuffle the texts to join them.
    shared = staged(hashed.groupBy("shared_id").agg(F.min("hash").alias("first_hash"), F.max("hash").alias("last_hash"))
                    .where("shared_id is not null and first_hash != last_hash").drop("last_hash"), "shared-ids")
    keyed = documents.select(F.struct("*").alias("document"), "doc_id", "text").join(
        shared, F.col("doc_id") == F.col("shared_id"), "left").select(
        "document", "text", F.when(F.xxhash64("text") != F.col("first_hash"), own)
        .otherwise(F.coalesce(F.col("doc_id").cast("long"), own)).alias("doc_id"))
    dropped = near_duplicates(keyed, length, percent).where("not kept").select("doc_id").distinct()
    return keyed.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select("document.*")


def near_duplicates_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their word pairs."""
    return near_duplicates(read_input(spark, base_dir, "documents"), length=2)
