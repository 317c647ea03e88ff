"""Exact top-k search by inner product, with a table of distances to pivots.

The distances of every vector to a few pivots are computed once.  For a query
and a candidate, the largest difference of their distances to a pivot is a
lower bound of their own distance and so an upper bound of their inner product.
Candidates are evaluated by falling bound, and a search ends when no bound
reaches the k-th best score: the result is exact.

Queries and candidates meet block by block, so that a task holds one block of
either, however long the tables are.  Blocks are made of rows near the same
pivots.  The same bound, taken over all distances in a region, tells which
regions a query need not meet at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import read_input, staged
from cohortscope.llm.vectors import best_per_query, bounded_sample, matrix, usable_vectors


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Vectors of the sample that are far from each other."""
    if not len(sample):
        return sample
    chosen, distance = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(pivots, len(sample)):
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def regions_of(rows: list[int], size: int) -> np.ndarray:
    """Join neighbouring cells of so many ``rows`` to regions of at least ``size`` rows, where there are enough."""
    regions, region, held = [], 0, 0
    for count in rows:
        if held >= size:
            region, held = region + 1, 0
        regions.append(region)
        held += count
    return np.array(regions, int)


def upper_bound(square, squares, apart):
    """The largest inner product of two vectors with these squared lengths that are at least ``apart``."""
    return (square + squares - apart ** 2) / 2 + 1e-9 * (square + squares) + 1e-6  # rounding never hides a candidate


def regions_in_reach(distances: np.ndarray, square: float, least: float, lows: np.ndarray, highs: np.ndarray,
                     squares: np.ndarray) -> np.ndarray:
    """Regions that may hold a score of ``least``, by the ranges of their rows' distances to the pivots."""
    apart = np.maximum(np.maximum(lows - distances, distances - highs), 0).max(axis=1)
    return np.flatnonzero(upper_bound(square, squares, apart) >= least)


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates of one block; those below the query's ``least`` may be missing."""
    found = []
    if candidates.empty:  # a small region may leave a part without rows
        queries = queries[:0]
    vectors, table = matrix(candidates["vector"]).astype(np.int64), matrix(candidates["distances"])
    ids, squares = candidates["vec_id"].to_numpy(), (vectors.astype(float) ** 2).sum(axis=1)
    for query_id, vector, distances, start in zip(*(queries[c] for c in ("vec_id", "vector", "distances", "least"))):
        vector = vector.astype(np.int64)
        square = (vector.astype(float) ** 2).sum()
        bounds = upper_bound(square, squares, np.abs(table - distances).max(axis=1))
        bounds[ids == query_id] = -np.inf
        order = np.argsort(-bounds)
        best_scores, best_ids, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 64
        while at < len(order):
            part = order[at:at + step]
            part = part[(bounds[part] >= start) & (ids[part] != query_id)]
            if not len(part):
                break
            best_scores = np.concatenate([best_scores, vectors[part] @ vector])
            best_ids = np.concatenate([best_ids, ids[part]])
            top = np.lexsort((best_ids, -best_scores))[:k]
            best_scores, best_ids = best_scores[top], best_ids[top]
            if len(top) == k:
                start = max(start, best_scores[-1])
            at, step = at + step, step * 2
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best_scores}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = 16, sample_rows: int = 1000,
                query_block: int = 1024, candidate_block: int = 8192) -> DataFrame:
    """The ``k`` rows of highest inner product for every row that meets ``is_query``, itself excepted.

    Scores are those of the vectors' integer forms, floor(256 * x), and must
    fit a long.  Which rows take part, repeated ids and unequal lengths are
    treated as ``usable_vectors`` says; ties go to the smaller id; an empty
    table gives an empty result.  Pivots come from at most ``sample_rows`` rows;
    the block sizes bound a task's memory.
    """
    items = usable_vectors(vectors).withColumn("vector", F.expr("transform(vector, x -> double(floor(256 * x)))"))
    known = bounded_sample(items, sample_rows)
    chosen = choose_pivots(known, pivots)

    def measure(batches):
        for batch in batches:
            distances = [np.linalg.norm(chosen - row, axis=1) for row in matrix(batch["vector"])]
            nearest = [np.argsort(d, kind="stable")[:2] for d in distances]
            yield batch.assign(distances=distances, cell=[int(n[0]) * len(chosen) + int(n[-1]) for n in nearest])

    table = staged(items.mapInPandas(measure, "vec_id long, vector array<double>, distances array<double>, cell int"),
                   "pivot-table")
    # A cell holds the rows with the same two nearest pivots, so there are at most pivots ** 2.
    distance = [F.col("distances")[i] for i in range(len(chosen))]
    cells = table.groupBy("cell").agg(
        F.count("*").alias("rows"), F.count_if(F.expr(is_query)).alias("queries"),
        F.max(F.expr("aggregate(vector, 0D, (sum, x) -> sum + x * x)")).alias("square"),
        F.array(*map(F.min, distance)).alias("low"), F.array(*map(F.max, distance)).alias("high")).orderBy("cell").collect()
    region, query_region = (regions_of([c[n] for c in cells], size)
                            for n, size in (("rows", candidate_block), ("queries", query_block)))

    def per_region(regions, column, combine):
        return np.array([combine([c[column] for c, r in zip(cells, regions) if r == i], axis=0)
                         for i in np.unique(regions)])

    lows, highs = per_region(region, "low", np.min), per_region(region, "high", np.max)
    squares = per_region(region, "square", np.max)
    parts = -(-per_region(region, "rows", np.sum) // candidate_block)
    query_parts = np.maximum(-(-per_region(query_region, "queries", np.sum) // query_block), 1)
    region_of_query = {c["cell"]: int(r) for c, r in zip(cells, query_region)}
    known = known.astype(np.int64)

    def aim(batches):
        for batch in batches:
            least, reach = [], []
            for vector, distances in zip(batch["vector"], batch["distances"]):
                # The sample may hold the query itself, so its k-th best other row is the (k + 1)-th at worst.
                scores = known @ vector.astype(np.int64)
                least.append(float(np.sort(scores)[-k - 1]) if len(known) > k else -np.inf)
                reach.append(regions_in_reach(distances, (vector ** 2).sum(), least[-1], lows, highs, squares))
            yield batch.drop(columns="cell").assign(least=least, query_region=batch["cell"].map(region_of_query),
                                                    reach=reach)

    aimed = staged(table.where(is_query).mapInPandas(
        aim, "vec_id long, vector array<double>, distances array<double>, least double, query_region int,"
             " reach array<int>"), "aimed-queries").withColumn("region", F.explode("reach")).drop("reach")
    pairs = [(c["cell"], int(r), int(parts[r]), p["query_region"], int(query_parts[p["query_region"]]))
             for p in aimed.select("query_region", "region").distinct().collect()
             for c, r in zip(cells, region) if r == p["region"]]

    def dealt(rows: DataFrame, on: list[str], own: str, other: str) -> DataFrame:
        """Put a row into one part of its region, to meet every part of the other side's."""
        meetings = table.sparkSession.createDataFrame(
            pairs, "cell int, region int, parts int, query_region int, query_parts int")
        meetings = meetings if "cell" in on else meetings.drop("cell").distinct()
        # Both sides need keys of one type: equal numbers of different types are shuffled to different partitions.
        part = F.pmod(F.xxhash64("vec_id"), F.col(own + "s")).cast("int")
        return rows.join(F.broadcast(meetings), on).select("*", part.alias(own),
                                                           F.explode(F.expr(f"sequence(0, {other}s - 1)")).alias(other))

    sides = (dealt(aimed, ["query_region", "region"], "query_part", "part"), dealt(table, ["cell"], "part", "query_part"))
    queries, candidates = (side.groupBy("query_region", "query_part", "region", "part") for side in sides)
    found = queries.cogroup(candidates).applyInPandas(lambda q, c: search_block(q, c, k),
                                                      "query_id long, vec_id long, score long")
    return best_per_query(found, k)


def exact_top_k_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 embeddings of highest inner product for every 50th embedding."""
    return exact_top_k(read_input(spark, base_dir, "embeddings"), "vec_id % 50 = 0")
