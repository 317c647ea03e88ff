"""Approximate nearest neighbours along several shifted Hilbert curves.

Every curve orders all vectors by a Hilbert index of a random projection onto a
shifted grid.  Spark range-partitions each order into cells; a query is
compared with the cells around its own place, its finds on all curves are
merged, and the scores are those of the original vectors.

Inner products become distances with one more component: it fills every
candidate up to the greatest length there is and is zero for queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import read_input, staged
from cohortscope.llm.vectors import best_per_query, bounded_sample, matrix, usable_vectors

BITS = 7


def hilbert_index(grid: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with integer coordinates below 2**bits (one point a row)."""
    axes = grid.T.astype(np.int64)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of each level, from the coarsest on
        for axis in axes:
            swap = np.where(axis & bit, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(axis & bit, bit - 1, swap)
            axis ^= swap
        bit >>= 1
    axes = np.bitwise_xor.accumulate(axes, axis=0)  # Gray code across the axes
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> level & 1
    return key


class Curves:
    """Random projections, grids and shifts, fitted on a bounded sample."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int, dimensions: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self._longest = longest
        points = self._lifted(sample, False)
        width = points.shape[1]
        dimensions = min(dimensions, width)
        self._turns = [np.linalg.qr(random.normal(size=(width, dimensions)))[0] for _ in range(curves)]
        self._shifts = random.random((curves, dimensions))
        levels = np.linspace(0, 1, (1 << BITS) + 1)[1:-1]
        self._edges = [np.quantile(points @ turn, levels, axis=0) for turn in self._turns]

    def _lifted(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        lengths = np.linalg.norm(vectors, axis=1)
        if queries:
            return np.column_stack([vectors * (self._longest / lengths)[:, None], np.zeros(len(vectors))])
        return np.column_stack([vectors, np.sqrt(np.maximum(self._longest ** 2 - lengths ** 2, 0))])

    def keys(self, vectors: np.ndarray, queries: bool) -> list[np.ndarray]:
        """The place of every vector on each curve."""
        points = self._lifted(vectors, queries)
        found = []
        for turn, shift, edges in zip(self._turns, self._shifts, self._edges):
            ranks = np.column_stack([np.searchsorted(e, p) for e, p in zip(edges.T, (points @ turn).T)])
            found.append(hilbert_index(((ranks + shift * (1 << BITS)) / 2).astype(np.int64)))
        return found


def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates of one cell, with their exact scores."""
    found = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
    if len(queries) and len(candidates):
        vectors, ids = matrix(candidates["vector"]), candidates["vec_id"].to_numpy()
        wanted = matrix(queries["vector"])
        rough = wanted @ vectors.T
        for query_id, query, scores in zip(queries["vec_id"], wanted, rough):
            scores[ids == query_id] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (ids != query_id)
                                  if np.isfinite(least) else ids != query_id)
            exact = (vectors[near] * query).sum(axis=1)
            top = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][top], "score": exact[top]}))
    return pd.concat(found)


def curve_neighbours(vectors: DataFrame, is_query: str, k: int = 20, curves: int = 12, dimensions: int = 8,
                     share: float = 0.1, cell_rows: int = 2048, sample_rows: int = 4000) -> DataFrame:
    """The ``k`` nearest rows found, by inner product, for every row that meets ``is_query``.

    On each of ``curves`` curves a query is compared with at least ``share`` of
    all rows around its place, in cells of about ``cell_rows``.  More curves or
    a larger share find more.  Zero vectors take no part; for other odd rows
    see ``usable_vectors``; ties go to the smaller id; an empty table gives an
    empty result.  Grids are fitted on at most ``sample_rows`` rows.
    """
    items = staged(usable_vectors(vectors).where("exists(vector, x -> x != 0)"), "curve-items")
    rows, longest = items.agg(F.count("*"), F.max(F.expr(
        "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"))).first()
    if not rows:
        return items.selectExpr("vec_id query_id", "cast(0 as int) rank", "vec_id", "0D score")
    index = Curves(bounded_sample(items, sample_rows), longest, curves, dimensions)

    def place(batches, queries: bool):
        for batch in batches:
            for curve, keys in enumerate(index.keys(matrix(batch["vector"]), queries)):
                yield batch.assign(curve=curve, key=keys, wanted=queries)

    schema = "vec_id long, vector array<double>, curve int, key long, wanted boolean"
    placed = (items.mapInPandas(lambda b: place(b, False), schema)
              .unionByName(items.where(is_query).mapInPandas(lambda b: place(b, True), schema)))
    # The hash deals equal vectors, which share their key, out to several cells, and to others on each curve.
    cells = staged(placed.repartitionByRange(curves * -(-rows // cell_rows), "curve", "key",
                                             F.xxhash64("vec_id", "curve"))
                   .select("vec_id", "vector", "curve", "wanted", F.spark_partition_id().alias("cell")), "curve-cells")
    made = cells.select("curve", "cell").distinct().count()
    reach = int(np.ceil(share * made / curves / 2))
    around = cells.where("wanted").withColumn("cell", F.explode(F.sequence(F.col("cell") - reach,
                                                                           F.col("cell") + reach)))
    found = (around.groupBy("curve", "cell").cogroup(cells.where("not wanted").groupBy("curve", "cell"))
             .applyInPandas(lambda q, c: search_cell(q, c, k), "query_id long, vec_id long, score double"))
    return best_per_query(found.distinct(), k)


def curve_neighbours_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every 20th embedding."""
    return curve_neighbours(read_input(spark, base_dir, "embeddings"), "vec_id % 20 = 0")
