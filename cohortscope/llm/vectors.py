"""What the vector searches share: usable vectors and equal blocks of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector of doubles) of the rows that can be searched.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part.  An id that repeats is one item; of different
    vectors under one id the smallest counts.  Shorter vectors are filled up
    with zeros, so all have one length.  Other columns are ignored.
    """
    valid = vectors.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) vector").where(
        "vec_id is not null and vector is not null"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    single = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    length = valid.agg(F.max(F.size("vector"))).first()[0] or 0
    return single.withColumn("vector", F.expr(f"concat(vector, array_repeat(0D, {length} - size(vector)))"))


def matrix(column) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, 0))


def bounded_sample(items: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, chosen by a hash of their ids, to fit an index on."""
    found = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector").collect()
    return np.array([r["vector"] for r in found], float)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of (query_id, vec_id, score), ties to the smaller id, numbered from 1."""
    window = "row_number() over (partition by query_id order by score desc, vec_id)"
    return (found.select("*", F.expr(window).alias("rank")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
