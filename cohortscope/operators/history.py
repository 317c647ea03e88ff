"""What was known at a certain time: the latest facts of a key up to each question about it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def known_then(asked: DataFrame, facts: DataFrame, keys: Sequence[str], asked_at: str, known_at: str,
               values: Mapping[str, Column]) -> DataFrame:
    """The rows of ``asked`` with, for each of ``values``, its largest one among the facts known by then.

    Facts count for questions with equal ``keys`` from their ``known_at`` on, that time included.  A value is
    usually a struct that begins with what decides which fact holds; it is NULL where nothing was known.
    Questions and facts of a key are walked through once in order of time, so a key with very many of both
    costs no more than sorting them.
    """
    questions = asked.select(*keys, F.col(asked_at).alias("_time"), F.struct("*").alias("_asked"))
    arrivals = facts.select(*keys, F.col(known_at).alias("_time"), *[v.alias(name) for name, v in values.items()])
    by_then = Window.partitionBy(*keys).orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (questions.unionByName(arrivals, allowMissingColumns=True)
            .select("_asked", *[F.max(name).over(by_then).alias(name) for name in values])
            .where("_asked is not null").select("_asked.*", *values))
