"""Latest row per key.

Used for current survey forms, current course grades and current forecasts.
The operator is ``row_number() = 1`` over a window partitioned by the key and
ordered by the recency columns.  Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so every map task already keeps only
its own best row per key: a key that holds a third of all rows (repeated
deliveries of one form) shrinks to one row per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"


def _order(spec) -> Column:
    """``"col"`` sorts descending (latest first), ``("col", "asc")`` ascending.

    A Column is used as given; a callable is called to build one (so order
    specs can be module constants, defined before any session exists).
    """
    if isinstance(spec, Column):
        return spec
    if callable(spec):
        return spec()
    if isinstance(spec, tuple):
        name, direction = spec
        return F.col(name).asc_nulls_last() if direction == "asc" else F.col(name).desc_nulls_last()
    return F.col(spec).desc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep, per ``keys``, the first row by ``order`` (strings mean descending).

    Ties on every order column would make the choice arbitrary, so callers
    always end ``order`` with a unique id column.
    """
    window = Window.partitionBy(*keys).orderBy(*[_order(o) for o in order])
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def current_forms(responses: DataFrame) -> DataFrame:
    """Current survey forms: per (student_ref, wave) the latest submitted_at, ties to the larger response_id.

    Repeated deliveries (identical rows) therefore count once, and a later form
    of the same student and wave supersedes the earlier one.
    """
    return latest_per_key(responses, ["student_ref", "wave"], ["submitted_at", "response_id"])
