"""Joins of many rows with one row for each of their groups, where one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to so many values are sent to every task.
MAX_SENT = 200_000
# Beyond that, the rows of one group meet in so many places.
PLACES = 16


def is_small(groups: DataFrame, values: Column | None = None, max_sent: int = MAX_SENT) -> bool:
    """Whether ``groups``, with ``values`` values in a row (one unless given), may be sent to every task."""
    return (groups.agg(F.sum(F.lit(1) if values is None else values)).first()[0] or 0) <= max_sent


def attach(rows: DataFrame, groups: DataFrame, key: str, spread: str, small: bool, how: str = "inner") -> DataFrame:
    """``rows`` joined with the one row that ``groups`` has for their ``key``.

    Small ``groups`` go to every task, and no row moves. Others are repeated, and the rows of
    a group are dealt over the copies by the column ``spread``, so that no task gets a whole
    large group. Both ways give the same rows.
    """
    if small:
        return rows.join(F.broadcast(groups), key, how)
    copies = groups.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    place = F.coalesce(F.pmod(F.xxhash64(spread), F.lit(PLACES)), F.lit(0)).cast("int")
    return rows.withColumn("_place", place).join(copies, [key, "_place"], how).drop("_place")
