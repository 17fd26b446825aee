"""Joins to a table of unique keys when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 10_000


def look_up(rows: DataFrame, table: DataFrame, on: list[str], uses: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row per key and holds in ``uses`` at least how many rows meet it.

    ``uses`` adds up to at most ``total`` over the table, so fewer than ``MOST_FREQUENT`` keys exceed
    ``total / MOST_FREQUENT``.  These are broadcast; every other key is rare enough to be shuffled.
    """
    frequent = F.col(uses) * MOST_FREQUENT > total
    common = F.broadcast(table.where(frequent).drop(uses))
    rest = rows.join(common.select(on), on, "left_anti").join(table.where(~frequent).drop(uses), on)
    return rows.join(common, on).unionByName(rest)
