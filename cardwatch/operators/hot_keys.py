"""Joining rows to a table by keys of which a few may hold most of the rows.

A shuffle sends all rows of a key to one task. Keys with more than a
``HOT_KEYS``-th of all rows are therefore looked up in a broadcast table, which by
that definition has fewer than ``HOT_KEYS`` rows at any data size. All other
keys are joined by a shuffle, in which none can dominate a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 10_000


def join_table(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each ``key`` at most once.

    ``rows`` is read three times, so it should be stored.
    """
    hot_from = rows.count() / HOT_KEYS
    hot = rows.groupBy(key).count().where(F.col("count") > hot_from).select(key)
    looked_up = rows.join(F.broadcast(table.join(F.broadcast(hot), key, "left_semi")), key)
    shuffled = rows.join(F.broadcast(hot), key, "left_anti").join(table, key)
    return looked_up.unionByName(shuffled)
