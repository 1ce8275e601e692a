"""Joins of rows to one row per key where a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than this part of all rows, so fewer than 1,000 keys can be.
FREQUENT_PART = 1_000


def join_to_counted(rows: DataFrame, counted: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has one row per ``key`` and its number of rows in ``count``.

    Rows of frequent keys stay where they are: those keys are few by
    definition, so their part of ``counted`` is sent to every task.  Only the
    other rows are shuffled.  Both tables are read more than once and should be
    written ones.
    """
    total = counted.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(counted.where(F.col(count) * FREQUENT_PART > F.lit(total)))
    rare = rows.join(frequent.select(key), key, "left_anti").join(counted, key)
    return rows.join(frequent, key).unionByName(rare)
