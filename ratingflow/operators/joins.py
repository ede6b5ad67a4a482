"""Join helpers: broadcast a side only when its size is proven small, and split hot keys.

A table keyed by movie or user meets skew: one movie may hold a large share
of all rows, and a few users rate almost every movie.  When the keyed side
(the vectors) is small it is broadcast and skew does not matter.  When it is
large, the hot keys are found with one partial aggregate over the rows; rows
with a hot key are joined against a broadcast of just those keys' side rows
(a list bounded by ``MAX_HOT_KEYS``), and all other rows take the ordinary
sort-merge join, where no key is large any more.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest vector table broadcast to every task: at rank 11 a row is about
# 120 bytes, so this bounds a broadcast near 60 MB.
BROADCAST_MAX_ROWS = 500_000
# A key with at least this many rows is split off from the shuffled join.
HOT_KEY_MIN_ROWS = 1_000_000
# At most this many hot keys are split off; their side rows are broadcast.
MAX_HOT_KEYS = 1_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a
    large table.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS, limit: int = MAX_HOT_KEYS) -> list:
    """Keys holding at least ``min_rows`` rows, the largest first, at most ``limit`` of them."""
    counts = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_rows)
    return [r[key] for r in counts.orderBy(F.col("_n").desc()).limit(limit).collect()]


def keyed_join(
    rows: DataFrame,
    side: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    hot_min_rows: int = HOT_KEY_MIN_ROWS,
    on: list[str] | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``side`` (``inner`` or ``left``), safe against hot values of ``key``.

    The join is on ``on`` (default: ``key`` alone); hot values are looked for
    in ``key``, which must be one of the join columns.  ``side`` is expected
    to hold few rows per key value, as vector tables hold one per model.
    ``small`` passes a size check already made by the caller.
    """
    cols = on or [key]
    if small if small is not None else is_small(side, max_broadcast_rows):
        return rows.join(F.broadcast(side), cols, how)
    hot = hot_keys(rows, key, hot_min_rows)
    if not hot:
        return rows.join(side, cols, how)
    is_hot = F.col(key).isin(hot)
    hot_part = rows.where(is_hot).join(F.broadcast(side.where(is_hot)), cols, how)
    cold_part = rows.where(~is_hot | F.col(key).isNull()).join(side.where(~is_hot), cols, how)
    return hot_part.unionByName(cold_part)
