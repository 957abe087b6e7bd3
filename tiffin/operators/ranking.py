"""Ranking with ties: per-group and global top-k, and rank columns.

Per-group ranks run as a window partitioned by the group. When the rank is
compared with a literal, Spark plans a ``WindowGroupLimit`` on both sides of
the shuffle, so each task forwards only its local top rows per group.

A global top-k never runs a window over all rows: the k-th largest distinct
value is found with a distributed ``limit`` over the distinct values and
applied as a scalar subquery, which keeps every tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}


def _order(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def rank_within(df: DataFrame, by: Sequence[str], value: str, out: str = "rnk",
                method: str = "dense_rank", descending: bool = True) -> DataFrame:
    """Add ``out``, the rank of ``value`` within each ``by`` group; nulls rank last.

    ``by`` must be non-empty unless the caller knows the input is small (one
    row per city, month or similar bounded key); an empty ``by`` runs the
    window in a single task.
    """
    window = Window.partitionBy(*by).orderBy(_order(value, descending)) if by else \
        Window.orderBy(_order(value, descending))
    return df.withColumn(out, _RANKERS[method]().over(window))


def keep_top(df: DataFrame, by: Sequence[str], value: str, k: int = 1, method: str = "dense_rank",
             descending: bool = True, rank_col: str | None = None) -> DataFrame:
    """Rows whose rank of ``value`` within their ``by`` group is at most ``k``; ties are kept.

    With ``rank_col`` the rank stays as a column, otherwise it is dropped.
    """
    if not by:
        return top_k_global(df, value, k, descending)
    name = rank_col or "__rank"
    ranked = rank_within(df, by, value, name, method, descending).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def top_k_global(df: DataFrame, value: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose dense rank of ``value`` over the whole input is at most ``k``.

    The k-th best distinct value comes from a distributed top-k (each task
    keeps k values) and filters the rows as a scalar subquery. Nulls rank after
    every value, so they are kept only when fewer than k distinct values exist.
    """
    distinct = df.select(F.col(value).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    best = distinct.orderBy(F.col("__v").desc() if descending else F.col("__v").asc()).limit(k)
    bounds = best.select(F.struct((F.min if descending else F.max)("__v").alias("cutoff"),
                                  (F.count("*") < k).alias("room"))).scalar()
    cutoff, room_for_nulls = bounds.getField("cutoff"), bounds.getField("room")
    v = F.col(value)
    passes = (v >= cutoff) if descending else (v <= cutoff)
    return df.where(F.coalesce(passes, F.lit(False)) | (v.isNull() & room_for_nulls))
