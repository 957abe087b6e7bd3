"""Joins with the semantics the analyses need.

``not_in_anti_join`` gives SQL ``NOT IN (subquery)`` meaning without the plan
Spark picks for ``NOT IN``, which broadcasts the whole right side whatever its
size. Here the right side is shuffled like any anti join and two one-row
subqueries carry the null rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in_anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` is ``NOT IN`` the ``right_key`` values of ``right``.

    - ``right`` empty: every left row, a null key included.
    - ``right`` holds a null key: no row.
    - otherwise: left rows with a non-null key that no right row holds.
    """
    keys = right.select(F.col(right_key).alias("__k"))
    right_has_null = keys.where(F.col("__k").isNull()).exists()
    right_is_empty = ~keys.exists()
    # Distinct keys combine map-side, so repeated keys cross the shuffle about once per task;
    # the anti join then reuses that partitioning.
    unmatched = left.join(keys.where(F.col("__k").isNotNull()).distinct(),
                          left[left_key] == F.col("__k"), "left_anti")
    return unmatched.where(~right_has_null & (F.col(left_key).isNotNull() | right_is_empty))


def delivery_counts(deliveries: DataFrame, status: str | None = None) -> DataFrame:
    """Per non-null ``order_id``: ``deliveries`` rows and, with ``status``, rows with that exact status.

    Aggregating before joining keeps a re-sent delivery from multiplying order
    rows and shuffles one row per order instead of one per delivery.
    """
    aggs = [F.count("*").alias("n_deliveries")]
    if status is not None:
        aggs.append(F.count_if(F.col("delivery_status") == status).alias("n_status"))
    return deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs)


def with_delivery_counts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``orders`` plus ``n_deliveries`` (0 for orders that no delivery row names)."""
    counts = delivery_counts(deliveries)
    return (orders.join(counts, "order_id", "left")
            .withColumn("n_deliveries", F.coalesce("n_deliveries", F.lit(0)).cast("long")))
