"""Partitions whose number grows with the table, for groupings by keys that hardly repeat.

Such a grouping can't shrink its rows before the shuffle, so a task holds a
hash map of all rows it reads. Dealing the rows out first bounds that map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Rows of one partition, about.
ROWS = 250_000


def partition_count(rows: DataFrame, total: int) -> int:
    """Partitions of about ``ROWS`` each for ``total`` rows, but no fewer than the session's."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // ROWS + 1)


def dealt_by(rows: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """``rows``, of which there are about ``total``, in partitions by ``keys`` of about ``ROWS`` each."""
    return rows.repartition(partition_count(rows, total), *keys)
