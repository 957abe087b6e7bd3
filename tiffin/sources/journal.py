"""An orders table kept as a base snapshot plus applied feed batches.

Merging a batch of feed rows into a large orders table by rewriting the table
costs the whole table per batch. Here a batch is committed by writing only
its own valid rows to ``batches/batch=N``; the current table is read as the
base plus every committed batch, reduced to the latest version per order id
(``tiffin.sources.feed.latest_versions``). Rows of the starting table carry
no version, so any feed row for the same order replaces them; a compacted
base keeps each row's version, so later batches are still compared fairly.

A batch folder is rewritten whole when the same batch runs again, so
replaying a batch after a failure never applies its rows twice, and applying
the same rows again changes nothing because the latest version still wins.
``compact`` folds the batches into a new base when they grow many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.model import ORDER_COLUMNS, ORDERS
from tiffin.sources.feed import VERSION_COLUMNS, latest_versions
from tiffin.sources.tables import committed_versions, list_children, path_exists, write_version

# A base that folds in batches 0 to N is version N + 2, so one commit stores the rows and how far they
# reach; version 1 is the starting table.
FIRST_BATCH_VERSION = 2

VERSION_SCHEMA = [("received_at", T.TimestampType()), ("source_file", T.StringType()), ("line_no", T.LongType())]


def _versioned(rows: DataFrame) -> DataFrame:
    missing = [F.lit(None).cast(t).alias(c) for c, t in VERSION_SCHEMA if c not in rows.columns]
    return rows.select(*[F.col(c) for c in VERSION_COLUMNS if c in rows.columns], *missing, *ORDER_COLUMNS)


class OrderJournal:
    """Orders as ``base`` (versioned snapshots) plus committed feed batches below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.query = None  # the streaming query feeding this journal, when one runs in the background

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def has_base(self) -> bool:
        return bool(committed_versions(self.spark, f"{self.root}/base"))

    def init_base(self, orders: DataFrame) -> None:
        """Store the starting orders table (once; later calls keep the existing base)."""
        if not self.has_base():
            write_version(orders.select(*ORDER_COLUMNS), f"{self.root}/base")

    def _base(self, before_batch: int | None = None) -> tuple[DataFrame, int]:
        """The newest base, or with ``before_batch`` the newest that folds in only earlier batches.

        A batch replayed after a compaction that already included it must see
        the table as it was before the batch, so older bases are kept.
        """
        versions = committed_versions(self.spark, f"{self.root}/base")
        candidates = [(f"{self.root}/base/version={v:06d}", v - FIRST_BATCH_VERSION) for v in reversed(versions)]
        if before_batch is not None:
            candidates = [(p, t) for p, t in candidates if t < before_batch]
        path, through = candidates[0]
        schema = T.StructType([*ORDERS.fields, *[T.StructField(c, t, True) for c, t in VERSION_SCHEMA]])
        base = self.spark.read.schema(schema).parquet(path)
        return base, through

    def committed_batches(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_children(self.spark, self.batches_path)
                      if n.startswith("batch=") and path_exists(self.spark, f"{self.batches_path}/{n}/_SUCCESS"))

    def write_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Commit valid feed rows (orders columns plus version columns) as batch ``batch_id``."""
        _versioned(rows).write.mode("overwrite").parquet(f"{self.batches_path}/batch={batch_id}")

    def _batch_rows(self, below: int | None, above: int) -> DataFrame | None:
        ids = [b for b in self.committed_batches() if b > above and (below is None or b < below)]
        if not ids:
            return None
        paths = [f"{self.batches_path}/batch={b}" for b in ids]
        schema = T.StructType([T.StructField(c, t, True) for c, t in VERSION_SCHEMA] + list(ORDERS.fields))
        return self.spark.read.schema(schema).parquet(*paths)

    def current(self, before_batch: int | None = None, keep_version: bool = False,
                only: DataFrame | None = None) -> DataFrame:
        """The current orders: the latest version of every order over base and batches.

        ``before_batch`` leaves out batch ``before_batch`` and later ones, giving
        the table as it stood before that batch. ``only`` (a DataFrame with an
        ``order_id`` column) restricts the result to those orders, filtering
        rows before the per-order reduction.
        """
        base, through = self._base(before_batch)
        rows = _versioned(base)
        batches = self._batch_rows(before_batch, through)
        if batches is not None:
            rows = rows.unionByName(_versioned(batches))
        if only is not None:
            rows = rows.join(only.select("order_id").distinct(), "order_id", "left_semi")
        merged = latest_versions(rows, keep_version=True)
        return merged if keep_version else merged.select(*ORDER_COLUMNS)

    def compact(self) -> None:
        """Fold every committed batch into a new base version."""
        batches = self.committed_batches()
        if not batches:
            return
        version = batches[-1] + FIRST_BATCH_VERSION
        if version not in committed_versions(self.spark, f"{self.root}/base"):
            self.current(keep_version=True).write.mode("overwrite").parquet(f"{self.root}/base/version={version:06d}")
