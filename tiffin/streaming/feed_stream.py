"""The order feed as a stream: a continuously merged orders table and hourly order counts.

Both jobs read feed files with Structured Streaming and handle each
micro-batch in ``foreachBatch``. Every output of a batch is written to a
folder named by the batch id and replaced whole when the batch runs again,
and Spark's checkpoint records which files each batch id covers, so a
restarted query neither loses nor repeats a row.

Orders merge by version, not by arrival: the latest ``received_at`` wins
(ties to the greater file and line), so late rows of any lateness still
apply and batch boundaries do not matter.

Hourly counts cannot be a plain streaming aggregation: a later version of an
order can move it to another hour or change its amount, and a streaming sum
cannot take a row back. Each batch therefore compares its orders with their
previous versions and writes signed changes per hour window, then the new
totals of the windows it touched; a window's current row is the one from the
latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.model import ORDER_FEED, ORDERS, nullable
from tiffin.sources.feed import latest_versions, quarantine_rows, valid_feed_rows, version_key
from tiffin.sources.journal import OrderJournal
from tiffin.sources.tables import is_directory


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed files at ``path`` as a stream of raw rows with the declared all-text schema.

    ``path`` is a folder that receives feed files, or a single file, which is
    then watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(nullable(ORDER_FEED))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def _quarantine(batch: DataFrame, root: str, batch_id: int) -> None:
    quarantine_rows(batch, with_raw_fields=True).write.mode("overwrite") \
        .parquet(f"{root}/quarantine/batch={batch_id}")


def _run(stream: DataFrame, handler, checkpoint: str, every: str | None = None):
    """Start the query: drain what is available and stop, or with ``every`` keep running."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def stream_merge_orders(spark: SparkSession, orders: DataFrame, feed_path: str, root: str,
                        files_per_trigger: int | None = None, compact_every: int | None = None,
                        every: str | None = None) -> OrderJournal:
    """Merge every available feed file into the orders table below ``root``; resumable.

    Processes what is available and returns; run it again (or on a schedule)
    to pick up new files; with ``every`` (such as ``"1 minute"``) the query keeps
    running in the background and ``journal.query`` holds its handle. Invalid
    rows go to ``root/quarantine``. With
    ``compact_every``, every that many batches the committed batches are
    folded into a new base, so reads stay short on a long-running stream.
    """
    journal = OrderJournal(spark, root)
    journal.init_base(orders)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _quarantine(batch, root, batch_id)
        journal.write_batch(batch_id, valid_feed_rows(batch))
        batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            journal.compact()

    journal.query = _run(feed_stream(spark, feed_path, files_per_trigger), handle, f"{root}/_checkpoint", every)
    return journal


def hour_window(date_col: str = "order_date", time_col: str = "order_time"):
    """Start of the order's hour as a UTC timestamp, whatever the session time zone."""
    seconds = F.unix_date(date_col).cast("long") * 86400 + F.floor(F.col(time_col) / 3600) * 3600
    return F.timestamp_seconds(seconds)


def _window_changes(journal: OrderJournal, batch_rows: DataFrame, batch_id: int) -> DataFrame:
    """Signed per-window changes caused by one batch against the table before it."""
    latest = latest_versions(batch_rows, keep_version=True)
    prior = journal.current(before_batch=batch_id, keep_version=True, only=latest)
    p = prior.select("order_id", version_key().alias("pv"), hour_window().alias("pw"),
                     F.col("total_amount").alias("pa"))
    n = latest.select("order_id", version_key().alias("nv"), hour_window().alias("nw"),
                      F.col("total_amount").alias("na"))
    joined = n.join(p, "order_id", "left")
    # A batch row changes the order only when it is newer than what the table holds.
    newer = joined.where(F.col("pv").isNull() | (F.col("nv") > F.col("pv")))
    adds = newer.select(F.col("nw").alias("window_start"), F.lit(1).alias("d_orders"),
                        F.col("na").cast("decimal(20,2)").alias("d_revenue"))
    removes = newer.where(F.col("pv").isNotNull()).select(
        F.col("pw").alias("window_start"), F.lit(-1).alias("d_orders"),
        (-F.col("pa")).cast("decimal(20,2)").alias("d_revenue"))
    return adds.unionByName(removes).groupBy("window_start").agg(
        F.sum("d_orders").cast("long").alias("d_orders"), F.sum("d_revenue").cast("decimal(20,2)").alias("d_revenue"))


def stream_hourly_counts(spark: SparkSession, feed_path: str, root: str,
                         files_per_trigger: int | None = None, compact_every: int | None = None) -> DataFrame:
    """Keep orders and revenue per hour of order time from the feed stream; return the windows.

    Each batch writes its valid rows to the order journal, its signed window
    changes to ``root/window_changes`` and the new totals of the windows it
    touched to ``root/windows``; all are keyed by the batch id. A window's
    current row is the one of the latest batch that touched it, so a late
    version of an order moves it between windows without counting it twice.
    With ``compact_every``, the order state is folded into a new base every
    that many batches, so each batch's lookup of earlier versions stays short.
    """
    journal = OrderJournal(spark, f"{root}/orders")
    journal.init_base(spark.createDataFrame([], ORDERS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _quarantine(batch, root, batch_id)
        rows = valid_feed_rows(batch).persist()
        _window_changes(journal, rows, batch_id).write.mode("overwrite") \
            .parquet(f"{root}/window_changes/batch={batch_id}")
        _write_updated_windows(spark, root, batch_id)
        journal.write_batch(batch_id, rows)
        rows.unpersist()
        batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            journal.compact()

    _run(feed_stream(spark, feed_path, files_per_trigger), handle, f"{root}/_checkpoint")
    return hourly_windows(spark, root)


_CHANGES = "window_start timestamp, d_orders long, d_revenue decimal(20,2), batch int"
_WINDOWS = "window_start timestamp, orders long, revenue decimal(20,2), batch int"


def _write_updated_windows(spark: SparkSession, root: str, batch_id: int) -> None:
    """Totals, through this batch, of the windows this batch changed."""
    changes = spark.read.schema(_CHANGES).parquet(f"{root}/window_changes").where(F.col("batch") <= batch_id)
    touched = changes.where(F.col("batch") == batch_id).select("window_start")
    totals = (changes.join(touched, "window_start", "left_semi").groupBy("window_start")
              .agg(F.sum("d_orders").cast("long").alias("orders"),
                   F.sum("d_revenue").cast("decimal(20,2)").alias("revenue")))
    totals.write.mode("overwrite").parquet(f"{root}/windows/batch={batch_id}")


def hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """The window table: each window's row from the latest batch that touched it, windows with orders only."""
    rows = spark.read.schema(_WINDOWS).parquet(f"{root}/windows")
    latest = rows.groupBy("window_start").agg(F.max_by(F.struct("orders", "revenue"), "batch").alias("w"))
    return latest.select("window_start", F.col("w.orders").alias("orders"),
                         F.col("w.revenue").alias("revenue")).where(F.col("orders") > 0)
