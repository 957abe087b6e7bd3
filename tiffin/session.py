"""Session helpers: a sensible local session and the shared output folders.

Library operators never depend on these settings; they only build lazy
DataFrames. Jobs that write (loads, merges, streams) need a folder that every
executor can reach. They take it as an argument, or fall back to the session's
``spark.checkpoint.dir`` (the shared folder the cluster names for lineage cuts
and progress logs) and then to the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tiffin",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for the marketplace jobs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for the outputs of jobs that write.

    ``spark.tiffin.output.dir`` wins; otherwise a ``tiffin`` folder under the
    checkpoint folder, and failing that under the SQL warehouse folder. On a
    cluster a warehouse on the local disk is refused, since each executor would
    write to its own.
    """
    explicit = spark.conf.get("spark.tiffin.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_root(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        if base.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir or spark.tiffin.output.dir to a folder that all executors share")
    return base.rstrip("/") + "/tiffin"


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below :func:`output_root` for one run of a job."""
    return f"{output_root(spark)}/{label}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, label: str) -> str:
    """Folder of a job that writes. ``spark.tiffin.run.name`` names a run to continue or repeat.

    Without that setting every call gets a new folder.
    """
    name = spark.conf.get("spark.tiffin.run.name", None)
    return f"{output_root(spark)}/{label}/{name}" if name else fresh_run_dir(spark, label)
