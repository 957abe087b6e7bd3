"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import fresh_run_dir

#: Members of a regular expression's character class: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese
#: characters, whose words have no spaces between them.
UNSPACED = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{312F}\x{3190}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF01}-\x{FF9F}\x{20000}-\x{3FFFF}"

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_dropped(spark: SparkSession):
    """Within the block, a query's shuffle files go as soon as the query ends."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared job folder and return the rows read back.

    This cuts the lineage in a way that survives lost executors, and frees the
    shuffle files behind it, so a job of several steps needs disk for one step
    at a time.
    """
    spark = df.sparkSession
    path = fresh_run_dir(spark, label)
    with shuffle_files_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` where null equals null; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    condition = reduce(lambda a, b: a & b, (left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys))
    return left.join(renamed, condition, how).drop(*(f"_right_{k}" for k in keys))


def local_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Ship a small file to every executor; the result tells a task where its copy lies."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: SparkFiles.get(name)
