"""Time intervals on single days: split at midnight, united, and counted where they overlap.

An interval has a day, a start in seconds after midnight and a length under 24
hours. Both results need one window over rows that were grouped by second
first, so no window sees more than 86,400 rows of a key and day, however many
intervals that key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.timeofday import SECONDS_PER_DAY


def split_at_midnight(rows: DataFrame, keys: Sequence[str], day: str, start: Column, seconds: Column) -> DataFrame:
    """(keys, day, since, until) of each interval, in two rows if it crosses midnight; empty ones are left out."""
    end = start + seconds
    today = F.struct(F.col(day).alias("day"), start.alias("since"), F.least(end, F.lit(SECONDS_PER_DAY)).alias("until"))
    tomorrow = F.struct(F.date_add(day, 1).alias("day"), F.lit(0).alias("since"), (end - SECONDS_PER_DAY).alias("until"))
    pieces = F.when(end > SECONDS_PER_DAY, F.array(today, tomorrow)).otherwise(F.array(today))
    return rows.where(seconds > 0).select(*keys, F.inline(pieces))


def covered_seconds(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, day, seconds): how much of the day at least one interval covers."""
    group = [*keys, "day"]
    longest = pieces.groupBy(*group, "since").agg(F.max("until").alias("until"))
    earlier = F.max("until").over(Window.partitionBy(*group).orderBy("since").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("until") - F.greatest("since", F.coalesce(earlier, F.lit(0))), F.lit(0))
    return longest.withColumn("new", new).groupBy(*group).agg(F.sum("new").cast("long").alias("seconds"))


def most_open(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, day, peak, peak_time): the most intervals open in one second, and the first such second."""
    group = [*keys, "day"]
    steps = F.inline(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")),
                             F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))))
    changes = pieces.select(*group, steps).groupBy(*group, "at").agg(F.sum("step").alias("step"))
    running = F.sum("step").over(Window.partitionBy(*group).orderBy("at"))
    best = F.max(F.struct(F.col("open"), (-F.col("at")).alias("before")))
    return (changes.withColumn("open", running).groupBy(*group).agg(best.alias("best"))
            .select(*group, F.col("best.open").alias("peak"), (-F.col("best.before")).cast("int").alias("peak_time")))
