"""What users do in one visit: events split by inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's visits: a new one begins after more than ``pause_minutes`` without an event.

    Events are compared within each user's day, and one row per user and day
    carries the last event and the open visit over to the next, so a user with
    much of all events is spread over days. Equal rows count once; events
    without a user or a time are left out.
    """
    known = events.dropDuplicates().where("user_id is not null and ts is not null").withColumn("day", F.to_date("ts"))
    by_day = Window.partitionBy("user_id", "day").orderBy("ts")
    earlier = Window.partitionBy("user_id").orderBy("day")
    days = known.groupBy("user_id", "day").agg(F.max("ts").alias("last")).select(
        "user_id", "day", F.lag("last").over(earlier).alias("day_before"))
    before = F.coalesce(F.lag("ts").over(by_day), F.col("day_before"))
    begins = before.isNull() | (F.col("ts") > before + F.expr(f"interval {pause_minutes} minutes"))
    marked = known.join(days, ["user_id", "day"]).withColumn("begun", F.when(begins, F.col("ts")))
    opened = marked.groupBy("user_id", "day").agg(F.max("begun").alias("latest")).select(
        "user_id", "day", F.max("latest").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    start = F.coalesce(F.max("begun").over(by_day), F.col("carried"))
    steps = F.sort_array(F.collect_list(F.struct("ts", "event_id", "event_type")))
    return (marked.join(opened, ["user_id", "day"]).withColumn("session_start", start).groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count("*").alias("events"), steps.alias("steps"))
            .withColumn("steps", F.col("steps.event_type")))
