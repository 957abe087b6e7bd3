"""Days from which a city's deliveries became lastingly slower or faster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.categories import city_key
from tiffin.functions.numeric import rounded_mean
from tiffin.model import Tables
from tiffin.plans.riders import DELIVERED, trips

#: Days compared on either side of a possible change, the rows that each side needs, and the least score of a change.
SPAN, LEAST_ROWS, LEAST_SCORE = 28, 30, 5.0


def _change_score(n: tuple[Column, Column], total: tuple[Column, Column], squares: tuple[Column, Column]) -> Column:
    """Difference of two means over its standard error, from counts, sums and sums of squares."""
    means = [s / c for s, c in zip(total, n)]
    spread = [(q - s * s / c) / (c - 1) / c for q, s, c in zip(squares, total, n)]
    gap, error = F.abs(means[1] - means[0]), F.sqrt(spread[0] + spread[1])
    return F.when(error > 0, F.try_divide(gap, error)).when(gap > 0, F.lit(float("inf")))


def delivery_slowdowns(t: Tables) -> DataFrame:
    """Each city's history of delivery minutes in periods between lasting changes.

    A change begins on the day whose next four weeks differ most from the four
    before. All sums run over one row per city and day.
    """
    timed = trips(t).where((F.col("delivery_status") == DELIVERED) & F.col("minutes").isNotNull())
    sums = [F.count("*").alias("n"), F.sum("minutes").alias("m"), F.sum(F.col("minutes") * F.col("minutes")).alias("q")]
    cities = t.restaurants.where("city is not null").select("restaurant_id", city_key("city").alias("city"))
    daily = (timed.groupBy("restaurant_id", F.col("order_date").alias("day")).agg(*sums).join(cities, "restaurant_id")
             .groupBy("city", "day").agg(*(F.sum(c).alias(c) for c in "nmq")))
    calendar = daily.groupBy("city").agg(F.min("day").alias("first"), F.max("day").alias("final")).withColumn(
        "day", F.explode(F.expr("sequence(first, final)")))
    days = calendar.join(daily, ["city", "day"], "left").fillna(0, ["n", "m", "q"])
    order = Window.partitionBy("city").orderBy("day")
    sides = (order.rowsBetween(-SPAN, -1), order.rowsBetween(0, SPAN - 1))
    days = days.withColumns({f"{c}{k}": F.sum(c).over(side) for c in "nmq" for k, side in enumerate(sides)})
    inside = F.expr(f"day >= date_add(first, {SPAN}) and day <= date_sub(final, {SPAN - 1}) and n0 >= {LEAST_ROWS} and n1 >= {LEAST_ROWS}")
    both = [tuple(F.col(f"{c}{k}").cast("double") for k in (0, 1)) for c in "nmq"]
    days = days.withColumn("score", F.when(inside, _change_score(*both)))
    earlier = F.coalesce(F.max("score").over(order.rowsBetween(1 - SPAN, -1)), F.lit(-1.0))
    later = F.coalesce(F.max("score").over(order.rowsBetween(1, SPAN - 1)), F.lit(-1.0))
    begins = (F.col("score") >= LEAST_SCORE) & (earlier < F.col("score")) & (later <= F.col("score"))
    days = days.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("period", F.sum("begins").over(order))
    periods = days.groupBy("city", "period").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("deliveries"), F.sum("m").alias("m"))
    periods = periods.withColumn("avg_minutes", rounded_mean("m", "deliveries"))
    change = F.col("avg_minutes") - F.lag("avg_minutes").over(Window.partitionBy("city").orderBy("period"))
    return periods.select("city", "first_day", "last_day", "deliveries", "avg_minutes", change.cast("decimal(20,2)").alias("change"))
