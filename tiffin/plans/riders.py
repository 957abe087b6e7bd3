"""Rider analyses: delivery minutes, earnings, star ratings, extremes, quantiles and scorecards.

A delivery has a time of day but no date; its duration is measured from the
order's time and wraps at midnight (``tiffin.functions.timeofday``). Every
analysis joins deliveries to orders on ``order_id``, which is unique in
orders and spread evenly, then aggregates per rider with map-side combining.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.categories import rating
from tiffin.functions.numeric import pct, rounded_mean
from tiffin.functions.timeofday import minutes_between
from tiffin.model import Tables

DELIVERED = "Delivered"
DEFAULT_RATE = Decimal("0.08")


def trips(t: Tables) -> DataFrame:
    """Deliveries matched to their orders (inner), with ``minutes`` from order to delivery."""
    orders = t.orders.select("order_id", "restaurant_id", "order_date", "order_time", "total_amount")
    return (t.deliveries.join(orders, "order_id")
            .withColumn("minutes", minutes_between("order_time", "delivery_time")))


def _mean_minutes(rows: DataFrame, out: str) -> DataFrame:
    return rows.groupBy("rider_id").agg(
        rounded_mean(F.sum("minutes"), F.count("minutes")).alias(out))


def rider_delivery_time(t: Tables) -> DataFrame:
    """Each rider's mean delivery minutes over all deliveries, rounded to 2 places; null without times."""
    return _mean_minutes(trips(t), "average_delivery_time")


def rider_monthly_earnings(t: Tables, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Order value per rider and order month, and the rider's share at ``rate`` (exact, 4 places)."""
    per_month = trips(t).groupBy("rider_id", F.year("order_date").alias("yr"), F.month("order_date").alias("mon")) \
        .agg(F.sum("total_amount").alias("tot"))
    return per_month.select(
        "rider_id", "mon", "yr", "tot",
        (F.col("tot") * F.lit(Decimal(rate))).cast("decimal(24,4)").alias("rider_earning"))


def rider_ratings(t: Tables, fast: int = 15, slow: int = 20) -> DataFrame:
    """Deliveries per rider and star band: under ``fast`` minutes 5 stars, up to ``slow`` 4, else 3."""
    return (trips(t).groupBy("rider_id", rating("minutes", fast, slow).alias("rider_rating"))
            .agg(F.count("*").alias("rating_count")).orderBy("rider_id"))


def _delivered_means(t: Tables) -> DataFrame:
    return _mean_minutes(trips(t).where(F.col("delivery_status") == DELIVERED), "avg_delivery_time")


def rider_efficiency_range(t: Tables) -> DataFrame:
    """Lowest and highest rider mean minutes over delivered rows; always one row."""
    return _delivered_means(t).agg(F.min("avg_delivery_time").alias("min_avg_delivery_time"),
                                   F.max("avg_delivery_time").alias("max_avg_delivery_time"))


def fastest_and_slowest_riders(t: Tables) -> DataFrame:
    """Riders whose mean minutes over delivered rows is the lowest or highest; ties kept.

    The extremes are one scalar subquery; each rider row then yields one row
    per extreme it equals, so a rider at both ends appears twice.
    """
    means = _delivered_means(t)
    ends = means.select(F.struct(F.min("avg_delivery_time").alias("lo"),
                                 F.max("avg_delivery_time").alias("hi"))).scalar()
    avg = F.col("avg_delivery_time")
    labels = F.array(F.when(avg == ends.getField("lo"), F.lit("fastest")),
                     F.when(avg == ends.getField("hi"), F.lit("slowest")))
    return means.select("rider_id", "avg_delivery_time",
                        F.explode(F.array_compact(labels)).alias("extreme"))


def rider_scorecard(t: Tables, fast: int = 15, slow: int = 20, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """One row per rider: deliveries, delivered, mean minutes, star counts and earnings."""
    band = rating("minutes", fast, slow)
    per_rider = trips(t).groupBy("rider_id").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("delivery_status") == DELIVERED).alias("delivered"),
        rounded_mean(F.sum("minutes"), F.count("minutes")).alias("avg_minutes"),
        F.count_if(band == "5 star").alias("five_star"),
        F.count_if(band == "4 star").alias("four_star"),
        F.count_if(band == "3 star").alias("three_star"),
        F.sum("total_amount").alias("amount"),
    )
    zero = F.lit(0).cast("long")
    earnings = F.coalesce(F.col("amount") * F.lit(Decimal(rate)), F.lit(0))
    return (t.riders.select("rider_id", "rider_name").join(per_rider, "rider_id", "left")
            .select("rider_id", "rider_name",
                    *[F.coalesce(c, zero).alias(c) for c in ("deliveries", "delivered")],
                    "avg_minutes",
                    *[F.coalesce(c, zero).alias(c) for c in ("five_star", "four_star", "three_star")],
                    earnings.cast("decimal(24,4)").alias("earnings")))


def rider_delivery_minutes_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivered minutes per rider, with exact counts.

    ``percentile_approx`` keeps a mergeable quantile summary per rider, so a
    rider with a large share of deliveries is summarised map-side; the rank
    error is at most ``n / accuracy``.
    """
    rows = trips(t).where((F.col("delivery_status") == DELIVERED) & F.col("delivery_time").isNotNull()
                          & F.col("rider_id").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return rows.groupBy("rider_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "rider_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def rider_payout_statement(t: Tables, rate: Decimal = DEFAULT_RATE, fast: int = 15, slow: int = 20) -> DataFrame:
    """Per rider and order month, the delivered rows that earn a payout, their value and star counts.

    Only rows with status exactly 'Delivered' and a known rider count. Earnings
    are ``rate`` times the order value, exact to 4 places.
    """
    band = rating("minutes", fast, slow)
    paid = trips(t).where((F.col("delivery_status") == DELIVERED) & F.col("rider_id").isNotNull())
    per_month = paid.groupBy("rider_id", F.year("order_date").alias("yr"), F.month("order_date").alias("mon")).agg(
        F.count("*").alias("delivered"),
        F.sum("total_amount").alias("order_value"),
        F.count_if(band == "5 star").alias("five_star"),
        F.count_if(band == "4 star").alias("four_star"),
        F.count_if(band == "3 star").alias("three_star"))
    return per_month.select(
        "rider_id", "yr", "mon", "delivered", F.col("order_value").cast("decimal(20,2)").alias("order_value"),
        (F.col("order_value") * F.lit(Decimal(rate))).cast("decimal(24,4)").alias("earnings"),
        "five_star", "four_star", "three_star")


def city_delivery_performance(t: Tables, late_after: int = 30) -> DataFrame:
    """Per city and order month: delivered rows with a time, their mean minutes and the share over ``late_after``.

    Rows are counted per (restaurant, month) right after the deliveries-orders
    join and only those partial counts meet the restaurants table; orders of
    unknown restaurants are left out, a null city is one city.
    """
    timed = trips(t).where((F.col("delivery_status") == DELIVERED) & F.col("minutes").isNotNull())
    per_restaurant = (timed
                      .groupBy("restaurant_id", F.year("order_date").alias("yr"), F.month("order_date").alias("mon"))
                      .agg(F.count("*").alias("n"), F.sum("minutes").alias("m"),
                           F.count_if(F.col("minutes") > late_after).alias("late")))
    per_city = (per_restaurant.join(t.restaurants.select("restaurant_id", "city"), "restaurant_id")
                .groupBy("city", "yr", "mon")
                .agg(F.sum("n").cast("long").alias("delivered_rows"), F.sum("m").alias("m"),
                     F.sum("late").cast("long").alias("late_rows")))
    return per_city.select("city", "yr", "mon", "delivered_rows",
                           rounded_mean("m", "delivered_rows").alias("avg_minutes"), "late_rows",
                           pct("late_rows", "delivered_rows").alias("late_share"))
