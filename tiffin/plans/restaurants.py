"""Restaurant analyses: undelivered orders, revenue rankings, cancellations, growth and peak days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.hours import is_open, opening_intervals
from tiffin.functions.numeric import pct, rounded_mean
from tiffin.functions.timeofday import in_year, minutes_between, month_label, month_start, \
    one_year_before, prune_months, weekday_name, year_bounds
from tiffin.model import MONEY, Tables
from tiffin.operators.joins import delivery_counts, not_in_anti_join
from tiffin.operators.ranking import keep_top, rank_within

DEFAULT_AS_OF = "2024-09-02"
DELIVERED = "Delivered"


def _places(t: Tables) -> DataFrame:
    return t.restaurants.select("restaurant_id", "restaurant_name", "city")


def _undelivered(t: Tables) -> DataFrame:
    """Orders that no deliveries row names (status ignored)."""
    named = t.deliveries.select("order_id").where(F.col("order_id").isNotNull())
    return t.orders.select("order_id", "restaurant_id").join(named, "order_id", "left_anti")


def undelivered_orders(t: Tables) -> DataFrame:
    """Orders without a delivery row per (restaurant name, city), most first.

    Orders whose restaurant is unknown or missing fall in the (null, null) group.
    """
    per_restaurant = _undelivered(t).groupBy("restaurant_id").agg(F.count("*").alias("n"))
    return (per_restaurant.join(_places(t), "restaurant_id", "left")
            .groupBy("restaurant_name", "city").agg(F.sum("n").cast("long").alias("not_delivered_order"))
            .orderBy(F.desc("not_delivered_order")))


def undelivered_orders_by_name(t: Tables) -> DataFrame:
    """Orders whose id is ``NOT IN`` the deliveries' order ids, per restaurant name.

    A single delivery without an order id empties the result, as ``NOT IN`` does.
    """
    pending = not_in_anti_join(t.orders.select("order_id", "restaurant_id"), t.deliveries, "order_id", "order_id")
    per_restaurant = pending.groupBy("restaurant_id").agg(F.count("*").alias("n"))
    return (per_restaurant.join(t.restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id", "left")
            .groupBy("restaurant_name").agg(F.sum("n").cast("long").alias("order_count")))


def _recent_revenue(t: Tables, as_of: str | dt.date | None) -> DataFrame:
    """Revenue per (restaurant name, city) for orders since one year before ``as_of``."""
    cutoff = one_year_before(as_of)
    per_restaurant = (prune_months(t.orders, lo=cutoff).where(F.col("order_date") >= cutoff)
                      .groupBy("restaurant_id").agg(F.sum("total_amount").alias("revenue")))
    return (per_restaurant.join(_places(t), "restaurant_id")
            .groupBy("restaurant_name", "city").agg(F.sum("revenue").cast(MONEY).alias("revenue")))


def top_restaurant_per_city(t: Tables, as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """The highest-revenue restaurant name in each city over the year before ``as_of``; ties kept."""
    return keep_top(_recent_revenue(t, as_of), ["city"], "revenue", 1).select("city", "restaurant_name", "revenue")


def restaurant_revenue_rank(t: Tables, as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Every restaurant name's dense revenue rank within its city over the year before ``as_of``."""
    return rank_within(_recent_revenue(t, as_of), ["city"], "revenue", "rnk").select(
        "city", "restaurant_name", "revenue", "rnk")


def cancellation_rates(t: Tables, previous: int = 2023, current: int = 2024) -> DataFrame:
    """Per restaurant, the percentage of order rows without a delivery in ``current`` and ``previous``.

    Orders are left-joined to deliveries, so an order delivered twice adds two
    rows to the denominator. Deliveries are counted per order first, which
    replaces the row-multiplying join by one row per order. Only restaurants
    with orders in both years are kept.
    """
    lo, hi = year_bounds(min(previous, current))[0], year_bounds(max(previous, current))[1]
    orders = (prune_months(t.orders, lo, hi).where(F.col("restaurant_id").isNotNull()
                             & (in_year("order_date", previous) | in_year("order_date", current)))
              .select("order_id", "restaurant_id", F.year("order_date").alias("yr")))
    joined = orders.join(delivery_counts(t.deliveries), "order_id", "left")
    rows = F.greatest(F.coalesce("n_deliveries", F.lit(0)), F.lit(1))
    missing = F.col("n_deliveries").isNull()

    def in_(year: int):
        return F.col("yr") == year

    per_restaurant = joined.groupBy("restaurant_id").agg(
        F.sum(F.when(in_(current), rows).otherwise(0)).alias("d_cur"),
        F.count_if(in_(current) & missing).alias("n_cur"),
        F.sum(F.when(in_(previous), rows).otherwise(0)).alias("d_prev"),
        F.count_if(in_(previous) & missing).alias("n_prev"),
    )
    return per_restaurant.where((F.col("d_cur") > 0) & (F.col("d_prev") > 0)).select(
        "restaurant_id",
        pct("n_cur", "d_cur").alias("current_yr_not_delivered"),
        pct("n_prev", "d_prev").alias("last_yr_not_delivered"),
    )


def _delivered_per_month(t: Tables, orders: DataFrame) -> DataFrame:
    """Rows with status exactly 'Delivered', per (restaurant_id, month start)."""
    delivered = delivery_counts(t.deliveries.where(F.col("delivery_status") == DELIVERED))
    return (orders.select("order_id", "restaurant_id", month_start("order_date").alias("month"))
            .join(delivered, "order_id")
            .groupBy("restaurant_id", "month").agg(F.sum("n_deliveries").alias("n")))


def _growth(counts: DataFrame, order_col: str) -> DataFrame:
    # One row per restaurant and month: each window partition is a restaurant's months.
    previous = F.lag("n").over(Window.partitionBy("restaurant_id").orderBy(order_col))
    return counts.select("restaurant_id", "month_year", pct(F.col("n") - previous, previous).alias("monthly_growth"))


def restaurant_monthly_growth(t: Tables, exclude_year: int = 2024) -> DataFrame:
    """Month-over-month change of delivered rows per restaurant, months in 'MM/yyyy' text order.

    Orders of ``exclude_year`` are left out. Ordering by the label puts
    '01/2023' before '02/2022'; :func:`restaurant_calendar_growth` orders by date.
    """
    orders = t.orders.where(~in_year("order_date", exclude_year))
    if "order_month" in orders.columns:
        # Month-partitioned orders skip the excluded year's partitions outright.
        orders = orders.where(~in_year("order_month", exclude_year))
    counts = _delivered_per_month(t, orders).withColumn("month_year", month_label("month"))
    return _growth(counts, "month_year")


def restaurant_calendar_growth(t: Tables) -> DataFrame:
    """Month-over-month change of delivered rows per restaurant over its whole history, in calendar order."""
    counts = _delivered_per_month(t, t.orders).withColumn("month_year", month_label("month"))
    return _growth(counts, "month")


def _weekday_counts(t: Tables) -> DataFrame:
    per_restaurant = (t.orders.groupBy("restaurant_id", weekday_name("order_date").alias("day_name"))
                      .agg(F.count("*").alias("n")))
    return (per_restaurant.join(t.restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id")
            .groupBy("restaurant_name", "day_name").agg(F.sum("n").cast("long").alias("order_count")))


def restaurant_peak_day(t: Tables) -> DataFrame:
    """Each restaurant name's busiest weekday (full English name); ties kept, namesakes merge."""
    return keep_top(_weekday_counts(t), ["restaurant_name"], "order_count", 1)


def restaurant_peak_day_ranked(t: Tables) -> DataFrame:
    """The peak weekdays with their rank (1) and the weekday padded to nine characters."""
    top = keep_top(_weekday_counts(t), ["restaurant_name"], "order_count", 1, method="rank", rank_col="rank")
    return top.select("restaurant_name", F.rpad("day_name", 9, " ").alias("day"),
                      F.col("order_count").alias("total_orders"), "rank")


def restaurant_scorecard(t: Tables) -> DataFrame:
    """One row per restaurant: orders, revenue, undelivered orders, delivered rows and mean delivery minutes.

    Orders and deliveries meet in one left join on ``order_id``; the per-order
    aggregate that follows reuses that join's partitioning (order ids are
    unique in orders), so each fact is shuffled once. Per-restaurant totals
    then combine map-side before meeting the restaurants table.
    """
    trips = (t.orders.select("order_id", "restaurant_id", "total_amount", "order_time")
             .join(t.deliveries.select("order_id", "delivery_status", "delivery_time", F.lit(1).alias("trip")),
                   "order_id", "left")
             .withColumn("minutes", minutes_between("order_time", "delivery_time")))
    per_order = trips.groupBy("order_id", "restaurant_id", "total_amount").agg(
        F.count("trip").alias("n_trips"),
        F.count_if(F.col("delivery_status") == DELIVERED).alias("n_delivered"),
        F.sum("minutes").alias("sum_minutes"),
        F.count("minutes").alias("n_minutes"),
    )
    per_restaurant = per_order.groupBy("restaurant_id").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.count_if(F.col("n_trips") == 0).alias("undelivered"),
        F.sum("n_delivered").cast("long").alias("delivered_rows"),
        F.sum("sum_minutes").alias("sum_minutes"),
        F.sum("n_minutes").alias("n_minutes"),
    )
    zero = F.lit(0).cast("long")
    return (t.restaurants.join(per_restaurant, "restaurant_id", "left")
            .select(
                "restaurant_id", "restaurant_name", "city",
                F.coalesce("orders", zero).alias("orders"),
                F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue"),
                F.coalesce("undelivered", zero).alias("undelivered"),
                F.coalesce("delivered_rows", zero).alias("delivered_rows"),
                rounded_mean("sum_minutes", "n_minutes").alias("avg_minutes"),
            ))


def restaurant_opening_hours_check(t: Tables) -> DataFrame:
    """Per restaurant: orders, and orders placed while its stated opening hours say it is closed.

    Hours are parsed from free text (``tiffin.functions.hours``); unknown
    hours give a null count. One row per distinct (restaurant_id,
    restaurant_name, opening_hours). Opening hours change on whole minutes,
    so orders are first counted per (restaurant, minute of the day): at most
    1,440 rows per restaurant meet the restaurants table, whatever the volume.
    """
    per_minute = (t.orders.where(F.col("restaurant_id").isNotNull())
                  .groupBy("restaurant_id", (F.floor(F.col("order_time") / 60) * 60).cast("int").alias("minute"))
                  .agg(F.count("*").alias("n")))
    hours = (t.restaurants.select("restaurant_id", "restaurant_name", "opening_hours").distinct()
             .withColumn("intervals", opening_intervals("opening_hours")))
    checked = hours.join(per_minute, "restaurant_id", "left").withColumn("open", is_open("intervals", "minute"))
    known = F.max(F.col("intervals").isNotNull())
    closed = F.coalesce(F.sum(F.when(~F.col("open"), F.col("n"))), F.lit(0))
    return checked.groupBy("restaurant_id", "restaurant_name", "opening_hours").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders"),
        F.when(known, closed).cast("long").alias("outside_hours_orders"))
