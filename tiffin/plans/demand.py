"""Demand analyses: time-of-day slots, dishes, seasons, monthly trend and city rankings.

City-level results aggregate orders per restaurant first and only then join
the restaurants table, so the order rows never shuffle by a hot restaurant or
city; the dimension join sees one partial row per restaurant.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.categories import hour_label, season, slot_label, slot_start
from tiffin.functions.numeric import pct
from tiffin.functions.timeofday import in_year, prune_months, year_bounds
from tiffin.model import MONEY, Tables
from tiffin.operators.dealing import dealt_by, partition_count
from tiffin.operators.joins import delivery_counts
from tiffin.operators.ranking import keep_top, rank_within


def _cities(t: Tables) -> DataFrame:
    return t.restaurants.select("restaurant_id", "city")


def _per_city(t: Tables, orders: DataFrame, keys: list[Column | str], aggs: list[Column],
              merges: list[Column]) -> DataFrame:
    """Aggregate ``orders`` per (restaurant_id, keys), join cities (inner), then merge per (city, keys)."""
    partial = orders.groupBy("restaurant_id", *keys).agg(*aggs)
    names = [k if isinstance(k, str) else partial.columns[1 + i] for i, k in enumerate(keys)]
    return partial.join(_cities(t), "restaurant_id").groupBy("city", *names).agg(*merges)


def order_time_slots(t: Tables, hours: int = 2) -> DataFrame:
    """Orders per ``hours``-long slot of the day, busiest first; the last slot ends at 24."""
    start = slot_start("order_time", hours)
    return (t.orders.groupBy(start.alias("start_time")).agg(F.count("*").alias("total_order"))
            .select("start_time", (F.col("start_time") + hours).alias("end_time"), "total_order")
            .orderBy(F.desc("total_order")))


def order_time_slot_labels(t: Tables, hours: int = 2) -> DataFrame:
    """The slot counts labelled 'HH:00 - HH:00', busiest first; the end of the day is 00."""
    return (order_time_slots(t, hours)
            .select(slot_label("start_time", hours).alias("time_slot"), F.col("total_order").alias("order_count"))
            .orderBy(F.desc("order_count")))


def top_dish_per_city(t: Tables) -> DataFrame:
    """The most-ordered item in each city over all time; ties kept, a null item competes."""
    counts = _per_city(t, t.orders, ["order_item"], [F.count("*").alias("n")],
                       [F.sum("n").cast("long").alias("order_count")])
    return keep_top(counts, ["city"], "order_count", 1).select("city", F.col("order_item").alias("dish"),
                                                              "order_count")


def monthly_sales_trend(t: Tables) -> DataFrame:
    """Revenue change of each month with orders against the previous such month, as percent text."""
    monthly = t.orders.groupBy(F.year("order_date").alias("yr"), F.month("order_date").alias("mon")).agg(
        F.sum("total_amount").alias("revenue"))
    # One row per calendar month: the window's single partition holds a few hundred rows at most.
    previous = F.lag("revenue").over(Window.orderBy("yr", "mon"))
    return monthly.select("yr", "mon", pct(F.col("revenue") - previous, previous).alias("mom_growth"))


def seasonal_item_demand(t: Tables) -> DataFrame:
    """Orders per (item, season), years pooled; sorted by item, then count, highest first."""
    return (t.orders.groupBy("order_item", season("order_date").alias("seasons"))
            .agg(F.count("*").alias("diff_order_item_count"))
            .orderBy(F.asc("order_item"), F.desc("diff_order_item_count")))


def city_revenue_rank(t: Tables, year: int | None = None) -> DataFrame:
    """Cities ranked by revenue, highest first, with gaps after ties; optionally within one year."""
    orders = t.orders if year is None else \
        prune_months(t.orders, *year_bounds(year)).where(in_year("order_date", year))
    per_city = _per_city(t, orders, [], [F.sum("total_amount").alias("rev")], [F.sum("rev").cast(MONEY).alias("total_rev")])
    # One row per city: the global rank runs over a bounded number of rows.
    return rank_within(per_city, [], "total_rev", "rnk", method="rank")


def city_revenue_rank_for_year(t: Tables, year: int = 2023) -> DataFrame:
    """Cities ranked by revenue within one calendar year."""
    return city_revenue_rank(t, year)


def city_peak_hour_label(t: Tables) -> DataFrame:
    """Per city, the greatest '<h> hrs' label as text (so any order at 9 h gives '9 hrs')."""
    return _per_city(t, t.orders, [], [F.max(hour_label("order_time")).alias("label")],
                     [F.max("label").alias("peak_order_timing")])


def city_busiest_hour(t: Tables) -> DataFrame:
    """Per city, the hour label with the most orders; ties kept."""
    counts = _per_city(t, t.orders, [hour_label("order_time").alias("peak_order_timing")],
                       [F.count("*").alias("n")], [F.sum("n").cast("long").alias("order_count")])
    return keep_top(counts, ["city"], "order_count", 1)


def city_daily_summary(t: Tables) -> DataFrame:
    """Orders, revenue, distinct customers and undelivered orders per (city, order date)."""
    orders = (t.orders.select("order_id", "restaurant_id", "customer_id", "order_date", "total_amount")
              .join(delivery_counts(t.deliveries), "order_id", "left"))
    # Distinct customers need the customer in the key. Few orders share restaurant, date and customer, so
    # counting them before the city is known would only add a shuffle.
    per_customer = (orders.join(_cities(t), "restaurant_id").groupBy("city", "order_date", "customer_id")
                    .agg(F.count("*").alias("n"), F.sum("total_amount").alias("rev"),
                         F.count_if(F.col("n_deliveries").isNull()).alias("u")))
    return per_customer.groupBy("city", "order_date").agg(
        F.sum("n").cast("long").alias("orders"),
        F.sum("rev").cast(MONEY).alias("revenue"),
        F.count("customer_id").alias("customers"),
        F.sum("u").cast("long").alias("undelivered"),
    )


def sales_cube(t: Tables) -> DataFrame:
    """Orders, revenue and distinct customers per city, month and dish, with every subtotal.

    ``level`` names the columns a row is grouped by; the others are null. The
    orders of a customer meet in one partition, which counts that customer once
    per group at every level, so that only each partition's sums are shuffled
    for the groups. Customers who would crowd a partition, and orders without a
    customer, are spread instead; those customers are told apart at the end.
    """
    keys = ["city", "month", "order_item"]
    levels = [level for size in (3, 2, 1, 0) for level in combinations(keys, size)]
    found = t.orders.agg(F.count("*").alias("orders"), F.expr("approx_top_k(customer_id, 10000)").alias("top")).first()
    held = 2 * found["orders"]  # a task holds its orders at every level in two hash maps, so it gets half as many
    crowd = found["orders"] / partition_count(t.orders, held) / 2
    busy = [c["item"] for c in found["top"] if c["item"] is not None and c["count"] > crowd]

    orders = t.orders.select("restaurant_id", F.trunc("order_date", "month").alias("month"), "order_item", "customer_id", "total_amount")
    spread = F.when(F.col("customer_id").isNull() | F.col("customer_id").isin(busy), F.hash(*keys))
    dealt = dealt_by(orders.join(_cities(t), "restaurant_id").withColumn("spread", spread), ["customer_id", "spread"], held)
    grouped = [F.when(F.col("level").isin([i for i, level in enumerate(levels) if key in level]), F.col(key)).alias(key) for key in keys]
    per_customer = (dealt.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(levels) - 1))))
                    .groupBy("level", *grouped, "customer_id", "spread").agg(F.count("*").alias("n"), F.sum("total_amount").alias("rev"))
                    .withColumn("busy_customer", F.when(F.col("spread").isNotNull(), F.col("customer_id"))))
    names = F.array(*[F.lit(",".join(level) or "total") for level in levels])
    return per_customer.groupBy("level", *keys).agg(
        F.sum("n").cast("long").alias("orders"), F.sum("rev").cast(MONEY).alias("revenue"),
        (F.count_if(F.col("spread").isNull()) + F.countDistinct("busy_customer")).alias("customers")
    ).withColumn("level", names[F.col("level")])


def approx_distinct_customers_per_city(t: Tables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per (city, month) with exact order counts.

    HyperLogLog sketches are built per (restaurant, month) and unioned per
    city after the dimension join, so orders are never shuffled raw and the
    sketches stay a few kilobytes whatever the volume.
    """
    month = F.trunc("order_date", "month")
    partial = t.orders.groupBy("restaurant_id", month.alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"), F.count("*").alias("n"))
    merged = partial.join(_cities(t), "restaurant_id").groupBy("city", "month").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("n").cast("long").alias("orders"))
    return merged.select("city", "month", F.hll_sketch_estimate("sketch").cast("long").alias("customers"), "orders")


def approx_top_dishes_per_city(t: Tables, min_percent: int = 1) -> DataFrame:
    """Dishes taking at least ``min_percent`` % of their city's orders, with counts and the city's total.

    Counts per (restaurant, item) combine map-side, so the count per city and
    dish is exact at the cost of one shuffle of partial counts; every row meets
    the heavy-hitter bound with no error.
    """
    per_dish = _per_city(t, t.orders, ["order_item"], [F.count("*").alias("n")],
                         [F.sum("n").cast("long").alias("order_count")])
    totals = per_dish.groupBy(F.col("city").alias("t_city")).agg(
        F.sum("order_count").cast("long").alias("city_orders"))
    return (per_dish.where(F.col("order_item").isNotNull())
            .join(totals, F.col("city").eqNullSafe(F.col("t_city")))
            .where(F.col("order_count") * 100 >= F.col("city_orders") * min_percent)
            .select("city", F.col("order_item").alias("dish"), "order_count", "city_orders"))
