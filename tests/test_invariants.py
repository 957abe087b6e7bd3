"""Totals that must hold whatever the data, and results that must not depend on layout or skew."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from tests.compare import rows_of
from tiffin.model import Tables, load_tables
from tiffin.plans import customers, demand, restaurants, riders


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_tables(spark, sf001)


def test_counts_sum_to_table_sizes(t):
    n_orders = t.orders.count()
    assert demand.order_time_slots(t).agg(F.sum("total_order")).first()[0] == n_orders
    assert demand.seasonal_item_demand(t).agg(F.sum("diff_order_item_count")).first()[0] == n_orders
    assert customers.customer_segments(t).agg(F.sum("total_orders")).first()[0] == n_orders
    assert customers.customer_segments(t).agg(F.sum("total_rev")).first()[0] == \
        t.orders.agg(F.sum("total_amount")).first()[0]
    matched = t.deliveries.join(t.orders.select("order_id"), "order_id").count()
    assert riders.rider_ratings(t).agg(F.sum("rating_count")).first()[0] == matched
    known = t.orders.join(t.restaurants.select("restaurant_id"), "restaurant_id").count()
    assert demand.city_daily_summary(t).agg(F.sum("orders")).first()[0] == known


def test_paired_formulations_agree(t):
    slots = {(r.start_time, r.total_order) for r in demand.order_time_slots(t).collect()}
    labels = {(int(r.time_slot[:2]), r.order_count) for r in demand.order_time_slot_labels(t).collect()}
    assert slots == labels
    plain = {(r.restaurant_name, r.day_name, r.order_count) for r in restaurants.restaurant_peak_day(t).collect()}
    ranked = {(r.restaurant_name, r.day.rstrip(), r.total_orders) for r in
              restaurants.restaurant_peak_day_ranked(t).collect()}
    assert plain == ranked
    assert {r["rank"] for r in restaurants.restaurant_peak_day_ranked(t).collect()} == {1}


def _skewed(t: Tables) -> Tables:
    """Orders where restaurant 1 and customer 1 hold a third of all rows, made up for the test."""
    hot = F.pmod(F.col("order_id"), F.lit(3)) == 0
    orders = (t.orders.withColumn("restaurant_id", F.when(hot, F.lit(1)).otherwise(F.col("restaurant_id")))
              .withColumn("customer_id", F.when(hot, F.lit(1)).otherwise(F.col("customer_id"))))
    return t.replace(orders=orders)


@pytest.mark.parametrize("analysis", [
    demand.top_dish_per_city, demand.city_busiest_hour, demand.city_daily_summary, demand.city_revenue_rank,
    restaurants.top_restaurant_per_city, restaurants.undelivered_orders, restaurants.restaurant_scorecard,
    restaurants.cancellation_rates, customers.customer_profile, customers.high_value_customer_ids,
    riders.rider_scorecard,
])
def test_results_do_not_depend_on_partitioning(spark, t, analysis):
    skewed = _skewed(t)
    reshuffled = skewed.replace(orders=skewed.orders.repartition(13, "restaurant_id"),
                                deliveries=skewed.deliveries.repartition(7))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_of(analysis(skewed)) == rows_of(analysis(reshuffled))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stated_sort_orders(t):
    slots = [r.total_order for r in demand.order_time_slots(t).collect()]
    assert slots == sorted(slots, reverse=True)
    labels = [r.order_count for r in demand.order_time_slot_labels(t).collect()]
    assert labels == sorted(labels, reverse=True)
    spend = [r.total_order_value for r in customers.high_value_customers(t, min_spend=1000).collect()]
    assert spend and spend == sorted(spend, reverse=True)
    undelivered = [r.not_delivered_order for r in restaurants.undelivered_orders(t).collect()]
    assert undelivered == sorted(undelivered, reverse=True)
    rider_ids = [r.rider_id for r in riders.rider_ratings(t).collect()]
    assert rider_ids == sorted(rider_ids, key=lambda x: (x is not None, x))
    seasonal = [(r.order_item, r.diff_order_item_count) for r in demand.seasonal_item_demand(t).collect()]
    keys = [(item is not None, item or "", -n) for item, n in seasonal]
    assert keys == sorted(keys)
