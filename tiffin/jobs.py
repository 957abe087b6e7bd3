"""Runnable jobs: each takes a Spark session and a folder of the marketplace tables.

The folder holds one Parquet file (or folder) per table: ``restaurants``,
``customers``, ``riders``, ``food_orders``, ``deliveries`` and ``order_feed``.
Every job returns a DataFrame. Jobs that must write (loads, merges, streams,
exports) write below a fresh folder of :func:`tiffin.session.output_root`
and return their result read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.model import load_tables, read_table
from tiffin.plans import (customers, demand, feed_merge, forecast, learning, neighbours, order_records, publish, quality, recommendations,
                          restaurants, riders, sessions, slowdowns, staffing)
from tiffin.session import job_dir
from tiffin.sources import feed as feed_ops
from tiffin.sources.tables import read_current, scan, write_partitioned_by_month, write_version
from tiffin.streaming import feed_stream


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/order_feed.parquet"


# Customers

def customer_top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_top_dishes(_t(spark, data_dir))


def frequent_customer_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.frequent_customer_aov(_t(spark, data_dir))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.high_value_customers(_t(spark, data_dir))


def high_value_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.high_value_customer_ids(_t(spark, data_dir))


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churned_customers(_t(spark, data_dir))


def churned_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churned_customer_ids(_t(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(_t(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(_t(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_profile(_t(spark, data_dir))


# Demand and cities

def order_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.order_time_slots(_t(spark, data_dir))


def order_time_slot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.order_time_slot_labels(_t(spark, data_dir))


def top_dish_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_dish_per_city(_t(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.monthly_sales_trend(_t(spark, data_dir))


def seasonal_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.seasonal_item_demand(_t(spark, data_dir))


def city_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.city_revenue_rank(_t(spark, data_dir))


def city_revenue_rank_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.city_revenue_rank_for_year(_t(spark, data_dir))


def city_peak_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.city_peak_hour_label(_t(spark, data_dir))


def city_busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.city_busiest_hour(_t(spark, data_dir))


def city_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.city_daily_summary(_t(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.sales_cube(_t(spark, data_dir))


def approx_distinct_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.approx_distinct_customers_per_city(_t(spark, data_dir))


def approx_top_dishes_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.approx_top_dishes_per_city(_t(spark, data_dir))


# Restaurants

def undelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.undelivered_orders(_t(spark, data_dir))


def undelivered_orders_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.undelivered_orders_by_name(_t(spark, data_dir))


def top_restaurant_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.top_restaurant_per_city(_t(spark, data_dir))


def restaurant_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_revenue_rank(_t(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.cancellation_rates(_t(spark, data_dir))


def restaurant_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_monthly_growth(_t(spark, data_dir))


def restaurant_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_calendar_growth(_t(spark, data_dir))


def restaurant_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_peak_day(_t(spark, data_dir))


def restaurant_peak_day_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_peak_day_ranked(_t(spark, data_dir))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_scorecard(_t(spark, data_dir))


# Riders

def rider_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.rider_delivery_time(_t(spark, data_dir))


def rider_monthly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.rider_monthly_earnings(_t(spark, data_dir))


def rider_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.rider_ratings(_t(spark, data_dir))


def rider_efficiency_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.rider_efficiency_range(_t(spark, data_dir))


def fastest_and_slowest_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.fastest_and_slowest_riders(_t(spark, data_dir))


def rider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.rider_scorecard(_t(spark, data_dir))


def rider_delivery_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.rider_delivery_minutes_quantiles(_t(spark, data_dir))


# Staffing

def rider_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.rider_utilisation(_t(spark, data_dir), read_table(spark, data_dir, "rider_shifts"))


def peak_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.peak_open_orders(_t(spark, data_dir))


# Data quality

def scan_table(spark: SparkSession, data_dir: str, table: str = "orders") -> DataFrame:
    return scan(spark, table, data_dir=data_dir)


def customer_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_null_count(_t(spark, data_dir))


def restaurant_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restaurant_null_count(_t(spark, data_dir))


def incomplete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incomplete_orders(_t(spark, data_dir))


def incomplete_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incomplete_deliveries(_t(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_audit(_t(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str, table: str = "deliveries", key: str = "order_id") -> DataFrame:
    return quality.primary_key_violations(read_table(spark, data_dir, table), key)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_violations(_t(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_violations(_t(spark, data_dir))


def validate_constraints(spark: SparkSession, data_dir: str, on_violation: str = "flag") -> DataFrame:
    out = job_dir(spark, "constraints")
    return quality.validate_constraints(_t(spark, data_dir), out, on_violation)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.enforce_constraints(_t(spark, data_dir), job_dir(spark, "enforced"))


def clean_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "orders-clean")
    write_version(quality.fill_amounts(_t(spark, data_dir).orders), root)
    return read_current(spark, root)


# The order feed

def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.type_violations(_feed(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.feed_file_audit(_feed(spark, data_dir))


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "quarantine")
    feed_ops.quarantine_rows(_feed(spark, data_dir), with_raw_fields=True).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("source_file", "line_no", "received_at", "raw_order_id", "reason")


def load_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "feed-load")
    feed = _feed(spark, data_dir)
    feed_ops.quarantine_rows(feed, with_raw_fields=True).write.mode("overwrite").parquet(f"{root}/quarantine")
    write_version(feed_ops.load_orders_from_feed(feed), f"{root}/orders")
    return read_current(spark, f"{root}/orders")


def upsert_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "feed-upsert")
    t = _t(spark, data_dir)
    feed = _feed(spark, data_dir)
    feed_ops.quarantine_rows(feed, with_raw_fields=True).write.mode("overwrite").parquet(f"{root}/quarantine")
    write_version(feed_merge.upsert_orders(t.orders, feed), f"{root}/orders")
    return read_current(spark, f"{root}/orders")


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "order-history")
    feed = _feed(spark, data_dir)
    feed_ops.quarantine_rows(feed, with_raw_fields=True).write.mode("overwrite").parquet(f"{root}/quarantine")
    write_version(order_records.order_version_history(_t(spark, data_dir).orders, feed), f"{root}/history")
    return read_current(spark, f"{root}/history")


def build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "order-facts")
    feed = _feed(spark, data_dir)
    feed_ops.quarantine_rows(feed, with_raw_fields=True).write.mode("overwrite").parquet(f"{root}/quarantine")
    facts = order_records.build_order_facts(_t(spark, data_dir), feed)
    write_partitioned_by_month(facts, f"{root}/facts")
    return spark.read.parquet(f"{root}/facts").select(facts.columns)


def restart_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "feed-batches")
    journal = feed_merge.load_feed_in_batches(spark, _t(spark, data_dir).orders, _feed(spark, data_dir), root)
    write_version(journal.current(), f"{root}/orders")
    return read_current(spark, f"{root}/orders")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return feed_merge.new_order_ids(t.orders, _feed(spark, data_dir))


def late_order_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "restatement")
    t = _t(spark, data_dir)
    return feed_merge.restate_after_merge(t.orders, _feed(spark, data_dir), root)


def write_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_dir(spark, "orders-by-month")
    write_partitioned_by_month(_t(spark, data_dir).orders, path)
    return feed_merge.read_orders_by_month(spark, path)


def stream_order_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "feed-stream")
    journal = feed_stream.stream_merge_orders(spark, _t(spark, data_dir).orders, _feed_path(data_dir), root)
    return journal.current()


def stream_hourly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "hourly-stream")
    return feed_stream.stream_hourly_counts(spark, _feed_path(data_dir), root)


# Reporting and models

def publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_all(_t(spark, data_dir), job_dir(spark, "reports"))


def customer_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.customer_spend_clusters(_t(spark, data_dir))


def delivery_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.delivery_time_prediction(_t(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.churn_prediction(_t(spark, data_dir))


def city_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.city_demand_forecast(_t(spark, data_dir))


def restaurant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the suggestions, and a report on held-out orders in the folder ``hits`` beside them."""
    root = job_dir(spark, "recommendations")
    t = _t(spark, data_dir)
    recommendations.recommendation_hits(t).write.mode("overwrite").parquet(f"{root}/hits")
    recommendations.restaurant_recommendations(t).write.mode("overwrite").parquet(f"{root}/suggestions")
    return spark.read.parquet(f"{root}/suggestions")


# Further analyses

def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_survival(_t(spark, data_dir))


def likely_same_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.likely_same_customers(_t(spark, data_dir))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.event_sessions(read_table(spark, data_dir, "events"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.nearest_embeddings(read_table(spark, data_dir, "embeddings"))


def delivery_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowdowns.delivery_slowdowns(_t(spark, data_dir))


def deliveries_as_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the version history first, since each delivery is compared with it twice."""
    t = _t(spark, data_dir)
    root = job_dir(spark, "deliveries-as-recorded")
    write_version(order_records.order_version_history(t.orders, _feed(spark, data_dir)), f"{root}/history")
    return order_records.deliveries_as_recorded(t.deliveries, read_current(spark, f"{root}/history"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(_t(spark, data_dir))


def delivery_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_status_mismatches(_t(spark, data_dir))


def restaurant_opening_hours_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.restaurant_opening_hours_check(_t(spark, data_dir))


def rider_payout_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.rider_payout_statement(_t(spark, data_dir))


def city_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return riders.city_delivery_performance(_t(spark, data_dir))
