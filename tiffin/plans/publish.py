"""Write every business analysis to its own folder for reporting."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model import Tables
from tiffin.plans import customers, demand, restaurants, riders
from tiffin.sources.tables import matched_by_order

# The published analyses, by the folder name each result is written to.
ANALYSES = {
    "customer_top_dishes": customers.customer_top_dishes,
    "frequent_customer_aov": customers.frequent_customer_aov,
    "high_value_customers": customers.high_value_customers,
    "high_value_customer_ids": customers.high_value_customer_ids,
    "churned_customers": customers.churned_customers,
    "churned_customer_ids": customers.churned_customer_ids,
    "customer_segments": customers.customer_segments,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "customer_profile": customers.customer_profile,
    "order_time_slots": demand.order_time_slots,
    "order_time_slot_labels": demand.order_time_slot_labels,
    "top_dish_per_city": demand.top_dish_per_city,
    "monthly_sales_trend": demand.monthly_sales_trend,
    "seasonal_item_demand": demand.seasonal_item_demand,
    "city_revenue_rank": demand.city_revenue_rank,
    "city_revenue_rank_for_year": demand.city_revenue_rank_for_year,
    "city_peak_hour_label": demand.city_peak_hour_label,
    "city_busiest_hour": demand.city_busiest_hour,
    "city_daily_summary": demand.city_daily_summary,
    "undelivered_orders": restaurants.undelivered_orders,
    "undelivered_orders_by_name": restaurants.undelivered_orders_by_name,
    "top_restaurant_per_city": restaurants.top_restaurant_per_city,
    "restaurant_revenue_rank": restaurants.restaurant_revenue_rank,
    "cancellation_rates": restaurants.cancellation_rates,
    "restaurant_monthly_growth": restaurants.restaurant_monthly_growth,
    "restaurant_calendar_growth": restaurants.restaurant_calendar_growth,
    "restaurant_peak_day": restaurants.restaurant_peak_day,
    "restaurant_peak_day_ranked": restaurants.restaurant_peak_day_ranked,
    "restaurant_scorecard": restaurants.restaurant_scorecard,
    "rider_delivery_time": riders.rider_delivery_time,
    "rider_monthly_earnings": riders.rider_monthly_earnings,
    "rider_ratings": riders.rider_ratings,
    "rider_efficiency_range": riders.rider_efficiency_range,
    "fastest_and_slowest_riders": riders.fastest_and_slowest_riders,
    "rider_scorecard": riders.rider_scorecard,
    "rider_delivery_minutes_quantiles": riders.rider_delivery_minutes_quantiles,
    "approx_distinct_customers_per_city": demand.approx_distinct_customers_per_city,
    "approx_top_dishes_per_city": demand.approx_top_dishes_per_city,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "restaurant_opening_hours_check": restaurants.restaurant_opening_hours_check,
    "rider_payout_statement": riders.rider_payout_statement,
    "city_delivery_performance": riders.city_delivery_performance,
}


def publish_all(t: Tables, out_dir: str, names: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Write each analysis as Parquet to ``out_dir/<name>``; return (analysis, path, rows) per result.

    The analyses are independent, so up to ``parallel`` of them are submitted
    at once from separate threads and their stages share the executors. Each
    result is written once and counted from the written files, so the summary
    never re-runs an analysis. Most of them match orders with deliveries, so
    both are dealt out by order once for all.
    """
    spark = t.orders.sparkSession
    chosen = names or list(ANALYSES)

    def write(name: str, tables: Tables) -> str:
        path = f"{out_dir}/{name}"
        ANALYSES[name](tables).write.mode("overwrite").parquet(path)
        return path

    with matched_by_order(t) as tables, ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        paths = list(pool.map(write, chosen, repeat(tables)))
    summaries = [spark.read.parquet(path).agg(F.count("*").alias("rows"))
                 .select(F.lit(name).alias("analysis"), F.lit(path).alias("path"), "rows")
                 for name, path in zip(chosen, paths)]
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
