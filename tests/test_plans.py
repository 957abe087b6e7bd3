"""Plan shape: built-in operators only, filters at the scan, no unbounded single-task work."""

from __future__ import annotations

import re

import pytest

from tiffin import jobs
from tiffin.model import load_tables
from tiffin.operators import dealing
from tiffin.operators.joins import not_in_anti_join
from tiffin.plans import customers, demand, quality, restaurants, riders, staffing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                                  and getattr(jobs, n).__module__ == "tiffin.jobs"
                                  and n not in ("publish_analyses", "customer_spend_clusters",
                                                "delivery_time_prediction", "churn_prediction",
                                                "stream_order_feed_upsert", "stream_hourly_order_counts",
                                                "restart_feed_load", "validate_constraints", "assign_ids",
                                                "late_order_restatement")])
def test_no_python_in_plans(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_date_filters_reach_the_scan(spark, sf0001):
    t = load_tables(spark, sf0001)
    for df in (restaurants.top_restaurant_per_city(t), customers.churned_customer_ids(t),
               demand.city_revenue_rank_for_year(t), restaurants.cancellation_rates(t)):
        plan = plan_of(df)
        assert "PushedFilters: [" in plan and "order_date" in plan.split("PushedFilters: [", 1)[1].split("]")[0]


def test_not_in_does_not_broadcast_the_right_side(spark, sf0001):
    t = load_tables(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(not_in_anti_join(t.orders, t.deliveries, "order_id", "order_id"))
        assert "BroadcastNestedLoopJoin" not in plan and "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fact_rows_meet_dimensions_only_after_aggregation(spark, sf0001):
    t = load_tables(spark, sf0001)
    plan = plan_of(demand.city_revenue_rank(t))
    join_at = plan.index("Join")
    # The first partial aggregate above the orders scan sits below the join with restaurants.
    assert "partial_sum(total_amount" in plan[join_at:]


def test_windows_are_partitioned_over_fact_derived_rows(spark, sf0001):
    t = load_tables(spark, sf0001)
    for df in (restaurants.restaurant_calendar_growth(t), demand.top_dish_per_city(t), riders.rider_ratings(t)):
        plan = plan_of(df)
        for line in plan.splitlines():
            if "windowspecdefinition(" in line:
                assert "windowspecdefinition(restaurant_id" in line or "windowspecdefinition(city" in line, line


@pytest.mark.parametrize("job", [staffing.peak_open_orders, demand.sales_cube, lambda t: quality.primary_key_violations(t.orders, "order_id")])
def test_groups_that_hardly_repeat_get_partitions_by_table_size(spark, sf0001, monkeypatch, job):
    monkeypatch.setattr(dealing, "ROWS", 50)
    t = load_tables(spark, sf0001)
    partitions = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan_of(job(t)))]
    assert max(partitions) >= t.deliveries.count() // 50


def test_rows_are_not_shuffled_to_find_those_of_a_short_list(spark, sf0001):
    t = load_tables(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [plan_of(rows) for (_, rule, _), rows in quality.constraint_checks(t).items() if rule in ("primary_key", "foreign_key")]
        assert len(plans) == 9 and not any("SortMergeJoin" in plan or "Exchange hashpartitioning" in plan for plan in plans)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_names_that_are_alike_leave_the_join(spark, sf0001):
    plan = plan_of(customers.likely_same_customers(load_tables(spark, sf0001)))
    assert "array_intersect(a_pieces" in plan and "first(a_pieces" not in plan
