"""Hand-built rows covering ties, namesakes, nulls, midnight, rating limits, rounding halves and zero divisors."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyspark.sql.functions as F

import pytest

from tiffin.functions.numeric import pct, rounded_mean
from tiffin.functions.timeofday import minutes_between, one_year_before
from tiffin.model import CUSTOMERS, DELIVERIES, ORDERS, RESTAURANTS, RIDERS, Tables, nullable
from tiffin.operators.joins import not_in_anti_join
from tiffin.operators.ranking import keep_top, top_k_global
from tiffin.plans import customers, demand, restaurants, riders

D = dt.date


def hms(h, m=0, s=0):
    return h * 3600 + m * 60 + s


@pytest.fixture(scope="module")
def tables(spark):
    rest = spark.createDataFrame([
        (1, "Curry Hub", "Pune", "10:00-22:00"), (2, "Curry Hub", "Delhi", None),
        (3, "Wok", "Pune", "11:00 AM - 11:00 PM"), (4, "Idle", None, None)], nullable(RESTAURANTS))
    cust = spark.createDataFrame([
        (1, "Veyla Maranqui", D(2022, 1, 1)), (2, "Veyla Maranqui", None), (3, "Ana", D(2022, 5, 5)),
        (4, "No Orders", None)], nullable(CUSTOMERS))
    rid = spark.createDataFrame([(1, "R1", None), (2, "R2", D(2022, 2, 2)), (3, "R3", None)], nullable(RIDERS))
    orders = spark.createDataFrame([
        (1, 1, 1, "Dosa", D(2023, 9, 2), hms(23, 50), "Completed", Decimal("10.00")),
        (2, 2, 1, "Dosa", D(2024, 1, 1), hms(12), "Completed", Decimal("20.00")),
        (3, 1, 2, "Thali", D(2023, 9, 1), hms(9, 30), "Completed", Decimal("5.00")),
        (4, 3, 3, "Noodles", D(2023, 12, 31), hms(0, 0, 1), "Pending", None),
        (5, None, 3, None, D(2024, 2, 29), hms(21), "Cancelled", Decimal("0.00")),
        (6, 3, None, "Dosa", D(2023, 3, 3), hms(13), None, Decimal("7.50")),
        (7, 9, 1, "Thali", D(2023, 6, 1), hms(12, 15), "Completed", Decimal("3.25")),
        (8, 1, 1, "Thali", D(2024, 3, 1), hms(12, 15), "Completed", Decimal("1.25")),
    ], nullable(ORDERS))
    deliv = spark.createDataFrame([
        (10, 1, "Delivered", hms(0, 5, 30), 1),      # crosses midnight: 15 minutes
        (11, 2, "Delivered", hms(12, 20, 59), 1),    # 20 min 59 s: 20 minutes, 4 stars
        (12, 2, "Delivered", hms(12, 14, 59), 2),    # re-sent: 14 minutes, 5 stars
        (13, 3, "Not Delivered", None, 2),           # no time: 3 stars
        (14, 7, "Delivered", hms(12, 15), 3),        # equal times: 0 minutes
        (15, 8, "Delivered", hms(12, 36), 3),        # 21 minutes: 3 stars
    ], nullable(DELIVERIES))
    return Tables(restaurants=rest, customers=cust, riders=rid, orders=orders, deliveries=deliv)


def collect(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_minutes_wrap_and_truncate(spark):
    df = spark.createDataFrame([(hms(23, 50), hms(0, 5, 30)), (hms(12), hms(12)), (hms(1), None)], "o int, d int")
    assert [r[0] for r in df.select(minutes_between("o", "d")).collect()] == [15, 0, None]


def test_percent_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 160), (23, 160), (-1, 160), (-1, 2), (0, 5), (1, 0), (None, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == ["0.63%", "14.38%", "-0.63%", "-50.00%", "0.00%", None, None, "66.67%"]


def test_rounded_mean_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("1.00"), 3), (Decimal("-0.05"), 2)], "s decimal(20,2), n long")
    assert [r[0] for r in df.select(rounded_mean("s", "n")).collect()] == [Decimal("0.03"), Decimal("0.33"), Decimal("-0.03")]


def test_one_year_before_leap_day(spark):
    row = spark.range(1).select(one_year_before("2024-02-29").alias("a"), one_year_before("2024-09-02").alias("b"),
                                one_year_before(None).alias("c"), F.add_months(F.current_date(), -12).alias("d")).first()
    assert row.a == D(2023, 2, 28) and row.b == D(2023, 9, 2) and row.c == row.d


def test_moving_anchor_date(tables):
    # With today as the anchor, only orders from the last year count; the fixture's orders are older.
    assert customers.customer_top_dishes(tables, as_of=None).count() == 0
    assert restaurants.top_restaurant_per_city(tables, as_of=None).count() == 0


def test_not_in_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    plain = spark.createDataFrame([(1,)], "k long")
    assert collect(not_in_anti_join(left, empty, "k", "k"), "k") == sorted([(1,), (2,), (None,)], key=str)
    assert not_in_anti_join(left, with_null, "k", "k").count() == 0
    assert collect(not_in_anti_join(left, plain, "k", "k"), "k") == [(2,)]



def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 2), ("d", 1), ("e", None)], "x string, v long")
    assert collect(top_k_global(df, "v", 1), "x") == [("a",), ("b",)]
    assert collect(top_k_global(df, "v", 3), "x") == [("a",), ("b",), ("c",), ("d",)]
    assert collect(top_k_global(df, "v", 2), "x") == [("a",), ("b",), ("c",)]
    assert collect(top_k_global(df, "v", 4), "x") == [("a",), ("b",), ("c",), ("d",), ("e",)]
    g = spark.createDataFrame([("p", 1), ("p", 1), ("q", 2), (None, 5)], "g string, v long")
    assert collect(keep_top(g, ["g"], "v", 1), "g", "v") == sorted([("p", 1), ("p", 1), ("q", 2), (None, 5)], key=str)


def test_top_dishes_namesakes_share_ranking(tables):
    got = collect(customers.customer_top_dishes(tables, k=1), "customer_id", "order_item", "total_orders")
    # Since 2023-09-02: customer 1 has Dosa and Thali once each, customer 2 Dosa once; all tie at 1.
    assert got == [(1, "Dosa", 1), (1, "Thali", 1), (2, "Dosa", 1)]


def test_rider_bands_and_means(tables):
    bands = collect(riders.rider_ratings(tables), "rider_id", "rider_rating", "rating_count")
    assert set(bands) == {(1, "4 star", 2), (2, "3 star", 1), (2, "5 star", 1), (3, "3 star", 1), (3, "5 star", 1)}
    means = dict(collect(riders.rider_delivery_time(tables), "rider_id", "average_delivery_time"))
    assert means == {1: Decimal("17.50"), 2: Decimal("14.00"), 3: Decimal("10.50")}
    ends = collect(riders.fastest_and_slowest_riders(tables), "rider_id", "extreme")
    assert ends == [(1, "slowest"), (3, "fastest")]


def test_undelivered_and_cancellation(tables):
    und = collect(restaurants.undelivered_orders(tables), "restaurant_name", "city", "not_delivered_order")
    assert sorted(und, key=str) == sorted([("Wok", "Pune", 2), (None, None, 1)], key=str)
    rates = dict((r[0], (r[1], r[2])) for r in restaurants.cancellation_rates(tables).collect())
    # Restaurant 1: 2024 rows are order 2 twice and order 8 (0 missing); 2023 rows orders 1 and 7.
    assert rates == {1: ("0.00%", "0.00%"), 3: ("100.00%", "100.00%")}


def test_slots_labels_and_seasons(tables):
    labels = dict(collect(demand.order_time_slot_labels(tables), "time_slot", "order_count"))
    assert labels["22:00 - 00:00"] == 1 and labels["00:00 - 02:00"] == 1 and sum(labels.values()) == 8
    seasons = collect(demand.seasonal_item_demand(tables), "order_item", "seasons", "diff_order_item_count")
    assert ("Noodles", "Winter", 1) in seasons and (None, "Winter", 1) in seasons and ("Dosa", "Autumn", 1) in seasons


def test_segments_and_profile(tables):
    seg = dict((r[0], (r[1], r[2])) for r in customers.customer_segments(tables).collect())
    assert sum(v[1] for v in seg.values()) == 8
    prof = {r["customer_id"]: r for r in customers.customer_profile(tables).collect()}
    assert prof[4]["orders"] == 0 and prof[4]["spend"] == Decimal("0.00") and prof[4]["favourite_item"] is None
    assert prof[1]["favourite_item"] == "Thali"  # Dosa 1, Thali 2
    assert prof[4]["segment"] == "Silver"


def test_peak_hour_label_is_text_order(tables):
    got = dict(collect(demand.city_peak_hour_label(tables), "city", "peak_order_timing"))
    assert got["Delhi"] == "9 hrs"
    assert got["Pune"] == "23 hrs"  # '23 hrs' > '21 hrs' > '12 hrs' > '0 hrs' as text


def test_opening_hours_forms(spark):
    from tiffin.functions.hours import is_open, opening_intervals
    texts = ["10:00-22:00", "11:00 AM - 11:00 PM", "12:00-15:00, 19:00-23:30", "18:00-02:00", "24 hours",
             None, "closed", "25:00-26:00", "12:00 AM - 12:00 PM"]
    df = spark.createDataFrame([(s,) for s in texts], "h string").select(
        "h", opening_intervals("h").alias("iv"))
    got = {r.h: r for r in df.select("h", "iv", is_open("iv", F.lit(hms(1))).alias("at1"),
                                     is_open("iv", F.lit(hms(20))).alias("at20"),
                                     is_open("iv", F.lit(hms(16))).alias("at16")).collect()}
    assert [tuple(i) for i in got["12:00-15:00, 19:00-23:30"].iv] == [(hms(12), hms(15)), (hms(19), hms(23, 30))]
    assert [tuple(i) for i in got["11:00 AM - 11:00 PM"].iv] == [(hms(11), hms(23))]
    assert (got["18:00-02:00"].at1, got["18:00-02:00"].at20, got["18:00-02:00"].at16) == (True, True, False)
    assert got["12:00-15:00, 19:00-23:30"].at16 is False and got["12:00-15:00, 19:00-23:30"].at20 is True
    assert got["24 hours"].at1 and got["12:00 AM - 12:00 PM"].at1 and not got["12:00 AM - 12:00 PM"].at20
    for unknown in (None, "closed", "25:00-26:00"):
        assert got[unknown].iv is None and got[unknown].at1 is None


def test_churn_and_undelivered_names_without_nulls(tables):
    known = tables.replace(orders=tables.orders.where("order_id != 5"))  # the one order of 2024 without a customer
    assert collect(customers.churned_customers(known), "customer_id") == [(3,), (9,)]
    assert collect(customers.churned_customers(tables), "customer_id") == []
    assert collect(restaurants.undelivered_orders_by_name(tables), "restaurant_name", "order_count") == [("Wok", 2), (None, 1)]


def test_top_restaurant_counts_the_last_year_only(tables):
    assert collect(restaurants.top_restaurant_per_city(tables), "city", "restaurant_name", "revenue") == [
        ("Pune", "Curry Hub", Decimal("31.25"))]
