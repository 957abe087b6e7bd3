"""Approximate jobs stay within their stated error of a brute-force answer."""

from __future__ import annotations

import math

import pyspark.sql.functions as F
import pytest

from tiffin.model import load_tables
from tiffin.plans import demand, riders


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_customers_within_error(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    est = demand.approx_distinct_customers_per_city(t).toPandas()
    exact = (t.orders.join(t.restaurants.select("restaurant_id", "city"), "restaurant_id")
             .groupBy("city", F.trunc("order_date", "month").alias("month"))
             .agg(F.countDistinct("customer_id").alias("exact"), F.count("*").alias("n"))).toPandas()
    m = est.merge(exact, on=["city", "month"], how="outer")
    assert len(m) == len(est) == len(exact)
    assert (m.orders == m.n).all()
    ok = (m.customers - m.exact).abs() <= (m.exact * 0.05).clip(lower=2)
    assert ok.mean() >= 0.99


def test_heavy_dishes_bounds(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    got = demand.approx_top_dishes_per_city(t).toPandas()
    rows = t.orders.join(t.restaurants.select("restaurant_id", "city"), "restaurant_id")
    n = rows.groupBy("city").agg(F.count("*").alias("n")).toPandas()
    dish = rows.where(F.col("order_item").isNotNull()).groupBy("city", "order_item").agg(
        F.count("*").alias("c")).toPandas().merge(n, on="city", how="left", )
    heavy = dish[dish.c * 100 >= dish.n]
    key = set(zip(got.city.fillna("<null>"), got.dish))
    assert set(zip(heavy.city.fillna("<null>"), heavy.order_item)) <= key
    light = dish[dish.c * 1000 < dish.n * 9]
    assert not (set(zip(light.city.fillna("<null>"), light.order_item)) & key)
    merged = got.merge(dish, left_on=["city", "dish"], right_on=["city", "order_item"])
    assert (merged.order_count <= merged.c).all() and (merged.c - merged.order_count <= merged.n * 0.001).all()


def test_minute_quantiles_rank_error(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    got = riders.rider_delivery_minutes_quantiles(t).toPandas().set_index("rider_id")
    rows = riders.trips(t).where((F.col("delivery_status") == "Delivered") & F.col("delivery_time").isNotNull()
                                 & F.col("rider_id").isNotNull()).select("rider_id", "minutes").toPandas()
    assert set(got.index) == set(rows.rider_id)
    for rider, grp in rows.groupby("rider_id"):
        values = sorted(grp.minutes)
        n = len(values)
        assert got.loc[rider, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            v = got.loc[rider, col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            slack = max(1, n // 100)
            assert lo - slack <= exact_rank <= hi + slack
