"""Planted changes of delivery time, and intervals and visits in odd places."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tiffin.model import EVENTS, RIDER_SHIFTS, load_tables
from tiffin.plans.sessions import event_sessions
from tiffin.plans.slowdowns import delivery_slowdowns
from tiffin.plans.staffing import rider_utilisation

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("changes", [[], [70], [50, 110]])
def test_planted_slowdowns_are_found(spark, sf0001, changes):
    rng = random.Random(len(changes))
    orders, deliveries = [], []
    for n in range(160 * 12):
        day = n // 12
        minutes = 25 + 9 * sum(day >= c for c in changes) + rng.randint(-6, 6)
        orders.append((n, 1, DAY + dt.timedelta(day), 86000))
        deliveries.append((n, n, "Delivered", (86000 + 60 * minutes) % 86400, 1))
    t = load_tables(spark, sf0001).replace(
        restaurants=spark.createDataFrame([(1, " Here ")], "restaurant_id long, city string"),
        orders=spark.createDataFrame(orders, "order_id long, restaurant_id long, order_date date, order_time int").selectExpr("*", "0 AS total_amount"),
        deliveries=spark.createDataFrame(deliveries, "delivery_id long, order_id long, delivery_status string, delivery_time int, rider_id long"))
    rows = delivery_slowdowns(t).orderBy("first_day").collect()
    assert [(r.first_day - DAY).days for r in rows] == [0, *changes]
    assert [round(r.change / 9) for r in rows[1:]] == [1] * len(changes) and rows[0].change is None
    assert sum(r.deliveries for r in rows) == len(orders)


def test_shifts_overlap_repeat_and_cross_midnight(spark, sf0001):
    hour = 3600
    shifts = [(1, 7, DAY, 8 * hour, 12 * hour), (2, 7, DAY, 8 * hour, 12 * hour), (3, 7, DAY, 11 * hour, 14 * hour), (4, 7, DAY, 9 * hour, 9 * hour),
              (5, 7, DAY, 22 * hour, 2 * hour), (6, 7, DAY + dt.timedelta(1), hour, 3 * hour), (7, 7, DAY, 0, None), (8, None, DAY, 0, hour),
              (9, 8, DAY, 20 * hour, 0)]
    t = load_tables(spark, sf0001)
    rows = rider_utilisation(t.replace(deliveries=t.deliveries.limit(0)), spark.createDataFrame(shifts, RIDER_SHIFTS)).collect()
    assert {(r.rider_id, (r.day - DAY).days): r.active_seconds // hour for r in rows} == {(7, 0): 8, (7, 1): 3, (8, 0): 4}
    assert all(r.delivered == 0 and r.delivered_per_hour == 0 for r in rows)


def test_visits_run_over_midnight_and_quiet_days(spark):
    start = dt.datetime(2024, 1, 1, 23, 50)
    minutes = [0, 20, 50, 81, 81, 6000, 6000 + 30]
    events = [(i, start + dt.timedelta(minutes=m), 5, None if i == 1 else f"e{i}", None, None) for i, m in enumerate(minutes)]
    events += [events[0], (99, None, 5, "lost", None, None), (98, start, None, "lost", None, None)]
    rows = event_sessions(spark.createDataFrame(events, EVENTS)).orderBy("session_start").collect()
    assert [(r.session_start - start).total_seconds() / 60 for r in rows] == [0, 81, 6000]
    assert [r.steps for r in rows] == [["e0", None, "e2"], ["e3", "e4"], ["e5", "e6"]]
    assert [r.events for r in rows] == [3, 2, 2]
