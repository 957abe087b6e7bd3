"""The demand forecast against a plain Python version, and what it promises on the given tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tiffin.model import load_tables
from tiffin.plans.forecast import AHEAD, PRIOR_DAYS, PRIOR_ORDERS, RECENT, city_demand_forecast


def plain_forecast(orders: Counter, cities: set, origin: dt.date) -> dict:
    """``orders`` counts (city, day)."""
    def total(low: int, high: int | None, city=None, weekday=None) -> int:
        return sum(n for (c, d), n in orders.items() if low <= (origin - d).days and (high is None or (origin - d).days < high)
                   and city in (None, c) and weekday in (None, d.weekday()))
    recent, before, older = total(0, RECENT), total(RECENT, 2 * RECENT), total(RECENT, None)
    growth = recent / before if recent and before else 1
    out = {}
    for city in cities:
        own = total(0, RECENT, city)
        usual = total(RECENT, None, city) * recent / older if older else own
        level = (own + usual * PRIOR_DAYS / RECENT) / (RECENT + PRIOR_DAYS)
        for step in range(1, AHEAD + 1):
            day = origin + dt.timedelta(step)
            pattern = total(0, RECENT, None, day.weekday()) / recent if recent else 0
            share = (total(0, RECENT, city, day.weekday()) + PRIOR_ORDERS * pattern) / (own + PRIOR_ORDERS)
            out[city, day] = level * growth ** ((step + (RECENT - 1) / 2) / RECENT) * 7 * share
    return out


@pytest.mark.parametrize("days", [20, 300])
def test_equals_plain_version(spark, sf0001, days):
    rng = random.Random(days)
    last = dt.date(2024, 3, 9)
    places = [(1, "a", "Aa"), (2, "b", " aA "), (3, "c", "bb"), (4, "d", None), (5, "e", "cc")]
    sold = [(rng.choice([1, 1, 1, 2, 3, 4, 9, None]), last - dt.timedelta(int(days * rng.random() ** 1.5))) for _ in range(900)]
    sold += [(1, last), (5, last - dt.timedelta(days))]
    given = load_tables(spark, sf0001)
    t = given.replace(restaurants=spark.createDataFrame(places, "restaurant_id long, restaurant_name string, city string"),
                      orders=spark.createDataFrame(sold, "restaurant_id long, order_date date"))
    names = {i: c.strip().lower() for i, _, c in places if c}
    counts = Counter((names[i], d) for i, d in sold if i in names)
    rows = city_demand_forecast(t).collect()
    check = last - dt.timedelta(AHEAD)
    expected = plain_forecast(Counter({k: n for k, n in counts.items() if k[1] <= check}), set(names.values()), check)
    expected |= plain_forecast(counts, set(names.values()), last)
    assert len(rows) == 2 * AHEAD * 3
    assert {(r.city, r.day): r.forecast for r in rows} == pytest.approx(expected)
    assert {(r.city, r.day): r.actual for r in rows} == {k: counts[k] if k[1] <= last else None for k in expected}


def test_four_weeks_lie_near_the_known_total(spark, sf001):
    known = city_demand_forecast(load_tables(spark, sf001)).where("actual is not null").toPandas()
    assert known.actual.sum() >= 1000
    assert abs(known.forecast.sum() / known.actual.sum() - 1) < 0.25
    assert known.forecast.min() >= 0
