"""The sales cube on hand-made orders, counted again in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from tests.test_plans import plan_of
from tiffin.model import SCHEMAS, Tables, load_tables, nullable
from tiffin.plans.demand import sales_cube

KEYS = ("city", "month", "order_item")
CITIES = {1: "Pune", 2: "Pune", 3: "Delhi", 4: None}


def made_up_orders(customers: list) -> list[tuple]:
    """Four orders for each entry, over all restaurants and one that doesn't exist, with null dishes and amounts."""
    return [(4 * i + k, customer, (i + k) % 5 + 1, (None, "Dosa", "Idli", "dosa")[(i * k + k) % 4], dt.date(2024, 1 + i % 3, 1 + k), 3600, "Pending",
             None if i % 4 == 0 else Decimal(i + k) / 4) for i, customer in enumerate(customers) for k in range(4)]


@pytest.mark.parametrize("customers", [
    [*range(40)],  # nobody orders much
    [7] * 30 + [None] * 20 + [*range(10)] * 2,  # one customer and the orders without a customer are most of the table
    [None] * 3,
    [],
])
def test_every_level_counts_each_customer_once(spark, customers):
    rows = made_up_orders(customers)
    expected = defaultdict(list)
    for _, customer, restaurant, item, day, _, _, amount in rows:
        if restaurant in CITIES:
            values = dict(zip(KEYS, (CITIES[restaurant], day.replace(day=1), item), strict=True))
            for level in (level for size in range(4) for level in combinations(KEYS, size)):
                expected[",".join(level) or "total", *(values[key] if key in level else None for key in KEYS)].append((customer, amount))
    tables = {name: spark.createDataFrame([], nullable(schema)) for name, schema in SCHEMAS.items()} | {
        "orders": spark.createDataFrame(rows, nullable(SCHEMAS["orders"])),
        "restaurants": spark.createDataFrame([(i, f"R{i}", city, None) for i, city in CITIES.items()], nullable(SCHEMAS["restaurants"]))}
    got = [tuple(row) for row in sales_cube(Tables(**tables)).collect()]
    assert len(got) == len(expected)
    assert {row[:4]: row[4:] for row in got} == {group: (
        len(orders), sum(amounts) if (amounts := [a for _, a in orders if a is not None]) else None,
        len({c for c, _ in orders if c is not None})) for group, orders in expected.items()}


def test_customers_are_not_shuffled_for_every_group(spark, sf0001):
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", plan_of(sales_cube(load_tables(spark, sf0001))))
    assert sum(bool(re.search(r"\bcustomer_id#", keys)) for keys in shuffles) == 1
    assert not any("customer_id#" in keys and "month#" in keys for keys in shuffles)
