"""Enforced constraints: no row is lost, and what was accepted needs no further rejection."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests.compare import rows_of
from tests.test_plans import plan_of
from tiffin.model import SCHEMAS, Tables, load_tables, nullable, stored_name
from tiffin.plans.quality import accepted_tables, constraint_checks, enforce_constraints, fill_amounts


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_accepted_and_rejected_rows_are_the_given_ones(spark, data_root, scratch, folder):
    given, out = load_tables(spark, f"{data_root}/{folder}"), f"{scratch}/enforced-{folder}"
    for _ in range(2):  # a rerun replaces the first result
        rejected = enforce_constraints(given, out)
    kept = accepted_tables(spark, out)
    written = Counter(r.table_name for r in rejected.collect())
    for table, schema in SCHEMAS.items():
        rows = fill_amounts(given.orders) if table == "orders" else given.get(table)
        refused = spark.read.parquet(f"{out}/{stored_name(table)}").where("not accepted").select(schema.names)
        assert refused.count() == written[stored_name(table)]
        assert rows_of(kept.get(table)) + rows_of(refused) == rows_of(rows)
    assert written["food_orders"] and written["deliveries"]
    assert enforce_constraints(kept, f"{out}-again").isEmpty()


def test_checks_do_not_read_the_tables_again(spark, sf0001):
    checks = constraint_checks(load_tables(spark, sf0001))
    assert len(checks) == 23 and not any(sf0001 in plan_of(rows) for rows in checks.values())


def test_a_row_is_listed_under_every_check_it_breaks(spark):
    # Made-up rows that break the declared constraints on purpose.
    day, long = dt.date(2024, 1, 1), "x" * 300
    rows = {"restaurants": [(1, "R", "Pune", None), (1, None, long, long)], "customers": [(1, "C", day), (None, long, None), (None, None, None)],
            "riders": [], "deliveries": [(1, 1, "Delivered", 5, 1), (2, 9, long, 5, None), (2, None, None, None, 1)],
            "orders": [(1, 1, 1, "Dosa", day, 5, "Pending", Decimal(1)), (2, 7, 7, long, None, None, long, None), (2, 7, None, "Idli", day, 5, None, Decimal(1)),
                       (None, None, 1, None, day, 5, None, Decimal(1))]}
    found = constraint_checks(Tables(**{table: spark.createDataFrame(rows[table], nullable(schema)) for table, schema in SCHEMAS.items()}))
    assert {check: n for check, df in found.items() if (n := df.count())} == {
        ("restaurants", "primary_key", "restaurant_id"): 2, ("restaurants", "not_null", "restaurant_name"): 1,
        ("restaurants", "length", "city"): 1, ("restaurants", "length", "opening_hours"): 1,
        ("customers", "primary_key", "customer_id"): 2, ("customers", "not_null", "customer_name"): 1, ("customers", "length", "customer_name"): 1,
        ("food_orders", "primary_key", "order_id"): 3, ("food_orders", "not_null", "order_date"): 1, ("food_orders", "not_null", "order_time"): 1,
        ("food_orders", "not_null", "total_amount"): 1, ("food_orders", "foreign_key", "customer_id"): 2, ("food_orders", "foreign_key", "restaurant_id"): 1,
        ("food_orders", "length", "order_item"): 1, ("food_orders", "length", "order_status"): 1,
        ("deliveries", "primary_key", "delivery_id"): 2, ("deliveries", "foreign_key", "order_id"): 1, ("deliveries", "foreign_key", "rider_id"): 2,
        ("deliveries", "length", "delivery_status"): 1}
