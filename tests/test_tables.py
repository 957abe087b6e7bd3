"""Catalog tables: create, import, scan, drop, and bucketed facts that join without a shuffle."""

from __future__ import annotations

import tempfile

import pyspark.sql.functions as F
import pytest

from tests.compare import rows_of
from tiffin.model import load_tables
from tiffin.plans import riders
from tiffin.plans.quality import fill_amounts


def test_publish_writes_every_analysis(spark, sf0001, scratch):
    from tiffin.plans.publish import ANALYSES, publish_all
    out = f"{scratch}/reports"
    summary = {r.analysis: r for r in publish_all(load_tables(spark, sf0001), out).collect()}
    assert set(summary) == set(ANALYSES)
    t = load_tables(spark, sf0001)
    assert summary["order_time_slots"].rows == ANALYSES["order_time_slots"](t).count()
    assert spark.read.parquet(summary["rider_scorecard"].path).count() == t.riders.count()


def test_constraint_report_rows_and_fail_mode(spark, sf0001, scratch):
    import pytest

    from tiffin.plans.quality import ConstraintViolation, validate_constraints
    t = load_tables(spark, sf0001)
    out = f"{scratch}/constraints"
    counts = {(r.table_name, r.rule, r.column_name): r.violations for r in validate_constraints(t, out).collect()}
    assert len(counts) == 23
    rows = spark.read.parquet(f"{out}/rows")
    per_check = {(r.table_name, r.rule, r.column_name): r["count"] for r in
                 rows.groupBy("table_name", "rule", "column_name").count().collect()}
    assert {k: v for k, v in counts.items() if v} == per_check
    with pytest.raises(ConstraintViolation):
        validate_constraints(t, f"{scratch}/constraints-fail", on_violation="fail")


def test_command_line_lists_and_runs(spark, sf0001, scratch, capsys):
    from tiffin.__main__ import main
    assert main(["--list"]) == 0
    assert "top_restaurant_per_city" in capsys.readouterr().out
    assert main(["order_time_slots", sf0001, "--out", f"{scratch}/cli-slots", "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(f"{scratch}/cli-slots").count() == 12
    assert main(["top_restaurant_per_city", sf0001, "--explain"]) == 0
    assert "PushedFilters" in capsys.readouterr().out


def test_constraint_counts_without_report_agree(spark, scratch, data_root):
    from tiffin.plans.quality import validate_constraints
    t = load_tables(spark, f"{data_root}/odd")
    written = rows_of(validate_constraints(t, f"{scratch}/constraints-odd"))
    assert rows_of(validate_constraints(t).select("table_name", "rule", "column_name", "violations")) == written
