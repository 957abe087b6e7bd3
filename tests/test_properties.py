"""Property checks: exact rounding against Python decimals, feed rules against a plain statement of them."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tiffin.functions.numeric import pct, rounded_mean

SETTINGS = settings(max_examples=8, deadline=None, database=None, suppress_health_check=list(HealthCheck))


def expected_pct(n: int, d: int) -> str | None:
    if d == 0:
        return None
    q = (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return f"{q}%"


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=60))
def test_percent_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [expected_pct(n, d) for n, d in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=60))
def test_mean_matches_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(cents) / 100, k) for cents, k in pairs]
    df = spark.createDataFrame(rows, "s decimal(20,2), k long")
    got = [r[0] for r in df.select(rounded_mean("s", "k")).collect()]
    assert got == [(s / k).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s, k in rows]


def _digits_long(v: str) -> bool:
    return bool(re.fullmatch(r"[0-9]+", v)) and int(v) <= 2**63 - 1


def _real_date(v: str | None) -> bool:
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        return dt.date.fromisoformat(v).year >= 1
    except ValueError:
        return False


# Made-up feed values, including malformed ones, to exercise each rule.
IDS = st.sampled_from(["", " ", "42", " 42 ", "#7", "R-9", "007", "9223372036854775807", "9223372036854775808", "1.5"])
DATES = st.sampled_from(["2024-02-29", "2023-02-29", "2024-13-01", "31/12/2023", " 2024-01-05 ", "", "2024-1-5"])
TIMES = st.sampled_from(["00:00:00", "23:59:59", "24:00:00", "9:30", " 12:30:00 ", "12:60:00", ""])
AMOUNTS = st.sampled_from(["", "12", "12.5", "12.50", "12.505", "-3.10", "1,200.00", "Rs 50", "99999999.99",
                           "100000000", " 7.00 ", "abc", "-"])
TEXT = st.one_of(st.none(), st.text(max_size=3), st.sampled_from(["x" * 255, "x" * 256, "y" * 20, "y" * 21, ""]))


def _key(row):
    """Python ordering of versions: arrival, file, line, then values with nulls lowest."""
    return tuple((v is not None, v) for v in (row[1], row[2], row[3], *row[4:]))
