"""Dimensions, row filters and data-quality jobs against DuckDB statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revlens import jobs
from revlens.operators import dimensions, filters, quality

from .oracle import compare


def test_slice_example_and_intersection(spark, sf001):
    from revlens.sources.tables import read_orders

    orders = read_orders(spark, sf001)
    compare(filters.slice_orders(orders, filters.SLICE_EXAMPLE), filters.SLICE_EXAMPLE_SQL, sf001)
    twice = filters.slice_orders(filters.slice_orders(orders, region=["Boreal", "Orient"]), region=["Orient", "Central"])
    once = filters.slice_orders(orders, region=["Orient"])
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    assert filters.slice_orders(orders, region=[]).count() == orders.count()


def test_week_numbers(spark):
    cal = dimensions.calendar_dimension(start="2000-12-31", end="2000-12-31", spark=spark).collect()
    assert cal[0]["week_no"] == 54
    cal = {r["date"]: r for r in dimensions.calendar_dimension(start="2022-01-01", end="2024-12-31", spark=spark).collect()}
    assert len(cal) == 1096
    assert cal[dt.date(2022, 1, 1)]["week_no"] == 1
    assert cal[dt.date(2022, 1, 2)]["week_no"] == 2
    assert cal[dt.date(2024, 12, 31)]["week_no"] == 53
    assert cal[dt.date(2024, 2, 29)]["month_name"] == "Feb"
    assert cal[dt.date(2024, 2, 29)]["quarter"] == "Q1"


def test_deduplicate_is_idempotent(spark, sf001):
    once = jobs.deduplicate_orders(spark, sf001)
    twice = quality.deduplicate_orders(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_money_check_flags_rows_that_overflow_their_columns(spark):
    from revlens.schema import ORDER_SCHEMA

    # Made-up dirty rows: a product that overflows decimal(18,2) and a margin far beyond decimal(9,4).
    rows = [
        ("ORD-1", None, None, "R", "C", "S", "K", "P", "Web", 2_000_000_000, Decimal("9999999999.99"), None,
         Decimal("1.00"), Decimal("1.00"), Decimal("0.50"), Decimal("0.50"), Decimal("0.5000"), "Completed", 1,
         dt.datetime(2025, 1, 1)),
        ("ORD-2", None, None, "R", "C", "S", "K", "P", "Web", 1, Decimal("0.01"), Decimal("0"),
         Decimal("0.01"), Decimal("0.01"), Decimal("-5000.00"), Decimal("5000.01"), Decimal("0.5000"), "Completed", 1,
         dt.datetime(2025, 1, 1)),
    ]
    got = {(r["order_id"], r["rule"]) for r in quality.financial_consistency_check(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert ("ORD-1", "gross") in got and ("ORD-2", "margin") in got


@pytest.mark.parametrize("sortable", [0, 3, 1000])
def test_frequent_order_ids_keep_their_latest_row(spark, monkeypatch, sortable):
    monkeypatch.setattr(quality, "SORTABLE_ROWS", sortable)
    ids = ["ORD-1"] * 6 + ["ORD-2", "ORD-2", "ORD-3", None, None]
    rows = spark.createDataFrame([(k, i, None if i % 2 else "x") for i, k in enumerate(ids)], "order_id string, loaded_at int, status string")
    found = quality.latest_per_stored_order(rows, ["loaded_at"], ["order_id", "loaded_at", "status"]).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [("ORD-1", 5, None), ("ORD-2", 7, None), ("ORD-3", 8, "x"), (None, 10, "x")]
