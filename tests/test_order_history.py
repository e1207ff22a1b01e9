"""The conformed order table, status history, restated revenue, quarantine reasons and the full refresh."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revlens import jobs
from revlens.operators import history, quality
from revlens.plans import conform, refresh, report_refresh
from revlens.schema import FEED_SCHEMA, ORDER_SCHEMA, TYPED_FEED_SCHEMA
from revlens.sources import feed, tables

from .oracle import compare

CASES = [
    ("conform_orders", conform.CONFORM_ORDERS_SQL),
    ("order_status_history", history.ORDER_STATUS_HISTORY_SQL),
    ("feed_quarantine", feed.FEED_QUARANTINE_SQL),
    ("revenue_restatement", history.REVENUE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, sql):
    compare(getattr(jobs, name)(spark, sf001), sql, sf001)


def rows(spark, schema, *values):
    """A table of made-up rows; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 5, n)


def test_conformed_table_keeps_its_declared_rules(spark, sf001):
    table = jobs.conform_orders(spark, sf001)
    assert {r["violations"] for r in quality.constraint_violations(table).collect()} == {0}
    readers = (tables.read_territories, tables.read_product_catalog, tables.read_channel_terms, tables.read_rep_roster)
    domain = [read(spark, sf001) for read in readers]
    again = conform.conformed_orders(table, *domain)
    assert again.exceptAll(table).count() == 0 and table.exceptAll(again).count() == 0


def test_names_take_the_known_spelling(spark):
    names = spark.createDataFrame([("Boreal",), ("NOVA",), ("Nova",)], "region string")
    orders = spark.createDataFrame([("boreal",), ("\tBoreal ",), ("Nova",), ("nova",), ("Elsewhere ",), (None,)], "region string")
    got = [r[0] for r in conform.with_known_spelling(orders, "region", names).collect()]
    assert sorted(got, key=str) == ["Boreal", "Boreal", "Elsewhere ", "NOVA", None, "Nova"]


def test_statuses_that_differ_in_case_form_one_span(spark):
    orders = rows(spark, ORDER_SCHEMA, {"order_id": "A", "status": "Pending", "loaded_at": day(1)}, {"order_id": "B", "loaded_at": day(1)})
    lines = rows(
        spark,
        TYPED_FEED_SCHEMA,
        *[{"order_id": "A", "status": s, "loaded_at": day(n), "line_no": 2} for n, s in ((2, "Completed "), (3, "COMPLETED"), (4, "Returned"))],
        {"order_id": "A", "status": "Pending", "loaded_at": day(4), "line_no": 1},
    )
    got = sorted(tuple(r) for r in history.order_status_history(orders.union(orders), lines).collect())
    assert got == [
        ("A", "Completed", day(2), day(4), False),
        ("A", "Pending", day(1), day(2), False),
        ("A", "Returned", day(4), None, True),
        ("B", None, day(1), None, True),
    ]


def test_restated_and_new_revenue_are_told_apart(spark):
    may = dt.date(2024, 5, 1)
    orders = rows(spark, ORDER_SCHEMA, {"order_id": "A", "status": "Completed", "net_revenue": Decimal(100), "order_date": may, "loaded_at": day(1)})
    lines = rows(
        spark,
        TYPED_FEED_SCHEMA,
        {"order_id": "A", "status": "Returned", "net_revenue": Decimal(100), "order_date": may, "loaded_at": day(2), "line_no": 2},
        {"order_id": "B", "status": "Completed", "net_revenue": Decimal(30), "order_date": may, "loaded_at": day(2), "line_no": 3},
        {"order_id": "C", "status": "Completed", "loaded_at": day(2), "line_no": 4},
    )
    got = {r["month"]: tuple(r)[1:] for r in history.revenue_restatement(orders, lines).collect()}
    assert got == {"2024-05": (1, 1, 100, 30, 30, -100), None: (0, 1, 0, 0, 0, 0)}


def test_reasons_name_every_field_at_fault(spark):
    good = {
        "file_name": "f", "line_no": 2, "loaded_at": day(1), "order_id": "ord-1", "order_date": "2024-05-01", "region": "Boreal",
        "sales_rep": "R", "category": "C", "product": "P", "channel": "Web", "quantity": "1", "unit_price": "2.50", "status": "Completed",
    }
    bad = good | {"order_date": "TBD", "region": " ", "quantity": "-2"}
    worse = good | {"order_id": "N/A", "quantity": "7.0", "profit": "x", "status": None}
    lines = rows(spark, FEED_SCHEMA, good, bad, worse)
    got = feed.quarantine_rows(feed.parse_feed(lines)).collect()
    assert sorted(r["reason"] for r in got) == [
        "order_date invalid; region missing; quantity invalid",
        "order_id missing; quantity invalid; profit invalid; status missing",
    ]
    assert {r["region"] for r in got} == {" ", "Boreal"}


def test_full_refresh_writes_the_same_results_again(spark, sf0001, tmp_path):
    orders, drops = tables.read_orders(spark, sf0001), tables.read_feed(spark, sf0001)
    run = lambda: report_refresh.refresh_all_reports(orders, drops, str(tmp_path / "state"), str(tmp_path / "out")).collect()
    first = run()
    assert len(first) == 27 and sorted(first) == sorted(run())
    assert {r["report"] for r in first} == {"catalog", "workbook", "charts", "dashboard"}
    merged = refresh.OrderTableState(spark, str(tmp_path / "state")).table()
    written = spark.read.parquet(str(tmp_path / "out" / "charts" / "status_counts"))
    assert written.agg({"count": "sum"}).first()[0] == merged.count()
