"""Feed typing, feed merge, table sinks, CSV round trips and the generator."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import refresh, tables
from revlens.schema import FEED_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from revlens.sources import feed
from revlens.sources.tables import read_channel_terms, read_feed, read_orders, read_product_catalog
from revlens.sources.tables import read_rep_roster, read_territories

GOOD = {
    "order_id": "ORD-100", "order_date": "2025-01-02", "ship_date": "2025-01-05", "region": "Boreal",
    "country": "Kaan", "sales_rep": "Anan Satha", "category": "Devices", "product": "Suka Link 410",
    "channel": "Web", "quantity": "3", "unit_price": "19.99", "discount": "0.125", "gross_revenue": "59.97",
    "net_revenue": "52.47", "cogs": "20.99", "profit": "31.48", "profit_margin": "0.6000",
    "status": "Completed", "days_to_ship": "3",
}

# Each case changes one field of a good line; these lines are made up for the test.
CASES = [
    ({}, True),
    ({"order_id": " ord-7 "}, True),
    ({"order_id": "ORDER-7"}, False),
    ({"order_date": "02/01/2025"}, False),
    ({"order_date": "2025/01/02"}, False),
    ({"order_date": "TBD"}, False),
    ({"order_date": "0000-00-00"}, False),
    ({"order_date": "2025-02-30"}, False),
    ({"ship_date": "N/A"}, True),
    ({"ship_date": "2025-13-01"}, False),
    ({"region": "  "}, False),
    ({"status": "NULL"}, False),
    ({"country": ""}, True),
    ({"quantity": "7.0"}, False),
    ({"quantity": "-2"}, False),
    ({"quantity": "0"}, False),
    ({"unit_price": "1,234.50"}, False),
    ({"unit_price": "$19.99"}, False),
    ({"unit_price": "-1.00"}, False),
    ({"unit_price": "19.999"}, False),
    ({"discount": "8.5%"}, False),
    ({"discount": "0"}, True),
    ({"discount": ""}, True),
    ({"discount": "0.1234"}, False),
    ({"profit_margin": "123456.1"}, False),
    ({"profit_margin": "12345.1"}, True),
    ({"days_to_ship": "x"}, False),
    ({"product": 'Edge 90, "Pro" – Ünïcode'}, True),
    ({"order_id": "\tORD-7\n", "region": "Boreal\r\n", "quantity": "7\n", "order_date": "2025-01-02\n"}, True),
    ({"order_id": "ORD-7\n8"}, False),
    ({"quantity": "7\n8"}, False),
    ({"region": "\t"}, False),
]


def feed_rows(spark, cases):
    rows = []
    for i, (change, _) in enumerate(cases):
        line = dict(GOOD, **change)
        rows.append(("orders_20250102_src001.csv", i + 2, dt.datetime(2025, 1, 2, 8), *[line[c] for c in ORDER_COLUMNS]))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_feed_rules(spark):
    parsed = feed.parse_feed(feed_rows(spark, CASES)).orderBy("line_no").collect()
    for (change, ok), row in zip(CASES, parsed):
        assert (row["reason"] is None) == ok, (change, row["reason"])
    first = parsed[0]
    assert first["unit_price"] == Decimal("19.99") and first["discount"] == Decimal("0.125")
    assert parsed[1]["order_id"] == parsed[-4]["order_id"] == "ORD-7"
    assert parsed[21]["discount"] == Decimal("0.000") and parsed[22]["discount"] == Decimal("0.000")
    assert parsed[27]["product"] == 'Edge 90, "Pro" – Ünïcode'


def test_load_splits_every_feed_row(spark, sf001):
    typed = jobs.load_order_feed(spark, sf001)
    path = jobs.current_output(spark, sf001, "order_feed_load")
    quarantined = feed.read_quarantine(spark, path)
    total = read_feed(spark, sf001).count()
    assert typed.count() + quarantined.count() == total
    assert quarantined.filter(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    assert typed.schema.names == ORDER_COLUMNS + ["file_name", "line_no", "loaded_at"]
    report = jobs.feed_load_report(spark, sf001).agg(F.sum("lines"), F.sum("valid_lines")).first()
    assert report[0] == total and report[1] == typed.count()


def test_refresh_is_idempotent_and_resumable(spark, sf001):
    orders = read_orders(spark, sf001)
    all_feed = read_feed(spark, sf001)
    loads = [r[0] for r in all_feed.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    cut = loads[len(loads) // 2]
    early = all_feed.filter(F.col("loaded_at") < cut)

    one_shot = refresh.refresh_orders_from_feed(orders, all_feed, tempfile.mkdtemp(prefix="refresh-a-"))
    state_dir = tempfile.mkdtemp(prefix="refresh-b-")
    refresh.refresh_orders_from_feed(orders, early, state_dir)
    # A stop after installing the next run's months but before recording its loads.
    state = refresh.OrderTableState(spark, state_dir)
    pending = state.pending_loads(all_feed)
    state.merge(all_feed, pending, state.last_run() + 1)
    resumed = refresh.refresh_orders_from_feed(orders, all_feed, state_dir)
    again = refresh.refresh_orders_from_feed(orders, all_feed, state_dir)

    assert one_shot.exceptAll(resumed).count() == 0 and resumed.exceptAll(one_shot).count() == 0
    assert again.exceptAll(resumed).count() == 0 and resumed.count() == again.count()
    log = refresh.applied_loads(spark, state_dir)
    assert log.count() == all_feed.select("file_name", "loaded_at").distinct().count()
    assert {r[0] for r in log.select("version").distinct().collect()} == {1, 2}
    assert resumed.select("order_id").distinct().count() == resumed.count()
    distinct_ids = orders.select("order_id").union(feed.valid_rows(feed.parse_feed(all_feed)).select("order_id"))
    assert resumed.count() == distinct_ids.distinct().count()
    # The result equals reducing every candidate at once.
    candidates = orders.select(*ORDER_COLUMNS, "loaded_at").withColumn("line_no", F.lit(0).cast("bigint")).unionByName(
        feed.valid_rows(feed.parse_feed(all_feed)).drop("file_name"))
    expected = refresh.merge_candidates(candidates.limit(0), candidates).select(*ORDER_COLUMNS, "loaded_at")
    assert expected.exceptAll(resumed).count() == 0 and resumed.exceptAll(expected).count() == 0


def test_first_refresh_writes_the_table_once(spark, sf0001):
    orders, drops = read_orders(spark, sf0001), read_feed(spark, sf0001)
    state_dir = tempfile.mkdtemp(prefix="refresh-first-")
    refresh.refresh_orders_from_feed(orders, drops, state_dir)
    assert len([f for f in os.listdir(f"{state_dir}/table") if f.startswith("attempt=")]) == 1


def test_refresh_moves_an_order_between_months(spark):
    from revlens.schema import ORDER_SCHEMA

    # Made-up rows: one order restated with a new order date in another month.
    base = ("ORD-1", dt.date(2024, 1, 5), None, "R", "C", "S", "K", "P", "Web", 1, Decimal("1.00"), Decimal("0"),
            Decimal("1.00"), Decimal("1.00"), Decimal("0.50"), Decimal("0.50"), Decimal("0.5000"), "Pending", 1,
            dt.datetime(2024, 1, 6))
    orders = spark.createDataFrame([base], ORDER_SCHEMA)
    line = dict(GOOD, order_id="ORD-1", order_date="2024-03-01", status="Completed")
    drop = spark.createDataFrame(
        [("orders_20250102_src001.csv", 2, dt.datetime(2025, 1, 2, 8), *[line[c] for c in ORDER_COLUMNS])], FEED_SCHEMA)
    state_dir = tempfile.mkdtemp(prefix="refresh-move-")
    out = refresh.refresh_orders_from_feed(orders, drop, state_dir).collect()
    assert [(r["order_id"], r["order_date"], r["status"]) for r in out] == [("ORD-1", dt.date(2024, 3, 1), "Completed")]


def test_replace_table_keeps_rows_and_nulls(spark, sf0001):
    orders = read_orders(spark, sf0001)
    root = tempfile.mkdtemp(prefix="tables-")
    first = tables.replace_orders_table(orders, "orders_replace_test", root)
    second = tables.replace_orders_table(orders, "orders_replace_test", root)
    assert second.exceptAll(orders).count() == 0 and orders.exceptAll(second).count() == 0
    assert first.count() == orders.count()
    assert second.filter(F.col("discount").isNull()).count() == orders.filter(F.col("discount").isNull()).count()


def test_partitioned_layout(spark, sf0001):
    orders = read_orders(spark, sf0001)
    path = tempfile.mkdtemp(prefix="parts-") + "/orders"
    back = tables.write_partitioned_orders(orders, path)
    expected = orders.withColumn("order_year", F.year("order_date"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert any(name.startswith("status=") for name in os.listdir(path))
    picked = tables.read_partitioned_orders(spark, path).filter("status = 'Completed' AND order_year = 2023")
    assert picked.count() == expected.filter("status = 'Completed' AND order_year = 2023").count()
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "status" in plan


def test_order_schema_is_not_mutated():
    assert len(ORDER_SCHEMA.fields) == 20


def test_feed_jobs_match_duckdb(spark, sf001):
    from .oracle import compare

    compare(jobs.load_order_feed(spark, sf001), feed.LOAD_ORDER_FEED_SQL, sf001)
    compare(jobs.feed_load_report(spark, sf001), feed.FEED_LOAD_REPORT_SQL, sf001)
    compare(jobs.feed_reloads(spark, sf001), feed.FEED_RELOADS_SQL, sf001)


def test_failed_replacement_keeps_old_contents(spark, sf0001):
    import pytest

    orders = read_orders(spark, sf0001)
    root = tempfile.mkdtemp(prefix="tables-fail-")
    tables.replace_orders_table(orders, "orders_atomic_test", root)
    # A replacement whose computation fails while writing (division by zero under ANSI mode).
    broken = orders.withColumn("quantity", (F.col("quantity") / F.lit(0)).cast("int"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        tables.replace_orders_table(broken, "orders_atomic_test", root)
    back = spark.table("orders_atomic_test")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_partitioned_rewrite_replaces_earlier_output(spark, sf0001):
    orders = read_orders(spark, sf0001)
    path = tempfile.mkdtemp(prefix="parts-again-") + "/orders"
    tables.write_partitioned_orders(orders, path)
    only_2023 = orders.filter(F.year("order_date") == 2023)
    back = tables.write_partitioned_orders(only_2023, path)
    expected = only_2023.withColumn("order_year", F.year("order_date"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_refresh_takes_new_order_rows_and_ignores_unfinished_attempts(spark, sf0001):
    orders = read_orders(spark, sf0001)
    no_feed = read_feed(spark, sf0001).limit(0)
    older = orders.filter(F.col("loaded_at") < dt.datetime(2024, 1, 1))
    state_dir = tempfile.mkdtemp(prefix="refresh-new-")
    refresh.refresh_orders_from_feed(older, no_feed, state_dir)
    # An attempt that was stopped while it wrote its files never entered the log of months.
    state = refresh.OrderTableState(spark, state_dir)
    state.table().limit(5).write.partitionBy(refresh.PARTITION).parquet(f"{state.months.path}/attempt=9999999999-stopped")
    out = refresh.refresh_orders_from_feed(orders, no_feed, state_dir)
    at_once = refresh.refresh_orders_from_feed(orders, no_feed, tempfile.mkdtemp(prefix="refresh-once-"))
    assert out.count() == orders.select("order_id").distinct().count()
    assert out.exceptAll(at_once).count() == 0 and at_once.exceptAll(out).count() == 0


def test_partitioned_orders_tell_empty_from_null_status(spark, sf0001):
    rows = read_orders(spark, sf0001).limit(6)
    status = F.when(F.col("quantity") % 2 == 0, "").otherwise(F.lit(None).cast("string"))
    orders = spark.createDataFrame(rows.withColumn("status", status).collect(), rows.schema)
    back = tables.write_partitioned_orders(orders, tempfile.mkdtemp(prefix="parts-empty-") + "/orders").drop("order_year")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
