"""The order table in buckets: same result as the merge by month, and no shuffle of stored rows."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

import pytest

from revlens import jobs
from revlens.plans import bucketed
from revlens.plans.bucketed import BucketedOrders
from revlens.sources.tables import read_orders


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="buckets-")


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_job_equals_the_merge_by_month(spark, sf001):
    found = jobs.merge_bucketed_orders(spark, sf001)
    expected = rows(jobs.refresh_orders_from_feed(spark, sf001))
    assert rows(found) == expected
    assert rows(jobs.merge_bucketed_orders(spark, sf001)) == expected
    assert rows(found) == expected  # The result of the first run is still whole.


def test_only_incoming_rows_are_shuffled(spark, sf001, root):
    orders = read_orders(spark, sf001)
    table = BucketedOrders(spark, root, 4)
    table.merge(orders)
    plan = table.merged(orders.limit(100))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    stored = next(k for k, line in enumerate(lines) if "Bucketed: true" in line)
    join = next(k for k, line in enumerate(lines) if "SortMergeJoin" in line)
    assert not any(re.search(r"\bExchange\b", line) for line in lines[:stored]), plan
    assert join < stored


def test_another_session_finds_the_buckets(spark, sf0001, root):
    orders = read_orders(spark, sf0001)
    BucketedOrders(spark, root, 4).merge(orders)
    table = BucketedOrders(spark, root, 4)
    expected = rows(table.table())
    for t in spark.catalog.listTables():
        if t.name.startswith("bucketed_orders_"):
            spark.sql(f"DROP TABLE {t.name}")  # External tables: the files stay.
    table.merge(orders.limit(10))
    assert rows(table.table()) == expected == rows(BucketedOrders(spark, root, 4).table())
    assert "Bucketed: true" in table.merged(orders)._jdf.queryExecution().executedPlan().toString()


def test_buckets_double_as_orders_grow(spark, sf0001, root, monkeypatch):
    orders = read_orders(spark, sf0001).dropDuplicates(["order_id"])
    first, rest = orders.filter("order_id < 'ORD-10500'"), orders.filter("order_id >= 'ORD-10500'")
    bucketed.merge_into_buckets(first, first.limit(0), root, 2)
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", orders.count() // 8 + 1)
    both = bucketed.merge_into_buckets(rest, rest.limit(0), root, 2)
    again = bucketed.merge_into_buckets(orders, orders.limit(0), root, 2)
    assert rows(both) == rows(again) == rows(orders.select(both.columns))
    assert rows(BucketedOrders(spark, root, 8).table().drop("line_no")) == rows(again)


def test_empty_tables(spark, sf0001, root):
    none = read_orders(spark, sf0001).limit(0)
    table = BucketedOrders(spark, root, 2)
    table.merge(none)
    table.merge(none)
    assert table.table().count() == 0
