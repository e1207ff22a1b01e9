"""The published star: keys, and the orders joined back from it."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import dimensions
from revlens.plans import star_schema
from revlens.plans.conform import CONFORM_ORDERS_SQL

from .oracle import assert_same_rows, compare


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="star-")


def test_joining_the_tables_gives_the_conformed_orders(spark, sf001):
    facts = jobs.build_star_schema(spark, sf001)
    star = star_schema.read_star_schema(spark, jobs.output_dir(spark, sf001, "star_schema"))
    assert facts.columns == star_schema.FACT_COLUMNS
    compare(star_schema.joined_orders(star), CONFORM_ORDERS_SQL, sf001)


def test_keys_number_the_sorted_members(spark, sf0001, root):
    orders = jobs.deduplicate_orders(spark, sf0001).filter("order_date IS NOT NULL")
    star = star_schema.publish_star_schema(orders, root)
    by_text = lambda row: [(v is not None, (v or "").encode()) for v in row]
    for name, rows in {
        "region": dimensions.region_dimension(orders), "product": dimensions.product_dimension(orders), "rep": dimensions.rep_dimension(orders)
    }.items():
        found = sorted(tuple(r) for r in star[name].collect())
        assert found == [(k, *row) for k, row in enumerate(sorted(map(tuple, rows.collect()), key=by_text), 1)]
    assert_same_rows(star["calendar"].drop("date_key").collect(), dimensions.calendar_dimension(orders).collect())
    assert star["calendar"].filter("date = '2024-01-31'").first()["date_key"] == 20240131
    assert orders.filter("region IS NULL OR country IS NULL OR product IS NULL").count() > 0
    assert Counter(map(tuple, star_schema.joined_orders(star).collect())) == Counter(map(tuple, orders.collect()))


def test_numbers_go_on_across_ranges(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("a"))
        found = star_schema.numbered(rows, ["a"], "key")
        assert found.select(F.count_distinct("key"), F.max("key"), F.max(F.abs(F.col("key") - F.col("a") - 1))).first() == (1000, 1000, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_half_a_star_is_not_seen_and_no_orders_give_empty_tables(spark, sf0001, root, monkeypatch):
    orders = jobs.deduplicate_orders(spark, sf0001).filter("order_date IS NOT NULL")
    with pytest.raises(FileNotFoundError):
        star_schema.read_star_schema(spark, root)
    count = star_schema.publish_star_schema(orders, root)["orders"].count()

    def fail(*_):
        raise RuntimeError("stopped half-way")

    with monkeypatch.context() as patch:
        patch.setattr(star_schema.dimensions, "rep_dimension", fail)
        with pytest.raises(RuntimeError):
            star_schema.publish_star_schema(orders.limit(3), root)
    assert star_schema.read_star_schema(spark, root)["orders"].count() == count == orders.count()
    assert all(t.count() == 0 for t in star_schema.publish_star_schema(orders.limit(0), root).values())
