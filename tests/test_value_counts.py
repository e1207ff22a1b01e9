"""Box plots from stored counts, against those of the order rows."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import explore
from revlens.operators.filters import SLICE_EXAMPLE, slice_orders
from revlens.plans.monthly_rollup import order_changes
from revlens.plans.value_counts import SOURCE_COLUMNS, MarginCounts, updated_box_stats
from revlens.session import written

from .oracle import assert_same_rows

SELECTIONS = [{}, SLICE_EXAMPLE, {"quarters": [4], "category": ["Devices", "Advisory"]}, {"sales_rep": ["House Account"], "years": [2022]}, {"region": ["nowhere"]}]


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="counts-")


@pytest.mark.parametrize("by", ["category", "region"])
def test_any_selection_equals_the_row_level_result(spark, sf001, root, by):
    orders = jobs.completed_orders(spark, sf001)
    counts = MarginCounts(spark, root)
    counts.build(orders)
    for chosen in SELECTIONS:
        expected = explore.box_stats(slice_orders(orders, chosen), by=by)
        assert_same_rows(counts.box_stats(chosen, by).collect(), expected.collect())


def test_counts_follow_changed_orders(spark, sf0001, root):
    before = jobs.deduplicate_orders(spark, sf0001)
    may = F.col("order_date").between("2023-05-01", "2023-05-31")
    after = before.withColumn("profit_margin", F.when(may, F.lit("0.1234").cast("decimal(9,4)")).otherwise(F.col("profit_margin")))
    after = after.withColumn("status", F.when(may & (F.col("region") == "Boreal"), "Returned").otherwise(F.col("status")))
    counts = MarginCounts(spark, root)
    counts.build(before)
    counts.apply(order_changes(before, after, before, SOURCE_COLUMNS))
    assert_same_rows(counts.box_stats().collect(), explore.box_stats(after).collect())
    latest = max(glob.glob(f"{root}/table/attempt=*"))
    assert [p.rsplit("/", 1)[1] for p in glob.glob(f"{latest}/month=*")] == ["month=2023-05"]


def test_orders_before_the_change_are_computed_once(spark, sf0001, root):
    orders = written(jobs.deduplicate_orders(spark, sf0001))
    computed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        computed.add(1)
        return True

    updated_box_stats(orders.filter(seen("order_id")), orders, orders.limit(5), root).collect()
    assert computed.value == orders.count()


def test_job_equals_box_plots_of_the_merged_orders(spark, sf001):
    found = jobs.sliced_box_stats(spark, sf001)
    merged = jobs.refresh_orders_from_feed(spark, sf001)
    assert_same_rows(found.collect(), explore.box_stats(slice_orders(merged, SLICE_EXAMPLE)).collect())
