"""Invariants across results: totals agree, running sums end at the total, layouts change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import explore, measures, reports, time_measures
from revlens.sources.tables import read_orders


def test_group_totals_equal_the_grand_total(spark, sf001):
    orders = read_orders(spark, sf001)
    total = orders.filter("status = 'Completed'").agg(F.sum("net_revenue")).first()[0]
    per_dim = explore.dimension_summaries(orders).groupBy("dimension").agg(F.sum("revenue").alias("r")).collect()
    assert all(r["r"] == total for r in per_dim) and len(per_dim) == 5
    assert reports.category_breakdown(orders).agg(F.sum("revenue")).first()[0] == total


def test_running_sums_end_at_the_total(spark, sf001):
    orders = read_orders(spark, sf001)
    dated = orders.filter("status = 'Completed' AND order_date IS NOT NULL").agg(F.sum("net_revenue")).first()[0]
    last = time_measures.running_total_revenue(orders).orderBy(F.desc("period_start")).first()["running_total"]
    assert last == dated
    cumulative = reports.cumulative_monthly_revenue(orders).orderBy(F.desc("month")).first()["cumulative_revenue"]
    assert cumulative == dated


def test_december_ytd_equals_the_year(spark, sf001):
    orders = read_orders(spark, sf001)
    ytd = {r["period_start"].year: r["revenue_ytd"] for r in time_measures.revenue_to_date(orders).collect()
           if r["period_start"].month == 12}
    yearly = {int(r["period_start"].year): r["revenue"] for r in time_measures.running_total_revenue(orders, grain="year").collect()}
    assert ytd == yearly


def test_completed_plus_at_risk_is_every_known_status(spark, sf001):
    orders = read_orders(spark, sf001)
    row = measures.measure_table(orders, ("total_orders", "orders_at_risk"), by=()).first()
    known = orders.filter(F.col("status").isin("Completed", "Pending", "Cancelled", "Returned")).count()
    assert row["total_orders"] + row["orders_at_risk"] == known


def test_pivot_agrees_with_long_form(spark, sf001):
    orders = read_orders(spark, sf001)
    wide = {r["quarter"]: r for r in explore.quarter_year_pivot(orders).collect()}
    for r in reports.quarterly_revenue(orders).filter(F.col("year").isin("2022", "2023", "2024")).collect():
        assert wide[r["quarter"]][r["year"]] == float(r["revenue"]) / 1e6


def test_repartitioning_changes_nothing(spark, sf001):
    orders = read_orders(spark, sf001)
    shuffled = orders.repartition(13, "order_id")
    for fn in (reports.yearly_summary, reports.rep_performance, explore.box_stats, reports.discount_tier_impact):
        a, b = fn(orders), fn(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_calendar_covers_every_order_date(spark, sf001):
    from revlens.operators.dimensions import calendar_dimension

    orders = read_orders(spark, sf001)
    cal = calendar_dimension(orders)
    missing = orders.filter(F.col("order_date").isNotNull()).join(cal, orders["order_date"] == cal["date"], "left_anti")
    assert missing.count() == 0
    first = cal.agg(F.min("date")).first()[0]
    assert first.month == 1 and first.day == 1 and isinstance(first, dt.date)
