"""Hand-computed cases: boundaries, gaps, ties, zeros, NULLs and empty input.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revlens.operators import explore, growth, kpis, measures, reports, time_measures
from revlens.schema import ORDER_SCHEMA


def order(spark_rows, **kw):
    base = dict(
        order_id="ORD-1", order_date=dt.date(2024, 1, 15), ship_date=None, region="Boreal", country="X",
        sales_rep="A", category="Devices", product="P", channel="Web", quantity=1, unit_price=Decimal("1.00"),
        discount=Decimal("0.000"), gross_revenue=Decimal("1.00"), net_revenue=Decimal("1.00"), cogs=Decimal("0.00"),
        profit=Decimal("1.00"), profit_margin=Decimal("1.0000"), status="Completed", days_to_ship=1,
        loaded_at=dt.datetime(2025, 1, 1),
    )
    base.update(kw)
    spark_rows.append(tuple(base[f.name] for f in ORDER_SCHEMA.fields))


def frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_two_margins(spark):
    rows = []
    order(rows, order_id="a", net_revenue=Decimal("100"), profit=Decimal("50"), profit_margin=Decimal("0.5"))
    order(rows, order_id="b", net_revenue=Decimal("900"), profit=Decimal("90"), profit_margin=Decimal("0.1"))
    df = frame(spark, rows)
    assert reports.category_breakdown(df).first()["avg_margin_pct"] == 30.0
    summary = {r["dimension"]: r for r in explore.dimension_summaries(df).collect()}
    assert summary["category"]["margin_pct"] == 14.0


def test_half_cent_order_value(spark):
    rows = []
    order(rows, order_id="a", net_revenue=Decimal("1.00"))
    order(rows, order_id="b", net_revenue=Decimal("1.01"))
    assert reports.rep_performance(frame(spark, rows)).first()["avg_order_value"] == Decimal("1.01")


def test_tier_edges(spark):
    rows = []
    for i, d in enumerate(["0", "0.001", "0.05", "0.051", "0.10", "0.101", "0.20", "0.201", None]):
        order(rows, order_id=f"o{i}", discount=None if d is None else Decimal(d))
    counts = {r["discount_tier"]: r["orders"] for r in reports.discount_tier_impact(frame(spark, rows)).collect()}
    assert counts == {reports.TIER_NONE: 1, reports.TIER_LOW: 2, reports.TIER_MID: 2, reports.TIER_HIGH: 2,
                      reports.TIER_TOP: 2}


def test_threshold_is_strict(spark):
    rows = []
    order(rows, order_id="a", net_revenue=Decimal("50000.00"))
    order(rows, order_id="b", net_revenue=Decimal("50000.01"), status="Cancelled")
    got = [r["order_id"] for r in reports.high_value_orders(frame(spark, rows)).collect()]
    assert got == ["b"]


def test_year_gap(spark):
    rows = []
    order(rows, order_id="a", order_date=dt.date(2022, 2, 1), net_revenue=Decimal("100"))
    order(rows, order_id="b", order_date=dt.date(2024, 2, 1), net_revenue=Decimal("150"))
    df = frame(spark, rows)
    q = {(r["year"], r["quarter"]): r for r in reports.quarterly_yoy(df).collect()}
    assert q[("2024", 1)]["prev_year_revenue"] is None and q[("2024", 1)]["yoy_growth_pct"] is None
    m = {r["period_start"]: r for r in time_measures.revenue_yoy_growth(df, grain="quarter").collect()}
    assert m[dt.date(2024, 1, 1)]["revenue_yoy_growth_pct"] == 0.0
    y = {r["year"]: r["yoy_pct"] for r in growth.yearly_growth(df).collect()}
    assert y == {"2022": None, "2024": None}


def test_month_gap_growth(spark):
    rows = []
    for i, (month, rev) in enumerate([(1, "100"), (2, "200"), (4, "400")]):
        order(rows, order_id=f"o{i}", order_date=dt.date(2024, month, 10), net_revenue=Decimal(rev))
    g = {r["month"]: r for r in reports.mom_growth(frame(spark, rows)).collect()}
    assert g["2024-04"]["prev_month_revenue"] == Decimal("200") and g["2024-04"]["mom_growth_pct"] == 100.0
    assert g["2024-01"]["mom_growth_pct"] is None


def test_ties(spark):
    rows = []
    for i, (rep, rev) in enumerate([("A", "100"), ("B", "100"), ("C", "50")]):
        order(rows, order_id=f"o{i}", sales_rep=rep, net_revenue=Decimal(rev))
    df = frame(spark, rows)
    ranks = {r["sales_rep"]: r["rank_in_year"] for r in reports.rep_rank_by_year(df).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 2}
    board = {r["sales_rep"]: (r["position"], r["rank_label"]) for r in growth.rep_leaderboard(df).collect()}
    assert board == {"A": (1, "🥇 #1"), "B": (2, "🥈 #2"), "C": (3, "🥉 #3")}
    top = {r["dimension"]: r["member"] for r in growth.top_performers(df).collect()}
    assert top["sales_rep"] == "A"


def test_leaderboard_labels_after_three(spark):
    rows = []
    for i in range(5):
        order(rows, order_id=f"o{i}", sales_rep=f"R{i}", net_revenue=Decimal(100 - i))
    labels = {r["position"]: r["rank_label"] for r in growth.rep_leaderboard(frame(spark, rows)).collect()}
    assert labels[4] == " #4" and labels[5] == " #5"


def test_sparse_pivots(spark):
    rows = []
    order(rows, order_id="a", order_date=dt.date(2022, 2, 1), channel="Web", category="Devices")
    order(rows, order_id="b", order_date=dt.date(2023, 5, 1), channel="Store", category="Licenses")
    df = frame(spark, rows)
    q = {r["quarter"]: r for r in explore.quarter_year_pivot(df).collect()}
    assert q[1]["2022"] == 1e-6 and q[1]["2023"] is None and q[2]["2022"] is None
    c = {r["channel"]: r for r in explore.channel_category_pivot(df, ["Devices", "Licenses"]).collect()}
    assert c["Web"]["Licenses"] == 0.0 and c["Store"]["Licenses"] == 1e-6


def test_box_plot(spark):
    rows = []
    for i, v in enumerate([1, 2, 3, 4, 5, 100]):
        order(rows, order_id=f"o{i}", net_revenue=Decimal(v))
    df = frame(spark, rows)
    s = explore.box_stats(df, value="net_revenue", scale=2).first()
    assert (s["q1"], s["median"], s["q3"]) == (2.25, 3.5, 4.75)
    assert (s["whisker_low"], s["whisker_high"]) == (1.0, 5.0)
    out = explore.box_outliers(df, value="net_revenue", scale=2).collect()
    assert [(r["order_id"], r["value"]) for r in out] == [("o5", 100.0)]


def test_values_on_a_fence_are_not_outliers(spark):
    rows = []
    # q1 = 2, q3 = 4, iqr = 2: fences at -1 and 7.
    for i, v in enumerate([2, 2, 4, 4, 7, -1]):
        order(rows, order_id=f"o{i}", net_revenue=Decimal(v))
    df = frame(spark, rows)
    assert explore.box_outliers(df, value="net_revenue", scale=2).count() == 0


def test_empty_input(spark):
    df = frame(spark, [])
    assert reports.yearly_summary(df).count() == 0
    assert reports.monthly_trend(df).count() == 0
    core = measures.measure_table(df, ("total_orders", "avg_order_value", "win_rate_pct"), by=()).collect()
    assert [(r["total_orders"], r["avg_order_value"], r["win_rate_pct"]) for r in core] == [(0, 0.0, 0.0)]
    k = kpis.executive_kpis(df).first()
    assert k["total_records"] == 0 and k["avg_order_value"] is None and k["top_region"] is None
    assert [r["member"] for r in growth.top_performers(df).collect()] == [None, None, None]


def test_group_without_completed_rows_appears_in_measures(spark):
    rows = []
    order(rows, order_id="a", region="Boreal")
    order(rows, order_id="b", region="Austral", status="Pending")
    m = {r["region"]: r for r in measures.core_measures(frame(spark, rows)).collect()}
    assert m["Austral"]["total_orders"] == 0 and m["Austral"]["total_revenue"] is None
    assert m["Austral"]["avg_order_value"] == 0.0
    band = {r["product"]: r["margin_band"] for r in measures.profit_margin_band(frame(spark, rows)).collect()}
    assert band == {"P": measures.BAND_HIGH}


def test_null_status_and_spelling_variants(spark):
    rows = []
    for i, s in enumerate(["Completed", "completed", " Completed", None, "On Hold"]):
        order(rows, order_id=f"o{i}", status=s)
    df = frame(spark, rows)
    assert reports.yearly_summary(df).first()["total_orders"] == 1
    counts = {r["status"]: r["count"] for r in explore.status_value_counts(df).collect()}
    assert None not in counts and len(counts) == 4
    funnel = {r["status"]: r["order_count"] for r in reports.status_funnel(df).collect()}
    assert funnel[None] == 1 and sum(funnel.values()) == 5
