"""The one-scan dashboard agrees with the row-level report functions, panel by panel."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from revlens.operators import explore, growth, kpis, measures, reports
from revlens.plans.dashboard import dashboard_snapshot
from revlens.sources.tables import read_orders


def _num(v):
    return float(v) if isinstance(v, Decimal) else v


def _expected(orders):
    exp = {}

    def add(panel, df, item, metrics, labels=()):
        for r in df.collect():
            key_item = None if item is None else (item(r) if callable(item) else r[item])
            key_item = None if key_item is None else str(key_item)
            for m in metrics:
                exp[(panel, key_item, m)] = ("v", None if r[m] is None else float(_num(r[m])))
            for m in labels:
                exp[(panel, key_item, m)] = ("t", None if r[m] is None else str(r[m]))

    add("kpis", kpis.executive_kpis(orders), None,
        ["total_records", "completed_orders", "total_revenue", "total_profit", "avg_margin_pct", "avg_order_value"],
        ["first_date", "last_date"])
    add("top_performers", growth.top_performers(orders), "dimension", ["revenue"], ["member"])
    add("win_rate", measures.risk_measures(orders, by=()), None, ["win_rate_pct", "orders_at_risk", "revenue_at_risk"])
    add("growth_vs_base", growth.growth_vs_base(orders), "year", ["revenue", "growth_pct"])
    add("yearly_growth", growth.yearly_growth(orders), "year", ["orders", "revenue", "profit", "yoy_pct"])
    add("monthly_trend", reports.monthly_trend(orders), "month", ["orders", "revenue", "profit"])
    add("monthly_scaled", growth.monthly_minmax_scale(orders), "month", ["scaled"])
    add("status_funnel", reports.status_funnel(orders), "status", ["order_count", "pct_of_total", "revenue_value"])
    add("percent_of_leader", growth.percent_of_leader(orders),
        lambda r: ":".join(x for x in (r["dimension"], r["member"]) if x is not None), ["revenue", "pct_of_leader"])
    add("category_share", explore.category_share(orders), "category", ["revenue", "share_pct"])
    add("leaderboard", growth.rep_leaderboard(orders), "sales_rep", ["position", "orders", "revenue", "profit"],
        ["rank_label"])
    add("channels", reports.channel_performance(orders), "channel",
        ["orders", "revenue", "avg_discount_pct", "avg_margin_pct", "avg_order_value"])
    return exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_matches_reports(spark, data_root, folder):
    orders = read_orders(spark, os.path.join(data_root, folder))
    got = {}
    for r in dashboard_snapshot(orders).collect():
        got[(r["panel"], r["item"], r["metric"])] = ("t", r["text"]) if r["value"] is None and r["text"] is not None \
            else ("v", r["value"]) if r["text"] is None else ("t", r["text"])
    exp = _expected(orders)
    assert set(got) == set(exp)
    for key, (kind, value) in exp.items():
        g = got[key][1]
        if kind == "v" and value is not None and g is not None:
            assert math.isclose(g, value, rel_tol=1e-12, abs_tol=1e-9), (key, g, value)
        else:
            assert g == value, (key, g, value)
