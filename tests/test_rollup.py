"""Results derived from the one-scan rollup equal their row-level counterparts."""

from __future__ import annotations

import os

import pytest

from revlens.operators import explore, growth, kpis, reports
from revlens.plans import rollup
from revlens.sources.tables import read_orders

from .oracle import assert_same_rows


def _same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], a.columns)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pair(request, spark, data_root):
    orders = read_orders(spark, os.path.join(data_root, request.param))
    return orders, rollup.order_rollup(orders).cache()


def test_summaries(pair):
    orders, r = pair
    dims = ("year", "region", "category", "sales_rep", "channel")
    _same(rollup.dimension_summaries(r, dims), explore.dimension_summaries(orders, dims))


def test_monthly_and_shares(pair):
    orders, r = pair
    _same(rollup.monthly_trend(r), reports.monthly_trend(orders))
    _same(rollup.category_share(r), explore.category_share(orders))
    _same(rollup.status_value_counts(r), explore.status_value_counts(orders))


def test_pivots(pair):
    orders, r = pair
    _same(rollup.quarter_year_pivot(r), explore.quarter_year_pivot(orders, years=None))
    _same(rollup.quarter_year_pivot(r, (2022, 2023, 2024)), explore.quarter_year_pivot(orders))
    _same(rollup.channel_category_pivot(r), explore.channel_category_pivot(orders))


def test_leaderboard_and_kpis(pair):
    orders, r = pair
    _same(rollup.rep_leaderboard(r), growth.rep_leaderboard(orders))
    _same(rollup.executive_kpis(r), kpis.executive_kpis(orders))


@pytest.mark.parametrize("name", sorted(rollup.SQL_SUITE_FROM_ROLLUP))
def test_sql_suite_from_rollup(pair, name):
    orders, r = pair
    _same(rollup.SQL_SUITE_FROM_ROLLUP[name](r), reports.SQL_SUITE[name](orders))


def test_written_suite_and_catalog(spark, sf001):
    import tempfile

    from revlens.plans import exports

    orders = read_orders(spark, sf001)
    out = tempfile.mkdtemp(prefix="suite-")
    counts = {r["name"]: r["row_count"] for r in exports.sql_analysis_suite(orders, out).collect()}
    for name, fn in reports.SQL_SUITE.items():
        expected = fn(orders)
        _same(spark.read.parquet(f"{out}/{name}"), expected)
        assert counts[name] == expected.count()
    catalog = {r["name"]: r["row_count"] for r in exports.export_query_catalog(orders, tempfile.mkdtemp()).collect()}
    assert catalog["01_revenue_by_year"] == counts["Q1"] and catalog["04_top10_products"] == counts["Q5"]
    above = orders.filter("net_revenue > 50000").count()
    assert catalog["10_high_value_orders"] == min(20, above)
