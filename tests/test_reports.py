"""The SQL-suite analyses against independent DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from revlens import jobs
from revlens.operators import reports

from .oracle import compare

CASES = [
    ("yearly_summary", reports.YEARLY_SUMMARY_SQL),
    ("monthly_trend", reports.MONTHLY_TREND_SQL),
    ("quarterly_revenue", reports.QUARTERLY_REVENUE_SQL),
    ("quarterly_yoy", reports.QUARTERLY_YOY_SQL),
    ("region_revenue_share", reports.REGION_REVENUE_SHARE_SQL),
    ("top_products", reports.TOP_PRODUCTS_SQL),
    ("category_breakdown", reports.CATEGORY_BREAKDOWN_SQL),
    ("rep_performance", reports.REP_PERFORMANCE_SQL),
    ("rep_quarterly_trend", reports.REP_QUARTERLY_TREND_SQL),
    ("channel_performance", reports.CHANNEL_PERFORMANCE_SQL),
    ("channel_category_crosstab", reports.CHANNEL_CATEGORY_CROSSTAB_SQL),
    ("status_funnel", reports.STATUS_FUNNEL_SQL),
    ("shipping_by_channel", reports.SHIPPING_BY_CHANNEL_SQL),
    ("high_value_orders", reports.HIGH_VALUE_ORDERS_SQL),
    ("discount_tier_impact", reports.DISCOUNT_TIER_IMPACT_SQL),
    ("cumulative_monthly_revenue", reports.CUMULATIVE_MONTHLY_REVENUE_SQL),
    ("rep_rank_by_year", reports.REP_RANK_BY_YEAR_SQL),
    ("mom_growth", reports.MOM_GROWTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, sql):
    compare(getattr(jobs, name)(spark, sf001), sql, sf001)
