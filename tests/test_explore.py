"""Exploration, growth and headline results against DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from revlens import jobs
from revlens.operators import explore, growth, kpis

from .oracle import compare, duck

CASES = [
    ("category_share", explore.CATEGORY_SHARE_SQL),
    ("dimension_summaries", explore.DIMENSION_SUMMARIES_SQL),
    ("status_value_counts", explore.STATUS_VALUE_COUNTS_SQL),
    ("quarter_year_pivot", explore.QUARTER_YEAR_PIVOT_SQL),
    ("box_stats", explore.BOX_STATS_SQL),
    ("box_outliers", explore.BOX_OUTLIERS_SQL),
    ("rep_leaderboard", growth.REP_LEADERBOARD_SQL),
    ("yearly_growth", growth.YEARLY_GROWTH_SQL),
    ("growth_vs_base", growth.GROWTH_VS_BASE_SQL),
    ("percent_of_leader", growth.PERCENT_OF_LEADER_SQL),
    ("monthly_minmax_scale", growth.MONTHLY_MINMAX_SCALE_SQL),
    ("top_performers", growth.TOP_PERFORMERS_SQL),
    ("metric_leaders", growth.METRIC_LEADERS_SQL),
    ("dataset_profile", kpis.DATASET_PROFILE_SQL),
    ("executive_kpis", kpis.EXECUTIVE_KPIS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, sql):
    compare(getattr(jobs, name)(spark, sf001), sql, sf001)


def test_approx_box_stats_rank_error(spark, sf001):
    """Each approximate quartile is a group value within 1 % rank error of its target."""
    got = {r["category"]: r for r in jobs.approx_box_stats(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        "SELECT category, net_revenue FROM order_facts "
        "WHERE status = 'Completed' AND net_revenue IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for cat, v in rows:
        groups.setdefault(cat, []).append(v)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        n = len(values)
        row = got[cat]
        assert row["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = row[name]
            assert v in set(values)
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n
        assert row["q1"] <= row["median"] <= row["q3"]


def test_approx_distinct_orders_within_two_percent(spark, sf001):
    got = {r["month"]: (r["rows"], r["distinct_orders"]) for r in jobs.approx_distinct_orders(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT strftime(order_date, '%Y-%m'), count(*), count(DISTINCT order_id) FROM order_facts GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, rows, distinct in exact:
        assert got[month][0] == rows
        assert abs(got[month][1] - distinct) <= 0.02 * distinct


def test_formatted_kpis_text(spark, sf001):
    row = jobs.formatted_kpis(spark, sf001).collect()[0]
    kpi = jobs.executive_kpis(spark, sf001).collect()[0]
    assert row["revenue_text"].startswith("$") and row["revenue_text"].endswith("M")
    assert row["orders_text"] == f"{kpi['completed_orders']:,}"
    assert row["margin_text"] == f"{kpi['avg_margin_pct']:.1f}%"
    assert row["top_region"] == kpi["top_region"] and row["top_rep"] == kpi["top_rep"]


def test_box_stats_on_many_distinct_values(spark, sf001):
    from revlens.sources.tables import read_orders

    got = explore.box_stats(read_orders(spark, sf001), value="net_revenue", scale=2)
    sql = """
    WITH v AS (SELECT CAST(category AS VARCHAR) AS grp, CAST(net_revenue * 100 AS DOUBLE) AS w
               FROM order_facts WHERE status = 'Completed' AND net_revenue IS NOT NULL),
    s AS (SELECT grp, count(*) AS n, quantile_cont(w, 0.25) AS a, quantile_cont(w, 0.5) AS b,
                 quantile_cont(w, 0.75) AS c FROM v GROUP BY grp)
    SELECT s.grp, s.n, a / 100.0, b / 100.0, c / 100.0,
           min(CASE WHEN w >= a - 1.5 * (c - a) THEN w END) / 100.0,
           max(CASE WHEN w <= c + 1.5 * (c - a) THEN w END) / 100.0,
           b / 100.0 - 1.57 * ((c - a) / 100.0) / sqrt(s.n), b / 100.0 + 1.57 * ((c - a) / 100.0) / sqrt(s.n)
    FROM s JOIN v ON s.grp IS NOT DISTINCT FROM v.grp GROUP BY s.grp, s.n, a, b, c
    """
    compare(got, sql, sf001)
