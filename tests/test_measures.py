"""Measures and time measures: DuckDB statements at sf0.01 and hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import explore, measures, time_measures
from revlens.schema import ORDER_SCHEMA

from .oracle import compare

CASES = [
    ("core_measures", measures.CORE_MEASURES_SQL),
    ("dimension_revenue_ranks", measures.DIMENSION_REVENUE_RANKS_SQL),
    ("revenue_share_of_total", measures.REVENUE_SHARE_OF_TOTAL_SQL),
    ("profit_margin_band", measures.PROFIT_MARGIN_BAND_SQL),
    ("risk_measures", measures.RISK_MEASURES_SQL),
    ("discount_vs_target", measures.DISCOUNT_VS_TARGET_SQL),
    ("rep_scorecard", measures.REP_SCORECARD_SQL),
    ("revenue_prior_year", time_measures.REVENUE_PRIOR_YEAR_SQL),
    ("revenue_yoy_growth", time_measures.REVENUE_YOY_GROWTH_SQL),
    ("revenue_to_date", time_measures.REVENUE_TO_DATE_SQL),
    ("running_total_revenue", time_measures.RUNNING_TOTAL_REVENUE_SQL),
    ("rolling_3m_revenue", time_measures.ROLLING_3M_REVENUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, sql):
    compare(getattr(jobs, name)(spark, sf001), sql, sf001)


def make_orders(spark, rows):
    """Orders built for a test: (order_date, sales_rep, net_revenue, status[, region]) tuples."""
    full = []
    for i, r in enumerate(rows):
        d, rep, net, status = r[:4]
        region = r[4] if len(r) > 4 else "Boreal"
        full.append((
            f"ORD-{i}", d, None, region, "X", rep, "Devices", "P", "Web", 1,
            Decimal(net), Decimal("0"), Decimal(net), Decimal(net), Decimal("0"), Decimal(net),
            Decimal("1"), status, 1, dt.datetime(2025, 1, 1),
        ))
    return spark.createDataFrame(full, ORDER_SCHEMA)


def by_start(df):
    return {r["period_start"]: r for r in df.collect()}


def test_month_gap(spark):
    o = make_orders(spark, [(dt.date(2024, 1, 5), "A", "100", "Completed"),
                            (dt.date(2024, 2, 5), "A", "200", "Completed"),
                            (dt.date(2024, 4, 5), "A", "400", "Completed")])
    run = by_start(time_measures.running_total_revenue(o))
    assert run[dt.date(2024, 3, 1)]["running_total"] == Decimal("300")
    roll = by_start(time_measures.rolling_3m_revenue(o))
    assert roll[dt.date(2024, 4, 1)]["rolling_3m"] == Decimal("600")
    assert len(run) == 12


def test_to_date_resets(spark):
    o = make_orders(spark, [(dt.date(2023, 12, 31), "A", "1", "Completed"),
                            (dt.date(2024, 3, 31), "A", "2", "Completed"),
                            (dt.date(2024, 4, 1), "A", "4", "Completed"),
                            (dt.date(2024, 5, 1), "A", "8", "Completed")])
    r = by_start(time_measures.revenue_to_date(o, grain="day"))[dt.date(2024, 5, 1)]
    assert (r["revenue_ytd"], r["revenue_qtd"], r["revenue_mtd"]) == (Decimal(14), Decimal(12), Decimal(8))


def test_leap_day_and_year_slicer(spark):
    o = make_orders(spark, [(dt.date(2023, 2, 28), "A", "10", "Completed"),
                            (dt.date(2024, 6, 1), "A", "5", "Pending")])
    py = by_start(time_measures.revenue_prior_year(o, grain="day"))
    assert py[dt.date(2024, 2, 28)]["revenue_py"] == Decimal(10)
    assert py[dt.date(2024, 2, 29)]["revenue_py"] == Decimal(10)
    assert py[dt.date(2023, 2, 28)]["revenue_py"] is None  # precedes the calendar
    o = make_orders(spark, [(dt.date(2023, 6, 1), "A", "100", "Completed"),
                            (dt.date(2024, 6, 1), "A", "150", "Completed")])
    rows = time_measures.revenue_prior_year(o, grain="year", filters={"years": [2024]}).collect()
    assert len(rows) == 1 and rows[0]["revenue_py"] == Decimal(100)
    g = time_measures.revenue_yoy_growth(o, grain="year").collect()
    assert {r["period_start"].year: r["revenue_yoy_growth_pct"] for r in g} == {2023: 0.0, 2024: 50.0}


def test_month_end_rolling_window(spark):
    o = make_orders(spark, [(dt.date(2024, 1, 31), "A", "1", "Completed"),
                            (dt.date(2024, 2, 1), "A", "2", "Completed")])
    roll = by_start(time_measures.rolling_3m_revenue(o, grain="day"))
    assert roll[dt.date(2024, 4, 30)]["rolling_3m"] == Decimal(2)


def test_removed_filters_and_ties(spark):
    o = make_orders(spark, [(dt.date(2024, 1, 1), "A", "100", "Completed"),
                            (dt.date(2024, 1, 1), "B", "100", "Completed"),
                            (dt.date(2024, 1, 1), "C", "50", "Completed")])
    ranks = {r["member"]: r["revenue_rank"] for r in measures.dimension_revenue_ranks(o).collect()
             if r["dimension"] == "sales_rep"}
    assert ranks == {"A": 1, "B": 1, "C": 2}
    sliced = measures.dimension_revenue_ranks(o, filters={"sales_rep": ["C"]}).collect()
    assert [(r["member"], r["revenue_rank"]) for r in sliced if r["dimension"] == "sales_rep"] == [("C", 2)]
    share = measures.revenue_share_of_total(o, by=("sales_rep",), filters={"sales_rep": ["C"]}).collect()
    assert [(r["sales_rep"], r["revenue_share_pct"]) for r in share] == [("C", 20.0)]


def test_status_rules(spark):
    o = make_orders(spark, [(dt.date(2024, 1, 1), "A", "1", s)
                            for s in ("Completed", "Pending", "Cancelled", "Returned", "Unknown")])
    r = measures.risk_measures(o).collect()[0]
    assert (r["orders_at_risk"], r["win_rate_pct"]) == (3, 20.0)
    core = measures.core_measures(o, filters={"status": ["Pending"]}).collect()[0]
    assert core["total_orders"] == 1


def test_band_edges(spark):
    rows = []
    for rep, margin in (("A", "0.60"), ("B", "0.45"), ("C", "0.30"), ("D", "0.2999")):
        rows.append((f"ORD-{rep}", dt.date(2024, 1, 1), None, "R", "X", rep, "Devices", "P", "Web", 1,
                     Decimal(1), Decimal(0), Decimal(1), Decimal(1), Decimal(0), Decimal(1), Decimal(margin),
                     "Completed", 1, dt.datetime(2025, 1, 1)))
    o = spark.createDataFrame(rows, ORDER_SCHEMA)
    bands = {r["sales_rep"]: r["margin_band"] for r in measures.profit_margin_band(o, by=("sales_rep",)).collect()}
    assert bands == {"A": measures.BAND_HIGH, "B": measures.BAND_MEDIUM, "C": measures.BAND_LOW, "D": measures.BAND_VERY_LOW}


def test_time_measures_by_member_with_filters(spark):
    o = make_orders(spark, [(dt.date(2023, 1, 10), "A", "100", "Completed", "Boreal"),
                            (dt.date(2024, 1, 10), "A", "150", "Completed", "Boreal"),
                            (dt.date(2024, 2, 10), "B", "70", "Completed", "Austral"),
                            (dt.date(2024, 3, 10), "B", "5", "Pending", "Central")])
    rows = time_measures.revenue_prior_year(o, grain="month", by="region").collect()
    # Every region with rows of any status gets the whole dense calendar (2023-2024, 24 months).
    assert len(rows) == 3 * 24
    central = [r for r in rows if r["region"] == "Central"]
    assert all(r["revenue"] == 0 for r in central)
    boreal = {r["period_start"]: r for r in rows if r["region"] == "Boreal"}
    assert boreal[dt.date(2024, 1, 1)]["revenue_py"] == Decimal(100)
    assert boreal[dt.date(2023, 1, 1)]["revenue_py"] is None
    sliced = time_measures.revenue_prior_year(o, grain="month", by="region",
                                              filters={"region": ["Boreal"], "years": [2024]}).collect()
    assert {r["region"] for r in sliced} == {"Boreal"} and len(sliced) == 12
    assert {r["period_start"]: r["revenue_py"] for r in sliced}[dt.date(2024, 1, 1)] == Decimal(100)
    run = time_measures.running_total_revenue(o, grain="year", by="region").collect()
    assert {(r["region"], r["period_start"].year): r["running_total"] for r in run}[("Boreal", 2024)] == Decimal(250)


def test_time_measures_keep_a_null_member_and_an_unfinished_period(spark):
    o = make_orders(spark, [(dt.date(2023, 3, 5), "A", "100", "Completed", None),
                            (dt.date(2024, 3, 5), "A", "40", "Completed", None),
                            (dt.date(2024, 3, 6), "A", "2", "Completed", "Boreal")])
    end = dt.date(2024, 3, 20)

    def last(measure):
        rows = measure(o, by="region", start=dt.date(2023, 1, 1), end=end).collect()
        return next(r for r in rows if r["region"] is None and r["period_start"] == dt.date(2024, 3, 1))

    assert last(time_measures.revenue_prior_year)["revenue_py"] == Decimal("100")
    assert last(time_measures.revenue_yoy_growth)["revenue_yoy_growth_pct"] == -60.0
    assert last(time_measures.revenue_to_date)["revenue_ytd"] == Decimal("40")
    assert last(time_measures.running_total_revenue)["running_total"] == Decimal("140")
    assert last(time_measures.rolling_3m_revenue)["rolling_3m"] == Decimal("40")


def test_pivots_with_a_year_gap_and_names_that_differ_by_case(spark):
    o = make_orders(spark, [(dt.date(2022, 2, 1), "A", "100", "Completed"), (dt.date(2023, 8, 1), "A", "7", "Completed")])
    assert [r["quarter"] for r in explore.quarter_year_pivot(o, (2022, 2024)).collect()] == [1]
    both = o.union(o.withColumn("category", F.lit("devices")))
    assert explore.channel_category_pivot(both).columns == ["channel", "Devices", "devices (2)"]


def test_fences_of_a_named_decimal_column(spark):
    # The quartiles are 0.00 and 0.06, so the upper fence is exactly 0.15.
    o = make_orders(spark, [(dt.date(2024, 1, 1), "A", c, "Completed") for c in ("0.00", "0.00", "0.03", "0.06", "0.15")])
    assert explore.box_outliers(o, value="net_revenue").count() == 0


def _sales(spark):
    """Made-up completed orders: two regions, one of them NULL, over two years."""
    rows = [
        ("2023-01-10", "North", 100), ("2023-02-20", None, 40), ("2024-01-05", "North", 150), ("2024-01-20", "North", 50),
        ("2024-02-10", None, 60), ("2024-02-25", None, 7), ("2024-05-01", "North", 5),
    ]
    orders = spark.createDataFrame(rows, "day string, region string, net_revenue int")
    return orders.select(
        F.to_date("day").alias("order_date"), "region", F.col("net_revenue").cast("decimal(18,2)"), F.lit("Completed").alias("status")
    )


def _by_member(df, *columns):
    return {(r["region"], str(r["period_start"])[:7]): tuple(None if r[c] is None else float(r[c]) for c in columns) for r in df.collect()}


def test_time_measures_keep_the_null_member(spark):
    orders = _sales(spark)
    prior = _by_member(time_measures.revenue_prior_year(orders, by="region"), "revenue", "revenue_py")
    assert prior[None, "2024-02"] == (67, 40) and prior["North", "2024-01"] == (200, 100) and prior["North", "2023-01"] == (100, None)
    assert len(prior) == 48
    growth = _by_member(time_measures.revenue_yoy_growth(orders, by="region"), "revenue_yoy_growth_pct")
    assert growth[None, "2024-02"] == (67.5,) and growth[None, "2024-03"] == (0,)
    to_date = _by_member(time_measures.revenue_to_date(orders, by="region"), "revenue_ytd", "revenue_qtd", "revenue_mtd")
    assert to_date[None, "2024-05"] == (67, 0, 0) and to_date["North", "2024-05"] == (205, 5, 5)
    assert _by_member(time_measures.running_total_revenue(orders, by="region"), "running_total")[None, "2024-12"] == (107,)
    rolling = _by_member(time_measures.rolling_3m_revenue(orders, by="region"), "rolling_3m")
    assert rolling[None, "2024-04"] == (67,) and rolling[None, "2024-05"] == (0,) and rolling["North", "2024-03"] == (200,)


def test_time_measures_stop_at_an_end_inside_a_month(spark):
    orders, end = _sales(spark), "2024-02-15"
    for measure, column, expected in (
        (time_measures.revenue_prior_year, "revenue_py", 40),
        (time_measures.revenue_yoy_growth, "revenue_yoy_growth_pct", 50),
        (time_measures.revenue_to_date, "revenue_ytd", 60),
        (time_measures.running_total_revenue, "running_total", 100),
        (time_measures.rolling_3m_revenue, "rolling_3m", 60),
    ):
        got = _by_member(measure(orders, by="region", end=end), "revenue", column)
        assert got[None, "2024-02"] == (60, expected), column
        assert max(month for _, month in got) == "2024-02"


def test_measure_table_per_month_with_time_measures(spark):
    orders = _sales(spark).select("*", *(F.lit(1).cast("decimal(9,4)").alias(c) for c in ("profit", "gross_revenue", "profit_margin", "discount", "days_to_ship")))
    table = measures.measure_table(orders, ("total_orders", "revenue_ytd", "revenue_py"), by="region", grain="month")
    got = _by_member(table, "total_orders", "revenue_ytd", "revenue_py")
    assert got["North", "2024-01"] == (2, 200, 100) and got[None, "2024-03"] == (None, 67, 0) and len(got) == 48
