"""Report runs: each writes a family of results and returns one row count per result.

Every result is written to its own folder under the caller's ``out_dir``,
replacing earlier output. Row counts are taken while writing with
``DataFrame.observe`` (a metric of the write itself), not by reading the
output again. Results are small aggregates, so each is written as a single
file; the order table behind them is only ever scanned, never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions, explore, filters, reports
from ..sources.csv import write_csv
from . import rollup

Writer = Callable[[DataFrame, str], None]

# Presentation order of each written result: (column, descending). Results are
# sets keyed by their group columns; the order is applied only inside the one
# written file, which needs no range-partitioning pass over the data.
ORDER = {
    "yearly_summary": [("year", False)],
    "monthly_trend": [("month", False)],
    "quarterly_revenue": [("year", False), ("quarter", False)],
    "quarterly_yoy": [("year", False), ("quarter", False)],
    "region_revenue_share": [("revenue", True), ("region", False)],
    "top_products": [("revenue", True), ("product", False), ("category", False)],
    "category_breakdown": [("revenue", True), ("category", False)],
    "rep_performance": [("total_revenue", True), ("sales_rep", False)],
    "rep_quarterly_trend": [("sales_rep", False), ("year", False), ("quarter", False)],
    "channel_performance": [("revenue", True), ("channel", False)],
    "channel_category_crosstab": [("channel", False), ("revenue", True), ("category", False)],
    "status_funnel": [("order_count", True), ("status", False)],
    "shipping_by_channel": [("avg_days_to_ship", False), ("channel", False)],
    "high_value_orders": [("net_revenue", True), ("order_id", False), ("status", False)],
    "discount_tier_impact": [("discount_tier_order", False)],
    "cumulative_monthly_revenue": [("month", False)],
    "rep_rank_by_year": [("year", False), ("rank_in_year", False), ("sales_rep", False)],
    "mom_growth": [("month", False)],
    "category_share": [("revenue", True), ("category", False)],
    "status_value_counts": [("count", True), ("status", False)],
    "quarter_year_pivot": [("quarter", False)],
    "rep_leaderboard": [("position", False)],
    "dimension_summary": [("revenue", True), ("member", False)],
    "yearly_summary_member": [("member", False)],
    "preview_rows": [("order_id", False), ("loaded_at", False), ("status", False)],
}


def ordered(df: DataFrame, report: str | None) -> DataFrame:
    """``df`` in one partition, sorted by the presentation order of ``report``.

    Reports with such an order have few rows; the work before them keeps its own
    partitions. Results without one may grow with the orders and stay as they come.
    """
    spec = ORDER.get(report or "")
    if not spec:
        return df
    one = df.repartition(1)
    if report == "discount_tier_impact":
        return one.sortWithinPartitions(reports.discount_tier_rank(F.col("discount_tier")))
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in spec if c in df.columns]
    return one.sortWithinPartitions(*cols)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_counted(df: DataFrame, path: str, writer: Writer, report: str | None = None) -> int:
    """Write ``df``, a report as one file in presentation order, and return the number of rows written."""
    obs = Observation()
    writer(ordered(df, report).observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def write_all(
    spark: SparkSession,
    results: Iterable[tuple[str, DataFrame] | tuple[str, DataFrame, str]],
    out_dir: str,
    writer: Writer = write_parquet,
    key: str = "name",
    table_prefix: str | None = None,
) -> DataFrame:
    """Write each named result to ``out_dir/<name>``; return (key, row_count) per result.

    With ``table_prefix`` each result is also a table of the catalog, named by the prefix and its name.
    """
    counts = []
    root = out_dir.rstrip("/")
    for name, df, *report in results:
        path = f"{root}/{name}"
        counts.append((name, write_counted(df, path, writer, report[0] if report else name)))
        if table_prefix:
            table = f"{table_prefix}_{name}"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
    return spark.createDataFrame(counts, f"{key} string, row_count bigint")


def _kept_rollup(orders: DataFrame, out_dir: str) -> DataFrame:
    return rollup.keep_rollup(orders, f"{out_dir.rstrip('/')}/_work")


def query_catalog(orders: DataFrame, r: DataFrame) -> list[tuple]:
    """The ten named report queries in their exported shapes.

    Nine come from the rollup ``r`` of the orders; the high-value orders are a top-k over the rows.
    """
    funnel = rollup.status_funnel(r)
    return [
        ("01_revenue_by_year", rollup.yearly_summary(r), "yearly_summary"),
        ("02_revenue_by_region", rollup.region_revenue_share(r).drop("revenue_share_pct"), "region_revenue_share"),
        ("03_revenue_by_category", rollup.category_breakdown(r), "category_breakdown"),
        (
            "04_top10_products",
            rollup.top_products(r, k=10).select("product", "category", "orders", "revenue", "profit"),
            "top_products",
        ),
        ("05_sales_rep_performance", rollup.rep_performance(r).drop("first_sale", "last_sale"), "rep_performance"),
        ("06_monthly_trend", rollup.monthly_trend(r).drop("avg_margin_pct"), "monthly_trend"),
        ("07_channel_analysis", rollup.channel_performance(r).drop("profit", "avg_order_value"),
         "channel_performance"),
        (
            "08_order_status_summary",
            funnel.select("status", F.col("order_count").alias("count"), F.col("revenue_value").alias("revenue_at_risk")),
            "status_value_counts",
        ),
        ("09_quarterly_growth", rollup.quarterly_revenue(r), "quarterly_revenue"),
        ("10_high_value_orders", _high_value_raw(orders), "high_value_orders"),
    ]


def _high_value_raw(orders: DataFrame) -> DataFrame:
    """The 20 largest orders above 50,000 with the stored profit_margin in place of margin_pct."""
    top = orders.filter(F.col("net_revenue") > 50000).orderBy(
        F.desc("net_revenue"), F.asc_nulls_last("order_id"), F.asc_nulls_last("status")
    ).limit(20)
    return top.select(
        "order_id", "order_date", "sales_rep", "product", "region", "net_revenue", "profit", "profit_margin", "status"
    )


def export_query_catalog(orders: DataFrame, out_dir: str) -> DataFrame:
    """Run the ten named report queries, write each as a headed CSV folder; (name, row_count)."""
    catalog = query_catalog(orders, _kept_rollup(orders, out_dir))
    return write_all(orders.sparkSession, catalog, out_dir, writer=write_csv)


def report_sections(orders: DataFrame, r: DataFrame) -> list[tuple]:
    """The seven sections of the report workbook.

    All but the preview come from the rollup ``r`` of :mod:`revlens.plans.rollup`; the
    preview is a top-k over the rows.
    """
    summaries = rollup.dimension_summaries(r, ("year", "region", "category", "channel"))

    def section(dim: str) -> DataFrame:
        return summaries.filter(F.col("dimension") == dim).drop("dimension")

    return [
        ("kpis", rollup.executive_kpis(r)),
        ("year", section("year"), "yearly_summary_member"),
        ("region", section("region"), "dimension_summary"),
        ("preview", filters.preview_rows(orders, 500), "preview_rows"),
        ("category", section("category"), "dimension_summary"),
        ("leaderboard", rollup.rep_leaderboard(r), "rep_leaderboard"),
        ("channel", section("channel"), "dimension_summary"),
    ]


def export_report_tables(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the report's seven sections as tables; (section, row_count)."""
    sections = report_sections(orders, _kept_rollup(orders, out_dir))
    return write_all(orders.sparkSession, sections, out_dir, key="section")


def chart_data(orders: DataFrame, r: DataFrame) -> list[tuple]:
    """The data behind the eight exploration charts (the margin box plot gives two tables).

    All but the box-plot tables come from the rollup ``r``; the box plot needs the individual values.
    """
    summaries = rollup.dimension_summaries(r, ("region", "sales_rep"))
    return [
        ("monthly_trend", rollup.monthly_trend(r), "monthly_trend"),
        ("region_summary", summaries.filter(F.col("dimension") == "region").drop("dimension"), "dimension_summary"),
        ("category_share", rollup.category_share(r), "category_share"),
        ("rep_summary", summaries.filter(F.col("dimension") == "sales_rep").drop("dimension"), "dimension_summary"),
        ("margin_box", explore.box_stats(orders)),
        ("margin_outliers", explore.box_outliers(orders)),
        ("quarter_year", rollup.quarter_year_pivot(r), "quarter_year_pivot"),
        ("channel_category", rollup.channel_category_pivot(r)),
        ("status_counts", rollup.status_value_counts(r), "status_value_counts"),
    ]


def export_chart_data(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write each chart's data as a table; (chart, row_count)."""
    charts = chart_data(orders, _kept_rollup(orders, out_dir))
    return write_all(orders.sparkSession, charts, out_dir, key="chart")


def build_dimension_tables(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the calendar, region, product and rep dimension tables; (dimension, row_count)."""
    tables = [
        ("calendar", dimensions.calendar_dimension(orders)),
        ("region", dimensions.region_dimension(orders)),
        ("product", dimensions.product_dimension(orders)),
        ("rep", dimensions.rep_dimension(orders)),
    ]
    return write_all(orders.sparkSession, tables, out_dir, key="dimension")


def sql_analysis_suite(orders: DataFrame, out_dir: str, table_prefix: str = "analysis") -> DataFrame:
    """Run Q1..Q17, keep each result as table ``<table_prefix>_<name>``; (name, row_count).

    Sixteen analyses come from one scan of the orders into the rollup; Q13
    (individual high-value orders) is a top-k over the rows.
    """
    r = _kept_rollup(orders, out_dir)
    results = []
    for name, fn in reports.SQL_SUITE.items():
        derived = rollup.SQL_SUITE_FROM_ROLLUP.get(name)
        results.append((name, derived(r) if derived else fn(orders), fn.__name__))
    return write_all(orders.sparkSession, results, out_dir, table_prefix=table_prefix)
