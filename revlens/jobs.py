"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the tables as ``<name>.parquet``. Every job
reads the whole of its input tables and returns a DataFrame; jobs that write
(exports, table loads, streams) put their output under the session's shared
folder (see :mod:`revlens.session`) and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import stripped
from .operators import (
    dependencies,
    dimensions,
    explore,
    filters,
    growth,
    history,
    kpis,
    matrix,
    measures,
    periods,
    quality,
    reports,
    time_measures,
)
from .plans import (
    bucketed,
    clustered,
    conform,
    dashboard,
    exports,
    monthly_rollup,
    refresh,
    releases,
    report_refresh,
    star_schema,
    tables,
    value_counts,
)
from .plans.versions import Versions
from .session import work_path
from .sources import feed, generate
from .sources.tables import (
    read_channel_terms,
    read_feed,
    read_orders,
    read_product_catalog,
    read_rep_roster,
    read_territories,
)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(spark, data_dir)


def _dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job writes its output for a given input folder (under the shared folder)."""
    return work_path(spark, job, _dataset_key(data_dir))


def _replaced(spark: SparkSession, data_dir: str, job: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Makes what ``write`` puts into a new folder the job's current output; earlier results stay readable."""
    return Versions(spark, output_dir(spark, data_dir, job)).replace(write)


def current_output(spark: SparkSession, data_dir: str, job: str) -> str | None:
    """The folder of the newest complete output of a job that replaces its output as a whole."""
    return Versions(spark, output_dir(spark, data_dir, job)).current()


# --- filters and row fields -------------------------------------------------


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.completed_orders(_orders(spark, data_dir))


def at_risk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.at_risk_orders(_orders(spark, data_dir))


def slice_orders(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Orders matching the slicer ``selection``; with no lists chosen every row is kept."""
    return filters.slice_orders(_orders(spark, data_dir), selection)


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.order_periods(_orders(spark, data_dir))


# --- the SQL suite ------------------------------------------------------------


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_summary(_orders(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_orders(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_revenue(_orders(spark, data_dir))


def quarterly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_yoy(_orders(spark, data_dir))


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_revenue_share(_orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_orders(spark, data_dir), k=10)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_breakdown(_orders(spark, data_dir))


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rep_performance(_orders(spark, data_dir))


def rep_quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rep_quarterly_trend(_orders(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_performance(_orders(spark, data_dir))


def channel_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_category_crosstab(_orders(spark, data_dir))


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_funnel(_orders(spark, data_dir))


def shipping_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shipping_by_channel(_orders(spark, data_dir))


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_value_orders(_orders(spark, data_dir), threshold=50000, k=25)


def discount_tier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_tier_impact(_orders(spark, data_dir))


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_monthly_revenue(_orders(spark, data_dir))


def rep_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rep_rank_by_year(_orders(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mom_growth(_orders(spark, data_dir))


# --- exploration ----------------------------------------------------------------


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_share(_orders(spark, data_dir))


def dimension_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.dimension_summaries(_orders(spark, data_dir))


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.status_value_counts(_orders(spark, data_dir))


def quarter_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.quarter_year_pivot(_orders(spark, data_dir), years=(2022, 2023, 2024))


def channel_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.channel_category_pivot(_orders(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.box_stats(_orders(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.box_outliers(_orders(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_box_stats(_orders(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_distinct_orders(_orders(spark, data_dir))


# --- growth and leaders -------------------------------------------------------


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.rep_leaderboard(_orders(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.yearly_growth(_orders(spark, data_dir))


def growth_vs_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_vs_base(_orders(spark, data_dir))


def percent_of_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.percent_of_leader(_orders(spark, data_dir))


def monthly_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.monthly_minmax_scale(_orders(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.top_performers(_orders(spark, data_dir))


def metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.metric_leaders(_orders(spark, data_dir))


# --- headline rows --------------------------------------------------------------


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.dataset_profile(_orders(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.executive_kpis(_orders(spark, data_dir))


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.formatted_kpis(_orders(spark, data_dir))


# --- dimensions -------------------------------------------------------------------


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.calendar_dimension(_orders(spark, data_dir))


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.region_dimension(_orders(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.product_dimension(_orders(spark, data_dir))


def rep_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.rep_dimension(_orders(spark, data_dir))


def orders_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.orders_with_calendar(_orders(spark, data_dir))


# --- data quality -----------------------------------------------------------------


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(_orders(spark, data_dir))


def financial_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.financial_consistency_check(_orders(spark, data_dir))


def domain_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.domain_conformance(
        _orders(spark, data_dir),
        read_territories(spark, data_dir),
        read_product_catalog(spark, data_dir),
        read_channel_terms(spark, data_dir),
        read_rep_roster(spark, data_dir),
    )


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.deduplicate_orders(_orders(spark, data_dir))


# --- measures -------------------------------------------------------------------------


def core_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.core_measures(_orders(spark, data_dir), by=("region",))


def dimension_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.dimension_revenue_ranks(_orders(spark, data_dir))


def revenue_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.revenue_share_of_total(_orders(spark, data_dir), by=("category",))


def profit_margin_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.profit_margin_band(_orders(spark, data_dir), by=("product",))


def risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.risk_measures(_orders(spark, data_dir), by=("region",))


def discount_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.discount_vs_target(_orders(spark, data_dir), target_pct=10, by=("channel",))


def measure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's rep page as data: every default measure per (region, sales_rep)."""
    return measures.measure_table(_orders(spark, data_dir), by=("region", "sales_rep"))


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.rep_scorecard(_orders(spark, data_dir))


# --- time measures --------------------------------------------------------------------


def revenue_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_measures.revenue_prior_year(_orders(spark, data_dir), grain="month")


def revenue_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_measures.revenue_yoy_growth(_orders(spark, data_dir), grain="month")


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_measures.revenue_to_date(_orders(spark, data_dir), grain="month")


def running_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_measures.running_total_revenue(_orders(spark, data_dir), grain="month")


def rolling_3m_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_measures.rolling_3m_revenue(_orders(spark, data_dir), grain="month")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.preview_rows(_orders(spark, data_dir), n=500)


# --- loading and writing the order table --------------------------------------------


def generate_order_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 synthetic orders (seed 42) drawn from the domain tables, written as a headed CSV folder."""
    domain = (
        read_product_catalog(spark, data_dir),
        read_channel_terms(spark, data_dir),
        read_territories(spark, data_dir),
        read_rep_roster(spark, data_dir),
    )
    return _replaced(
        spark, data_dir, "generated_orders", lambda path: generate.generate_order_data(*domain, path=path, n=5000, seed=42)
    )


def load_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type every valid feed line and quarantine the rest; returns the typed rows written."""

    def load(path: str) -> DataFrame:
        feed.write_outcomes(feed.parse_feed(read_feed(spark, data_dir)), path)
        return feed.read_accepted(spark, path)

    return _replaced(spark, data_dir, "order_feed_load", load)


def feed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of a feed file: lines read, accepted and quarantined, and the line range."""
    return feed.feed_load_report(read_feed(spark, data_dir))


def refresh_orders_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's drops into the order table kept under the shared folder."""
    return refresh.refresh_orders_from_feed(
        _orders(spark, data_dir), read_feed(spark, data_dir), output_dir(spark, data_dir, "order_refresh")
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines that fail validation, as found, each with the fields at fault."""
    return feed.quarantine_rows(feed.parse_feed(read_feed(spark, data_dir)))


def _typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.valid_rows(feed.parse_feed(read_feed(spark, data_dir)))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status that an order went through, with the span of time in which it held."""
    return history.order_status_history(_orders(spark, data_dir), _typed_lines(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the feed changes completed revenue per month, split into new and restated orders."""
    return history.revenue_restatement(_orders(spark, data_dir), _typed_lines(spark, data_dir))


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the named table ``conformed_orders_<key>``: one complete, consistently spelled row per order."""
    return conform.publish_conformed_orders(
        _orders(spark, data_dir),
        read_territories(spark, data_dir),
        read_product_catalog(spark, data_dir),
        read_channel_terms(spark, data_dir),
        read_rep_roster(spark, data_dir),
        name=f"conformed_orders_{_dataset_key(data_dir)}",
        location_root=work_path(spark, "tables"),
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the consistent orders as a fact table with calendar, region, product and rep tables; the facts."""
    orders = conform.conformed_orders(
        _orders(spark, data_dir),
        read_territories(spark, data_dir),
        read_product_catalog(spark, data_dir),
        read_channel_terms(spark, data_dir),
        read_rep_roster(spark, data_dir),
    )
    return star_schema.publish_star_schema(orders, output_dir(spark, data_dir, "star_schema"))["orders"]


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the order table, then rewrite every report from it; one row count per result."""
    return report_refresh.refresh_all_reports(
        _orders(spark, data_dir),
        read_feed(spark, data_dir),
        output_dir(spark, data_dir, "order_refresh"),
        output_dir(spark, data_dir, "all_reports"),
    )


def replace_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the named table ``orders_<key>`` with the loaded orders and read it back by name."""
    name = f"orders_{_dataset_key(data_dir)}"
    return tables.replace_orders_table(_orders(spark, data_dir), name, work_path(spark, "tables"))


def write_partitioned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders split by status and order year under the shared folder; read them back."""
    orders = _orders(spark, data_dir)
    return _replaced(
        spark, data_dir, "orders_by_status_year", lambda path: tables.write_partitioned_orders(orders, path)
    )


def write_clustered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders so that lookups by date, region, rep, category or status read a small part; read them back."""
    orders = _orders(spark, data_dir)
    return _replaced(spark, data_dir, "clustered_orders", lambda path: clustered.write_clustered_orders(orders, path))


# --- report runs -----------------------------------------------------------------------


def export_query_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten named report queries as headed CSV folders; one row count per export."""
    return exports.export_query_catalog(_orders(spark, data_dir), output_dir(spark, data_dir, "query_catalog"))


def export_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's seven sections as tables; one row count per section."""
    return exports.export_report_tables(_orders(spark, data_dir), output_dir(spark, data_dir, "report_tables"))


def export_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data behind the eight exploration charts; one row count per chart table."""
    return exports.export_chart_data(_orders(spark, data_dir), output_dir(spark, data_dir, "chart_data"))


def build_dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar, region, product and rep dimension tables; one row count per table."""
    return exports.build_dimension_tables(_orders(spark, data_dir), output_dir(spark, data_dir, "dimensions"))


def sql_analysis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seventeen SQL analyses, keep each as a named table; one row count per analysis."""
    return exports.sql_analysis_suite(
        _orders(spark, data_dir), output_dir(spark, data_dir, "sql_suite"), f"analysis_{_dataset_key(data_dir)}"
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the one-page dashboard from one scan, as (panel, item, metric, value, text)."""
    orders = _orders(spark, data_dir)
    return _replaced(spark, data_dir, "dashboard", lambda path: dashboard.dashboard_snapshot(orders, path))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: rows loaded more than 30 days late, their share and the longest lag."""
    return quality.late_arrivals(_orders(spark, data_dir), threshold_days=30)


def feed_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: loads, lines, lines per load, and the first and last load time."""
    return feed.feed_reloads(read_feed(spark, data_dir))


def publish_report_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports before and after the feed's changes as two releases; the rows that changed in each result."""
    before = quality.deduplicate_orders(_orders(spark, data_dir))
    after = refresh_orders_from_feed(spark, data_dir)
    return releases.publish_update(before, after, output_dir(spark, data_dir, "report_releases"))


def maintain_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and bring the stored monthly totals up to date from the orders that it changed."""
    before = quality.deduplicate_orders(_orders(spark, data_dir))
    after = refresh_orders_from_feed(spark, data_dir)
    return monthly_rollup.update_totals(before, after, _fed_ids(spark, data_dir), output_dir(spark, data_dir, "monthly_rollup"))


def _fed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of all orders that the feed states."""
    return read_feed(spark, data_dir).select(F.upper(stripped("order_id")).alias("order_id"))


def sliced_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin box plots of a selection, from stored value counts that follow the orders changed by the feed."""
    before = quality.deduplicate_orders(_orders(spark, data_dir))
    after = refresh_orders_from_feed(spark, data_dir)
    root = output_dir(spark, data_dir, "margin_counts")
    return value_counts.updated_box_stats(before, after, _fed_ids(spark, data_dir), root, filters.SLICE_EXAMPLE)


def merge_bucketed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loaded orders and the feed into an order table kept in buckets, which a merge doesn't shuffle."""
    root = output_dir(spark, data_dir, "bucketed_orders")
    return bucketed.merge_into_buckets(_orders(spark, data_dir), _typed_lines(spark, data_dir), root, buckets=16)


def report_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel x category matrix with subtotals and grand total."""
    return matrix.report_matrix(_orders(spark, data_dir))


def cross_filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members of every field that stay possible for devices sold in two regions in 2024."""
    return matrix.cross_filter_members(_orders(spark, data_dir), matrix.SELECTION_EXAMPLE)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which descriptive columns determine others but for at most 2 % of the rows."""
    return dependencies.column_dependencies(_orders(spark, data_dir))


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month as it stood at the end of every later month."""
    return history.revenue_as_reported(_orders(spark, data_dir))
