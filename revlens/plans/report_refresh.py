"""The scheduled refresh: merge new feed drops into the order table, then rewrite every report from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.csv import write_csv
from . import dashboard, exports, rollup
from .refresh import refresh_orders_from_feed


def refresh_all_reports(orders: DataFrame, feed: DataFrame, state_dir: str, out_dir: str) -> DataFrame:
    """Writes all reports from one state of the merged order table; ``report, name, row_count`` of each result.

    The merge never changes files that it wrote before, so all reports read the same rows
    even if another merge runs meanwhile. They share one rollup of the table. Each
    result replaces its earlier version, and a rerun without new drops writes the same again.
    """
    spark, root = orders.sparkSession, out_dir.rstrip("/")
    merged = refresh_orders_from_feed(orders, feed, state_dir)
    kept = rollup.keep_rollup(merged, f"{root}/_work")
    results = {
        "catalog": exports.write_all(spark, exports.query_catalog(merged, kept), f"{root}/catalog", writer=write_csv),
        "workbook": exports.write_all(spark, exports.report_sections(merged, kept), f"{root}/workbook"),
        "charts": exports.write_all(spark, exports.chart_data(merged, kept), f"{root}/charts"),
        "dashboard": exports.write_all(spark, [("snapshot", dashboard.snapshot_of(kept))], f"{root}/dashboard"),
    }
    named = [counts.select(F.lit(report).alias("report"), "name", "row_count") for report, counts in results.items()]
    return reduce(DataFrame.union, named)
