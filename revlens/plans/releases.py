"""Releases of all reports: readers switch from one complete set of results to the next.

A release is a folder with every result of the query catalog and the report workbook. It counts
only once all of them are written, and earlier releases stay as they were (see :mod:`.versions`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from . import exports, rollup
from .versions import Versions

REPORTS = {"catalog": exports.query_catalog, "workbook": exports.report_sections}


class ReportReleases:
    """The releases kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.versions = spark, Versions(spark, root)

    def publish(self, orders: DataFrame) -> DataFrame:
        """Writes every result over ``orders`` and then makes them current together; ``report, name, row_count``.

        Several results read the orders, so pass them stored if they are costly to make.
        """

        def write(folder: str) -> DataFrame:
            kept = rollup.keep_rollup(orders, f"{folder}/_work")
            counts = [
                exports.write_all(self.spark, results(orders, kept), f"{folder}/{report}").select(
                    F.lit(report).alias("report"), "name", "row_count"
                )
                for report, results in REPORTS.items()
            ]
            return reduce(DataFrame.union, counts)

        return self.versions.replace(write)

    def read(self, report: str, name: str, age: int = 0) -> DataFrame:
        """A result as the current release has it, or the one ``age`` releases before."""
        return self.spark.read.parquet(f"{self.versions.folders()[age]}/{report}/{name}")

    def changes(self, results: DataFrame) -> DataFrame:
        """``report, name, row_count, rows_added, rows_removed`` of the current release against the one before.

        ``results`` names the results to compare. Rows are compared in all their columns and repeated rows count
        each, so a changed total is one row added and one removed. One grouping covers all results.
        """
        sides = []
        for report, name in results.select("report", "name").collect():
            for age, sign in ((0, 1), (1, -1)):
                rows = self.read(report, name, age)
                text = F.to_json(F.struct(*rows.columns))
                sides.append(rows.select(F.lit(report).alias("report"), F.lit(name).alias("name"), text.alias("row"), F.lit(sign).alias("sign")))
        kept = F.sum("sign").alias("more"), F.count_if(F.col("sign") == 1).alias("now")
        compared = reduce(DataFrame.union, sides).groupBy("report", "name", "row").agg(*kept).groupBy("report", "name").agg(
            F.sum("now").alias("row_count"),
            F.sum(F.greatest("more", F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_removed"),
        )
        # Results that are empty in both releases have no rows to compare.
        return results.select("report", "name").join(compared, ["report", "name"], "left").fillna(0)


def publish_update(before: DataFrame, after: DataFrame, root: str) -> DataFrame:
    """Publishes a release over the orders ``before``, then one over the stored orders ``after``; what changed in each result."""
    releases = ReportReleases(before.sparkSession, root)
    releases.publish(written(before))
    return releases.changes(releases.publish(after))
