"""Box plots under any slicer, from stored counts instead of order rows.

Exact quartiles can't be merged from quartiles, but from how often each value occurs. Those
counts are kept per month, region, category, rep and channel. They add up for any selection, and an
order that changes is taken off the count of its old value and added to that of the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_text
from ..functions.predicates import Filters, slice_condition
from ..operators.explore import box_stats_of_counts, scaled_value
from ..operators.filters import completed_orders
from ..schema import MARGIN
from ..session import written
from .monthly_rollup import DIMENSIONS, order_changes
from .versions import MonthVersions

#: What the counts depend on.
SOURCE_COLUMNS = ["order_id", "order_date", "status", "profit_margin", *DIMENSIONS]
#: ``order_date`` is the first day of the month, so that year and quarter slicers work as on orders.
KEYS = ["month", "order_date", *DIMENSIONS, "profit_margin"]
SCHEMA = T.StructType(
    [T.StructField("order_date", T.DateType())]
    + [T.StructField(d, T.StringType()) for d in DIMENSIONS]
    + [T.StructField("profit_margin", MARGIN), T.StructField("orders", T.LongType()), T.StructField("month", T.StringType())]
)


def _counts(orders: DataFrame, sign: str | None = None) -> DataFrame:
    """Completed orders per margin and member; with ``sign``, additions less removals."""
    rows = completed_orders(orders).filter(F.col("profit_margin").isNotNull())
    rows = rows.withColumn("month", month_text("order_date")).withColumn("order_date", F.trunc("order_date", "month"))
    return rows.groupBy(*KEYS).agg((F.sum(sign) if sign else F.count(F.lit(1))).cast("bigint").alias("orders"))


class MarginCounts:
    """Counts of profit margins stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._months = MonthVersions(spark, root, SCHEMA, "month")

    def table(self) -> DataFrame:
        return self._months.table()

    def build(self, orders: DataFrame) -> None:
        """Replaces all counts by those of ``orders``."""
        months = self.table().select("month").union(orders.select(month_text("order_date"))).distinct()
        self._months.replace(_counts(orders).select(SCHEMA.names), [m for (m,) in months.collect()])

    def apply(self, changes: DataFrame) -> None:
        """Applies signed order rows, as ``order_changes`` gives them for ``SOURCE_COLUMNS``. Only their months are written."""
        delta = _counts(changes, "sign").filter("orders != 0").select(SCHEMA.names)
        touched = [m for (m,) in delta.select("month").distinct().collect()]
        if touched:
            both = self.table().filter(self._months.among(touched)).select(SCHEMA.names).union(delta)
            merged = both.groupBy(*KEYS).agg(F.sum("orders").alias("orders")).filter("orders > 0")
            self._months.replace(merged.select(SCHEMA.names), touched)

    def box_stats(self, filters: Filters | None = None, by: str = "category") -> DataFrame:
        """What ``explore.box_stats`` gives for the selected orders.

        Slicers: ``years``, ``quarters``, ``region``, ``category``, ``sales_rep`` and ``channel``.
        """
        value, scale = scaled_value(self.table())
        chosen = self.table().filter(slice_condition(filters)).select(F.col(by).cast("string").alias("grp"), value.alias("w"), "orders")
        return box_stats_of_counts(chosen.groupBy("grp", "w").agg(F.sum("orders").alias("c")), scale)


def updated_box_stats(before: DataFrame, after: DataFrame, touched_ids: DataFrame, root: str, filters: Filters | None = None) -> DataFrame:
    """Stores the counts of ``before``, brings them to ``after`` and returns the box plots of a selection.

    ``touched_ids`` names at least every order that differs between the two.
    """
    before = written(before.select(*SOURCE_COLUMNS))  # read for the months, the counts and the changes
    counts = MarginCounts(before.sparkSession, root)
    counts.build(before)
    counts.apply(order_changes(before, after, touched_ids, SOURCE_COLUMNS))
    return counts.box_stats(filters)
