"""Monthly totals per region, category, rep and channel, kept current from changed orders.

An order that changes takes its old figures back and adds its new ones. Counts and sums follow by
addition. A least or greatest value that was taken back can't be undone that way, so those members, and only
those, are read again from the orders of that month. Months without changes are not written again.

A run that stops half-way leaves whole totals, those from before or after its last complete step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_text
from ..schema import COMPLETED, MONEY, MONEY_TOTAL
from ..session import written
from .versions import MonthVersions

DIMENSIONS = ("region", "category", "sales_rep", "channel")
KEYS = ["month", "dimension", "member"]
FIGURES = ["orders", "revenue", "profit", "smallest_order", "largest_order"]
#: What the totals depend on.
ORDER_COLUMNS = ["order_id", "order_date", "status", "net_revenue", "profit", *DIMENSIONS]
#: Besides the figures, how many orders have a revenue and a profit, so that a sum without values becomes NULL again.
_COUNTS = ["revenue_n", "profit_n"]
SCHEMA = T.StructType(
    [T.StructField("dimension", T.StringType()), T.StructField("member", T.StringType()), T.StructField("orders", T.LongType())]
    + [T.StructField(c, MONEY_TOTAL) for c in ("revenue", "profit")]
    + [T.StructField(c, T.LongType()) for c in _COUNTS]
    + [T.StructField(c, MONEY) for c in ("smallest_order", "largest_order")]
    + [T.StructField("month", T.StringType())]
)


def _per_member(orders: DataFrame) -> DataFrame:
    """One row per completed order and dimension."""
    members = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in DIMENSIONS]))
    rest = [c for c in orders.columns if c not in DIMENSIONS]
    done = orders.filter(F.col("status") == COMPLETED)
    return done.select(*rest, month_text("order_date").alias("month"), members.alias("m")).select(*rest, "month", "m.*")


def monthly_totals(orders: DataFrame) -> DataFrame:
    """The totals computed afresh from all ``orders``; SUMs skip NULLs."""
    return _per_member(orders.select("order_date", "status", "net_revenue", "profit", *DIMENSIONS)).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("profit").cast(MONEY_TOTAL).alias("profit"),
        F.count("net_revenue").alias("revenue_n"),
        F.count("profit").alias("profit_n"),
        F.min("net_revenue").alias("smallest_order"),
        F.max("net_revenue").alias("largest_order"),
    )


def order_changes(before: DataFrame, after: DataFrame, touched_ids: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """What to take back (``sign`` -1) and to add (1): the rows of orders that differ in one of ``columns``.

    Both tables have one row per order. Only orders in ``touched_ids`` are compared, so nothing else is shuffled.
    """
    ids = touched_ids.select("order_id").distinct()

    def signed(orders: DataFrame, sign: int) -> DataFrame:
        return orders.select(*columns).join(ids, "order_id", "left_semi").withColumn("sign", F.lit(sign))

    # An order that stays as it is cancels out.
    both = signed(before, -1).union(signed(after, 1))
    return both.groupBy(*columns).agg(F.sum("sign").cast("int").alias("sign")).filter("sign != 0")


def _ordered_in(months: Sequence[str | None]) -> Column:
    """Orders of some months, as date ranges that the scan can skip files by."""
    cond = F.lit(False)
    for month in months:
        first = F.to_date(F.lit(f"{month}-01"))
        cond |= F.col("order_date").isNull() if month is None else (F.col("order_date") >= first) & (F.col("order_date") < F.add_months(first, 1))
    return cond


def _changed_totals(changes: DataFrame) -> DataFrame:
    """Per member: the net change of counts and sums, the extremes added and those taken back."""
    sign, added, gone = F.col("sign"), F.col("sign") > 0, F.col("sign") < 0

    def net(value: Column) -> Column:
        return F.sum(F.when(added, value).otherwise(-value))

    return _per_member(changes).groupBy(*KEYS).agg(
        F.sum(sign).alias("d_orders"),
        F.coalesce(net(F.col("net_revenue")), F.lit(0)).cast(MONEY_TOTAL).alias("d_revenue"),
        F.coalesce(net(F.col("profit")), F.lit(0)).cast(MONEY_TOTAL).alias("d_profit"),
        F.sum(F.when(F.col("net_revenue").isNotNull(), sign).otherwise(0)).alias("d_revenue_n"),
        F.sum(F.when(F.col("profit").isNotNull(), sign).otherwise(0)).alias("d_profit_n"),
        F.min(F.when(added, F.col("net_revenue"))).alias("least_added"),
        F.max(F.when(added, F.col("net_revenue"))).alias("most_added"),
        F.min(F.when(gone, F.col("net_revenue"))).alias("least_gone"),
        F.max(F.when(gone, F.col("net_revenue"))).alias("most_gone"),
    )


class MonthlyRollup:
    """The totals stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._months = MonthVersions(spark, root, SCHEMA, "month")

    def table(self) -> DataFrame:
        return self._months.table().select(*KEYS, *FIGURES)

    def build(self, orders: DataFrame) -> None:
        """Replaces all totals by those of ``orders``."""
        totals = written(monthly_totals(orders))
        months = self._months.table().select("month").union(totals.select("month")).distinct()
        self._months.replace(totals.select(SCHEMA.names), [m for (m,) in months.collect()])

    def apply(self, changes: DataFrame, after: DataFrame) -> None:
        """Applies ``changes`` as :func:`order_changes` has them. ``after`` is read only for members that lost an extreme."""
        delta = written(_changed_totals(changes))
        touched = [m for (m,) in delta.select("month").distinct().collect()]
        if not touched:
            return
        stored = self._months.table().filter(self._months.among(touched))
        same = [F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")) for k in KEYS]
        joined = stored.alias("s").join(delta.alias("d"), same, "full")
        plus = lambda c: F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))
        known = F.col("s.dimension").isNotNull()
        merged = written(
            joined.select(
                *[F.when(known, F.col(f"s.{k}")).otherwise(F.col(f"d.{k}")).alias(k) for k in KEYS],
                plus("orders").alias("orders"),
                F.when(plus("revenue_n") > 0, plus("revenue")).cast(MONEY_TOTAL).alias("revenue"),
                F.when(plus("profit_n") > 0, plus("profit")).cast(MONEY_TOTAL).alias("profit"),
                plus("revenue_n").alias("revenue_n"),
                plus("profit_n").alias("profit_n"),
                F.least("smallest_order", "least_added").alias("smallest_order"),
                F.greatest("largest_order", "most_added").alias("largest_order"),
                F.coalesce((F.col("least_gone") <= F.col("smallest_order")) | (F.col("most_gone") >= F.col("largest_order")), F.lit(False)).alias("again"),
            ).filter("orders > 0")
        )
        lost = merged.filter("again").select(*[F.col(k).alias(f"_{k}") for k in KEYS])
        orders = after.filter(_ordered_in(touched)).select("order_date", "status", "net_revenue", *DIMENSIONS)
        reread = _per_member(orders).join(
            lost, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS], "left_semi"
        )
        extremes = reread.groupBy(*KEYS).agg(F.min("net_revenue").alias("least"), F.max("net_revenue").alias("most"))
        final = merged.alias("m").join(extremes.alias("e"), [F.col(f"m.{k}").eqNullSafe(F.col(f"e.{k}")) for k in KEYS], "left")
        self._months.replace(
            final.select(
                *[F.col(f"m.{c}").alias(c) for c in ("dimension", "member", "orders", "revenue", "profit", *_COUNTS)],
                F.when(F.col("again"), F.col("least")).otherwise(F.col("smallest_order")).alias("smallest_order"),
                F.when(F.col("again"), F.col("most")).otherwise(F.col("largest_order")).alias("largest_order"),
                F.col("m.month").alias("month"),
            ),
            touched,
        )


def update_totals(before: DataFrame, after: DataFrame, touched_ids: DataFrame, root: str) -> DataFrame:
    """Stores the totals of the orders ``before`` under ``root``, then brings them to those of ``after``; returns them.

    ``touched_ids`` names at least every order that differs between the two.
    """
    before = written(before.select(*ORDER_COLUMNS))
    totals = MonthlyRollup(before.sparkSession, root)
    totals.build(before)
    totals.apply(order_changes(before, after, touched_ids), after)
    return totals.table()


# The totals of a table with one row per order.
MONTHLY_TOTALS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, dimension, member, count(*) AS orders, sum(net_revenue) AS revenue,
       sum(profit) AS profit, min(net_revenue) AS smallest_order, max(net_revenue) AS largest_order
FROM (SELECT *, unnest(['region', 'category', 'sales_rep', 'channel']) AS dimension,
             unnest([region, category, sales_rep, channel]) AS member FROM order_facts WHERE status = 'Completed')
GROUP BY ALL
"""
