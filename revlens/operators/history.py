"""What the feed changes over time: the statuses an order went through and restated revenue.

A statement is one row about an order: a row of the order table (as line 0) or a
typed feed line. Both jobs look at a few narrow columns of all statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text
from ..functions.text import folded, stripped
from ..schema import COMPLETED, MONEY_TOTAL
from ..sources.feed import LOAD_ORDER_FEED_SQL
from .quality import DEDUPLICATE_ORDERS_SQL


def _statements(orders: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of all rows about an order, with ``line_no`` and whether the row is the order table's."""
    table = orders.select("order_id", "loaded_at", F.lit(0).cast("bigint").alias("line_no"), *columns, F.lit(True).alias("in_table"))
    feed = lines.select("order_id", "loaded_at", F.col("line_no").cast("bigint"), *columns, F.lit(False).alias("in_table"))
    return table.union(feed)


def order_status_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order and span of time in which its status stayed the same.

    ``lines`` are typed feed lines. Of statements loaded at the same time the one with the highest
    line number counts, then the greatest status. Statuses that differ only in case or outer
    white space are the same. The last span of an order has no end and is current, so every
    order has exactly one current row and its spans leave no gaps. Repeated rows change nothing.
    """
    at_once = _statements(orders, lines, ["status"]).groupBy("order_id", "loaded_at")
    counted = at_once.agg(F.max(F.struct("line_no", "status"))["status"].alias("status"))
    in_time = Window.partitionBy("order_id").orderBy("loaded_at")
    kind = folded("status")
    begins = (F.row_number().over(in_time) == 1) | ~kind.eqNullSafe(F.lag(kind).over(in_time))
    runs = counted.withColumn("begins", begins).filter("begins")
    end = F.lead("loaded_at").over(in_time)
    return runs.select("order_id", stripped("status").alias("status"), F.col("loaded_at").alias("valid_from"), end.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


_STATEMENTS_SQL = f"""
SELECT order_id, loaded_at, 0 AS line_no, status, net_revenue, order_date FROM order_facts
UNION ALL SELECT order_id, loaded_at, line_no, status, net_revenue, order_date FROM ({LOAD_ORDER_FEED_SQL})
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH counted AS (
  SELECT order_id, loaded_at, status FROM ({_STATEMENTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at ORDER BY line_no DESC, status DESC NULLS LAST) = 1),
before AS (
  SELECT *, row_number() OVER w AS place, lag(lower(trim(status))) OVER w AS earlier
  FROM counted WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT order_id, trim(status) AS status, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       lead(loaded_at) OVER w IS NULL AS is_current
FROM before WHERE place = 1 OR lower(trim(status)) IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
"""


def revenue_restatement(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order month, completed orders and revenue before and after the feed is merged.

    The change is split into revenue of orders that the table lacked and revenue restated for
    known ones. An order whose date changed counts in its old month before and in its new one
    after. One aggregate per order over five narrow columns finds both states, as these
    columns alone decide which statement stands.
    """
    row = F.struct("loaded_at", "line_no", "status", "net_revenue", "order_date")
    states = _statements(orders, lines, ["status", "net_revenue", "order_date"]).groupBy("order_id").agg(
        F.max(F.when(F.col("in_table"), row)).alias("before"), F.max(row).alias("after")
    )

    def side(name: str) -> Column:
        new = F.col("before").isNull()
        return F.struct(F.lit(name).alias("side"), new.alias("new"), *(F.col(name)[c].alias(c) for c in ("status", "net_revenue", "order_date")))

    rows = states.select(F.inline(F.array(side("before"), side("after")))).filter(F.col("status") == COMPLETED)
    before, after = F.col("side") == "before", F.col("side") == "after"

    def revenue(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("net_revenue"))), F.lit(0)).cast(MONEY_TOTAL)

    return rows.groupBy(month_text("order_date").alias("month")).agg(
        F.count_if(before).alias("orders_before"),
        F.count_if(after).alias("orders_after"),
        revenue(before).alias("revenue_before"),
        revenue(after).alias("revenue_after"),
        revenue(after & F.col("new")).alias("new_order_revenue"),
        (revenue(after & ~F.col("new")) - revenue(before)).cast(MONEY_TOTAL).alias("restated_revenue"),
    )


REVENUE_RESTATEMENT_SQL = f"""
WITH after AS (
  SELECT *, order_id NOT IN (SELECT order_id FROM order_facts) AS new FROM ({_STATEMENTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, line_no DESC, status DESC NULLS LAST,
                             net_revenue DESC NULLS LAST, order_date DESC NULLS LAST) = 1),
sides AS (
  SELECT strftime(order_date, '%Y-%m') AS month, net_revenue AS b, NULL AS a, NULL AS n, 1 AS ob, 0 AS oa
  FROM ({DEDUPLICATE_ORDERS_SQL}) WHERE status = 'Completed'
  UNION ALL
  SELECT strftime(order_date, '%Y-%m'), NULL, net_revenue, CASE WHEN new THEN net_revenue END, 0, 1
  FROM after WHERE status = 'Completed')
SELECT month, sum(ob) AS orders_before, sum(oa) AS orders_after, coalesce(sum(b), 0) AS revenue_before,
       coalesce(sum(a), 0) AS revenue_after, coalesce(sum(n), 0) AS new_order_revenue,
       coalesce(sum(a), 0) - coalesce(sum(b), 0) - coalesce(sum(n), 0) AS restated_revenue
FROM sides GROUP BY month
"""


def revenue_as_reported(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per month as they stood at the end of every month in which rows were loaded.

    An order counts by its newest row of the time. Each order is reduced to one row per month of loading, which
    counts from then on until the order's next one takes its place. So the table is aggregated once, and the
    standing figures are running sums over months.
    """
    loaded = F.trunc("loaded_at", "month").alias("as_of")
    newest = orders.groupBy("order_id", loaded).agg(F.max(F.struct("loaded_at", "status", "net_revenue", "order_date")).alias("row"))
    replaced = F.lead("as_of").over(Window.partitionBy("order_id").orderBy("as_of"))
    spans = newest.select("as_of", replaced.alias("until"), "row.*")
    # One step up where a row starts to count and one down where the next row replaces it.
    steps = F.explode(F.array(F.struct(F.col("as_of").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    sign = F.col("step.sign")
    changes = (
        spans.filter(F.col("status") == COMPLETED)
        .select(month_text("order_date").alias("month"), "net_revenue", steps.alias("step"))
        .filter("step.at IS NOT NULL")
        .groupBy("month", F.col("step.at").alias("at"))
        .agg(
            F.sum(sign).alias("orders"),
            F.coalesce(F.sum(F.col("net_revenue") * sign), F.lit(0)).alias("revenue"),
            F.sum(F.when(F.col("net_revenue").isNotNull(), sign).otherwise(0)).alias("values"),
        )
    )
    # From here on there is one row per pair of months.
    so_far = Window.partitionBy("month").orderBy("at")
    standing = changes.select("month", "at", *[F.sum(c).over(so_far).alias(c) for c in ("orders", "revenue", "values")], F.lead("at").over(so_far).alias("next"))
    months = orders.select(F.trunc("loaded_at", "month").alias("_loaded")).distinct()
    last = months.agg(F.max("_loaded").alias("_last"))
    ends = F.coalesce(F.add_months("next", -1), F.col("_last"))
    return (
        standing.join(F.broadcast(last))  # a single row
        .withColumn("_as_of", F.explode(F.sequence("at", ends, F.expr("INTERVAL 1 MONTH"))))
        .join(months, F.col("_as_of") == F.col("_loaded"), "left_semi")
        .filter("orders > 0")
        .select(
            month_text("_as_of").alias("as_of_month"), "month", F.col("orders").cast("long").alias("orders"),
            F.when(F.col("values") > 0, F.col("revenue")).cast("decimal(38,2)").alias("revenue"),
        )
    )


REVENUE_AS_REPORTED_SQL = """
WITH ends AS (SELECT DISTINCT date_trunc('month', loaded_at) AS as_of FROM order_facts),
standing AS (
  SELECT as_of, o.*, row_number() OVER (PARTITION BY as_of, order_id
         ORDER BY loaded_at DESC, status DESC NULLS LAST, net_revenue DESC NULLS LAST, order_date DESC NULLS LAST) AS place
  FROM order_facts o JOIN ends ON o.loaded_at < as_of + INTERVAL 1 MONTH)
SELECT strftime(as_of, '%Y-%m') AS as_of_month, strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
FROM standing WHERE place = 1 AND status = 'Completed' GROUP BY ALL
"""
