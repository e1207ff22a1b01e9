"""Growth, ranking and leader results on aggregated rows.

Every window here runs after aggregation, over one row per year, month, rep
or dimension member, so an unpartitioned window sees a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text, year_text
from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import exact, money_sum, round_div, round_div_double
from ..schema import MONEY_TOTAL
from .explore import explode_members
from .filters import completed_orders

MEDALS = {1: "🥇 #1", 2: "🥈 #2", 3: "🥉 #3"}


def leaderboard_positions(per_rep: DataFrame) -> DataFrame:
    """Unique positions 1..n by revenue (NULL last, ties by rep) and medal labels for per-rep totals."""
    order = Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("sales_rep"))
    ranked = per_rep.withColumn("position", F.row_number().over(order).cast("int"))
    label = F.when(F.col("position") == 1, MEDALS[1])
    label = label.when(F.col("position") == 2, MEDALS[2]).when(F.col("position") == 3, MEDALS[3])
    label = label.otherwise(F.concat(F.lit(" #"), F.col("position").cast("string")))
    return ranked.select("position", label.alias("rank_label"), "sales_rep", "orders", "revenue", "profit")


def rep_leaderboard(orders: DataFrame) -> DataFrame:
    """Reps by completed revenue with unique positions and medal labels."""
    per_rep = completed_orders(orders).groupBy("sales_rep").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("net_revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )
    return leaderboard_positions(per_rep)


REP_LEADERBOARD_SQL = f"""
WITH r AS (SELECT sales_rep, count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue,
                  CAST(sum(profit) AS DECIMAL(38,2)) AS profit
           FROM order_facts WHERE status = 'Completed' GROUP BY sales_rep),
p AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sales_rep ASC NULLS LAST)
                     AS INTEGER) AS position FROM r)
SELECT position,
       CASE position WHEN 1 THEN '{MEDALS[1]}' WHEN 2 THEN '{MEDALS[2]}' WHEN 3 THEN '{MEDALS[3]}'
            ELSE ' #' || CAST(position AS VARCHAR) END AS rank_label,
       sales_rep, orders, revenue, profit
FROM p
"""


def _dated_yearly(orders: DataFrame) -> DataFrame:
    return (
        completed_orders(orders)
        .filter(F.col("order_date").isNotNull())
        .groupBy(year_text("order_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("net_revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
        )
    )


def yearly_growth(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue and profit per dated year with the change from the year before.

    The prior year is taken by value (a range frame of exactly year - 1), so a
    year without rows yields NULL rather than a comparison with an older year.
    """
    yearly = _dated_yearly(orders).withColumn("y", F.col("year").cast("int"))
    prior = F.sum("revenue").over(Window.orderBy("y").rangeBetween(-1, -1))
    return (
        yearly.withColumn("prior", prior)
        .select(
            "year",
            "orders",
            "revenue",
            "profit",
            round_div_double((F.col("revenue") - F.col("prior")) * 100, F.col("prior"), 1).alias("yoy_pct"),
        )
    )


YEARLY_GROWTH_SQL = f"""
WITH y AS (SELECT strftime(order_date, '%Y') AS year, count(*) AS orders,
                  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS profit
           FROM order_facts WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1)
SELECT c.year, c.orders, c.revenue, c.profit, {rd('(c.revenue - p.revenue) * 100', 'p.revenue', 1)} AS yoy_pct
FROM y c LEFT JOIN y p ON CAST(c.year AS INTEGER) - 1 = CAST(p.year AS INTEGER)
"""


def growth_vs_base(orders: DataFrame, base_year: int | None = None) -> DataFrame:
    """Completed revenue per dated year and its growth relative to a base year (1 place).

    The base defaults to the earliest year with completed rows.
    """
    yearly = _dated_yearly(orders).withColumn("y", F.col("year").cast("int"))
    everything = Window.partitionBy()
    base = F.lit(int(base_year)) if base_year is not None else F.min("y").over(everything)
    base_revenue = F.max(F.when(F.col("y") == base, F.col("revenue"))).over(everything)
    return (
        yearly.withColumn("base_revenue", base_revenue)
        .select(
            "year",
            "revenue",
            round_div_double(
                (F.col("revenue") - F.col("base_revenue")) * 100, F.col("base_revenue"), 1
            ).alias("growth_pct"),
        )
    )


GROWTH_VS_BASE_SQL = f"""
WITH y AS (SELECT strftime(order_date, '%Y') AS year, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
           FROM order_facts WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1),
b AS (SELECT revenue AS base FROM y WHERE year = (SELECT min(year) FROM y))
SELECT year, revenue, {rd('(revenue - (SELECT base FROM b)) * 100', '(SELECT base FROM b)', 1)} AS growth_pct
FROM y
"""

LEADER_DIMENSIONS = ("region", "sales_rep", "year")


def percent_of_leader(orders: DataFrame, dimensions: Sequence[str] = LEADER_DIMENSIONS) -> DataFrame:
    """Each member's completed revenue as a percentage of its dimension's leader (1 place)."""
    pairs = explode_members(completed_orders(orders), dimensions, ["net_revenue"])
    per_member = pairs.groupBy("dimension", "member").agg(money_sum("net_revenue").alias("revenue"))
    leader = F.max("revenue").over(Window.partitionBy("dimension"))
    return per_member.withColumn(
        "pct_of_leader", round_div_double(F.col("revenue") * 100, leader, 1)
    )


def _leader_sql(dimension: str, member: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, {member} AS member, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
FROM order_facts WHERE status = 'Completed' GROUP BY 2"""


PERCENT_OF_LEADER_SQL = f"""
WITH m AS ({"UNION ALL".join(_leader_sql(d, "strftime(order_date, '%Y')" if d == "year" else d) for d in LEADER_DIMENSIONS)})
SELECT dimension, member, revenue,
       {rd('revenue * 100', 'max(revenue) OVER (PARTITION BY dimension)', 1)} AS pct_of_leader
FROM m
"""


def monthly_minmax_scale(orders: DataFrame) -> DataFrame:
    """Completed revenue per dated month scaled to [0, 1] over the series (4 places)."""
    monthly = (
        completed_orders(orders)
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_text("order_date").alias("month"))
        .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
    )
    everything = Window.partitionBy()
    lo = F.min("revenue").over(everything)
    hi = F.max("revenue").over(everything)
    return monthly.withColumn(
        "scaled", round_div_double(F.col("revenue") - lo, hi - lo, 4)
    )


MONTHLY_MINMAX_SCALE_SQL = f"""
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS month,
                  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,2)) AS revenue
           FROM order_facts WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1)
SELECT month, revenue,
       {rd('revenue - min(revenue) OVER ()', 'max(revenue) OVER () - min(revenue) OVER ()', 4)} AS scaled
FROM m
"""

TOP_DIMENSIONS = ("region", "category", "sales_rep")


def best_member(per_member: DataFrame, value: str = "revenue", highest: bool = True):
    """Per dimension, the member with the highest (or lowest) value; ties to the smallest text.

    Members with a NULL value rank after all others. ``per_member`` has
    columns dimension, member and ``value``, one row per member.
    """
    v = F.col(value)
    key = -v if highest else v
    ordering = F.struct(v.isNull().alias("missing"), key.alias("key"), F.col("member"))
    winner = F.min_by(F.struct(F.col("member"), v.alias("value")), ordering)
    return per_member.groupBy("dimension").agg(winner.alias("best")).select(
        "dimension", F.col("best.member").alias("member"), F.col("best.value").alias(value)
    )


def top_performers(orders: DataFrame, dimensions: Sequence[str] = TOP_DIMENSIONS) -> DataFrame:
    """Best region, category and rep by completed revenue; one row per dimension."""
    pairs = explode_members(completed_orders(orders), dimensions, ["net_revenue"])
    per_member = (
        pairs.filter(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(money_sum("net_revenue").alias("revenue"))
    )
    best = best_member(per_member)
    names = orders.sparkSession.createDataFrame([(d,) for d in dimensions], "dimension string")
    return names.join(best, "dimension", "left").select("dimension", "member", "revenue")


def _top_sql(dimension: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension,
       (SELECT {dimension} FROM (SELECT {dimension}, sum(net_revenue) AS r FROM order_facts
          WHERE status = 'Completed' AND {dimension} IS NOT NULL GROUP BY 1)
        ORDER BY r IS NULL, r DESC, {dimension} LIMIT 1) AS member,
       (SELECT CAST(r AS DECIMAL(38,2)) FROM (SELECT {dimension}, sum(net_revenue) AS r FROM order_facts
          WHERE status = 'Completed' AND {dimension} IS NOT NULL GROUP BY 1)
        ORDER BY r IS NULL, r DESC, {dimension} LIMIT 1) AS revenue"""


TOP_PERFORMERS_SQL = "\nUNION ALL".join(_top_sql(d) for d in TOP_DIMENSIONS)


def metric_leaders(orders: DataFrame) -> DataFrame:
    """Leading members on secondary metrics, one row per (dimension, metric).

    category by average order value (highest), channel by orders (highest),
    by mean discount in percent (highest) and by mean days to ship (lowest).
    Winners are chosen on the exact ratio; value is rounded to 2 places.
    """
    pairs = explode_members(
        completed_orders(orders), ["category", "channel"], ["net_revenue", "discount", "days_to_ship"]
    ).filter(F.col("member").isNotNull())
    per_member = pairs.groupBy("dimension", "member").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("net_revenue").alias("revenue"),
        F.sum("discount").alias("discount_sum"),
        F.count("discount").alias("discount_n"),
        F.sum("days_to_ship").alias("days_sum"),
        F.count("days_to_ship").alias("days_n"),
    )
    def ratio(n, d):
        # Means of up to a million rows that differ do so within these digits.
        return round_div(n, d, 12)

    metrics = [
        ("category", "avg_order_value", ratio(F.col("revenue"), F.col("rows")),
         round_div(F.col("revenue"), F.col("rows"), 2), True),
        ("channel", "orders", exact(F.col("rows")), round_div(F.col("rows"), F.lit(1), 2), True),
        ("channel", "avg_discount_pct", ratio(F.col("discount_sum") * 100, F.col("discount_n")),
         round_div(F.col("discount_sum") * 100, F.col("discount_n"), 2), True),
        ("channel", "avg_days_to_ship", ratio(F.col("days_sum"), F.col("days_n")),
         round_div(F.col("days_sum"), F.col("days_n"), 2), False),
    ]
    candidates = per_member.select(
        "dimension",
        "member",
        F.explode(
            F.array(
                *[
                    F.when(
                        F.col("dimension") == dim,
                        F.struct(
                            F.lit(name).alias("metric"),
                            (sort if highest else -sort).alias("key"),
                            shown.alias("value"),
                        ),
                    )
                    for dim, name, sort, shown, highest in metrics
                ]
            )
        ).alias("m"),
    ).filter(F.col("m").isNotNull())
    ordering = F.struct(F.col("m.key").isNull(), -F.col("m.key"), F.col("member"))
    winner = F.min_by(F.struct(F.col("member"), F.col("m.value").alias("value")), ordering)
    return (
        candidates.groupBy("dimension", F.col("m.metric").alias("metric"))
        .agg(winner.alias("w"))
        .select("dimension", "metric", F.col("w.member").alias("member"),
                F.col("w.value").cast("double").alias("value"))
    )


METRIC_LEADERS_SQL = f"""
WITH c AS (SELECT category AS member, sum(net_revenue) AS rev, count(*) AS n
           FROM order_facts WHERE status = 'Completed' AND category IS NOT NULL GROUP BY 1),
h AS (SELECT channel AS member, count(*) AS n, sum(discount) AS ds, count(discount) AS dn,
             sum(days_to_ship) AS ss, count(days_to_ship) AS sn
      FROM order_facts WHERE status = 'Completed' AND channel IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT 'category' AS dimension, 'avg_order_value' AS metric, member,
                      {rd('rev', 'n', 2)} AS value
               FROM c ORDER BY CAST(rev AS DOUBLE) / n DESC, member LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'channel', 'orders', member, CAST(n AS DOUBLE) FROM h ORDER BY n DESC, member LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'channel', 'avg_discount_pct', member, {rd('ds * 100', 'dn', 2)}
               FROM h WHERE dn > 0 ORDER BY CAST(ds AS DOUBLE) / dn DESC, member LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'channel', 'avg_days_to_ship', member, {rd('ss', 'sn', 2)}
               FROM h WHERE sn > 0 ORDER BY CAST(ss AS DOUBLE) / sn ASC, member LIMIT 1)
"""
