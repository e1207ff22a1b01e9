"""Report matrices with subtotals, and which members stay possible under a selection.

Both read the orders once: every row is counted for the groups that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import money_sum, round_div_double
from ..functions.predicates import TEXT_SLICERS, Filters, field_condition, is_completed
from ..schema import COMPLETED


def report_matrix(orders: DataFrame, rows: str = "channel", columns: str = "category") -> DataFrame:
    """Every cell, subtotal and the grand total of a ``rows`` x ``columns`` matrix, each figure from all its order rows.

    ``level`` is "cell", "total" or the name of the column that the subtotal is for. Orders, revenue and margin
    are those of completed rows, the win rate is their share of all rows. Shares are of the grand
    total. Ranks compare a subtotal with its like, and a cell with the others of its row.
    """
    done = is_completed()
    sums = {"n": F.count(F.lit(1)), "done": F.count_if(done)} | {
        name: total(F.when(done, F.col(column)))
        for name, total, column in (("revenue", F.sum, "net_revenue"), ("margin", F.sum, "profit_margin"), ("margins", F.count, "profit_margin"))
    }
    cells = orders.groupBy(rows, columns).agg(*[total.alias(name) for name, total in sums.items()])
    none = F.lit(None).cast("string")
    levels = {"cell": (F.col(rows), F.col(columns)), rows: (F.col(rows), none), columns: (none, F.col(columns)), "total": (none, none)}
    groups = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), a.alias(rows), b.alias(columns)) for k, (a, b) in levels.items()]))
    per_level = cells.select(groups.alias("g"), *sums).groupBy("g").agg(*[F.sum(name).alias(name) for name in sums])
    # From here on there is one row per group.
    total = F.max(F.when(F.col("g.level") == "total", F.col("revenue"))).over(Window.partitionBy())
    share = F.when(F.col("revenue").isNotNull(), F.coalesce(round_div_double(F.col("revenue") * 100, total, 4), F.lit(0.0)))
    peers = Window.partitionBy("g.level", F.when(F.col("g.level") == "cell", F.col(f"g.{rows}"))).orderBy(F.desc_nulls_last("revenue"))
    return per_level.select(
        "g.*",
        F.col("done").alias("total_orders"),
        F.col("revenue").cast("decimal(38,2)").alias("total_revenue"),
        round_div_double(F.col("margin") * 100, F.col("margins"), 4).alias("avg_profit_margin_pct"),
        round_div_double(F.col("done") * 100, F.col("n"), 4).alias("win_rate_pct"),
        share.alias("revenue_share_pct"),
        F.dense_rank().over(peers).alias("revenue_rank"),
    )


REPORT_MATRIX_SQL = f"""
WITH g AS (
  SELECT CASE grouping(channel, category) WHEN 0 THEN 'cell' WHEN 1 THEN 'channel' WHEN 2 THEN 'category' ELSE 'total' END AS level,
         channel, category, count(*) AS n, count(*) FILTER (status = '{COMPLETED}') AS total_orders,
         CAST(sum(net_revenue) FILTER (status = '{COMPLETED}') AS DECIMAL(38,2)) AS total_revenue,
         sum(profit_margin) FILTER (status = '{COMPLETED}') AS margin, count(profit_margin) FILTER (status = '{COMPLETED}') AS margins
  FROM order_facts GROUP BY CUBE (channel, category))
SELECT level, channel, category, total_orders, total_revenue, {rd('margin * 100', 'margins', 4)} AS avg_profit_margin_pct,
       {rd('total_orders * 100', 'n', 4)} AS win_rate_pct,
       CASE WHEN total_revenue IS NOT NULL THEN coalesce({rd('total_revenue * 100', "(SELECT total_revenue FROM g WHERE level = 'total')", 4)}, 0) END
         AS revenue_share_pct,
       dense_rank() OVER (PARTITION BY level, CASE WHEN level = 'cell' THEN channel END ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM g
"""

#: Report fields and the slicer list that selects their members.
FIELDS = {"year": "years", "quarter": "quarters", **{c: c for c in TEXT_SLICERS}}


def _member(field: str) -> Column:
    part = {"year": F.year, "quarter": F.quarter}.get(field)
    return (part("order_date") if part else F.col(field)).cast("string")


def cross_filter_members(orders: DataFrame, selection: Filters) -> DataFrame:
    """The members of every report field that other fields' selections leave, with their orders and completed revenue.

    A row that passes all lists counts for every field. One that fails a single list counts for that
    field alone, as its own list doesn't narrow a field. Other rows count nowhere, so one scan serves all fields.
    """
    passes = {f: field_condition(name, selection.get(name)) for f, name in FIELDS.items()}
    passes = {f: F.coalesce(cond, F.lit(False)) for f, cond in passes.items() if cond is not None}
    pair = lambda f: F.struct(F.lit(f).alias("field"), _member(f).alias("member"), passes.get(f, F.lit(False)).alias("is_selected"))
    failed = sum((F.when(ok, 0).otherwise(1) for ok in passes.values()), F.lit(0))
    counted = F.when(F.col("_failed") == 0, F.array(*map(pair, FIELDS)))
    for f, ok in passes.items():
        counted = counted.when(~ok, F.array(pair(f)))
    rows = orders.withColumn("_failed", failed).filter("_failed <= 1")
    revenue = F.when(is_completed(), F.col("net_revenue"))
    return (
        rows.select(F.explode(counted).alias("m"), revenue.alias("revenue"))
        .groupBy("m.field", "m.member", "m.is_selected")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(money_sum("revenue"), F.lit(0).cast("decimal(38,2)")).alias("revenue"))
        .select("field", "member", "orders", "revenue", "is_selected")
    )


# An example selection, and its members by one query per field.
SELECTION_EXAMPLE = {"years": [2024], "region": ["Boreal", "Orient"], "category": ["Devices"]}
_EXAMPLE_LISTS = {"year": "year(order_date) IN (2024)", "region": "region IN ('Boreal', 'Orient')", "category": "category IN ('Devices')"}
CROSS_FILTER_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, CAST({dict(year='year(order_date)', quarter='quarter(order_date)').get(f, f)} AS VARCHAR) AS member, count(*) AS orders,
       CAST(coalesce(sum(net_revenue) FILTER (status = '{COMPLETED}'), 0) AS DECIMAL(38,2)) AS revenue,
       coalesce(bool_or({_EXAMPLE_LISTS.get(f, 'false')}), false) AS is_selected
FROM order_facts WHERE {' AND '.join(cond for g, cond in _EXAMPLE_LISTS.items() if g != f)} GROUP BY 2"""
    for f in FIELDS
)
