"""One refresh of every figure on the one-page dashboard, as a single long table.

The order table is scanned once into the per-dimension rollup of
:mod:`revlens.plans.rollup` (decomposable sums per dimension member and
status). No panel needs two dimensions at once, so the rollup's size is the
sum of the dimension cardinalities times the statuses (a few thousand rows),
not their product and not the order count. It is kept
(written or cached) and every panel (KPIs, win rate, growth, monthly trend,
status funnel, leaders, category shares, leaderboard, channels) is derived
from it. Each panel is reshaped to (panel, item, metric, value, text) rows
and the panels are unioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money_sum, round_div, round_div_double
from ..operators.growth import MEDALS
from ..schema import AT_RISK_STATUSES, MONEY_TOTAL
from . import rollup as rollup_module

SNAPSHOT_COLUMNS = ["panel", "item", "metric", "value", "text"]
_done = rollup_module.is_done
_dimension = rollup_module.dimension
_by = rollup_module.by_member
_year_of_month = rollup_module.year_of_month


def _completed(c: str) -> Column:
    return F.when(_done(), F.col(c))


def _long(df: DataFrame, panel: str, item: Column | str | None, metrics: list[str], labels: list[str] = ()) -> DataFrame:
    """Unpivot ``metrics`` (numbers) and ``labels`` (text) of ``df`` into snapshot rows."""
    if item is None:
        item_col = F.lit(None).cast("string")
    else:
        item_col = (F.col(item) if isinstance(item, str) else item).cast("string")
    parts = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
        for m in metrics
    ] + [
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("double").alias("value"), F.col(m).cast("string").alias("text"))
        for m in labels
    ]
    return df.select(F.lit(panel).alias("panel"), item_col.alias("item"), F.explode(F.array(*parts)).alias("m")).select(
        "panel", "item", "m.metric", "m.value", "m.text"
    )


def kpi_panel(rollup: DataFrame) -> DataFrame:
    totals = _dimension(rollup, "month").agg(
        F.sum("rows").alias("total_records"),
        F.sum(F.when(_done(), F.col("rows"))).alias("completed_orders"),
        money_sum(_completed("net")).alias("total_revenue"),
        money_sum(_completed("profit")).alias("total_profit"),
        round_div_double(F.sum(_completed("margin_sum")) * 100, F.sum(_completed("margin_n")), 1).alias("avg_margin_pct"),
        round_div(F.sum(_completed("net")), F.sum(F.when(_done(), F.col("rows"))), 2).alias("avg_order_value"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return _long(totals, "kpis", None,
                 ["total_records", "completed_orders", "total_revenue", "total_profit", "avg_margin_pct", "avg_order_value"],
                 ["first_date", "last_date"])


def top_panel(rollup: DataFrame) -> DataFrame:
    parts = []
    for d in ("region", "category", "sales_rep"):
        per = _by(rollup, d, "member").filter(F.col("member").isNotNull())
        ordering = F.struct(F.col("revenue").isNull(), -F.col("revenue"), F.col("member"))
        best = per.agg(F.min_by(F.struct("member", "revenue"), ordering).alias("b")).select(
            F.lit(d).alias("dimension"), F.col("b.member").alias("member"), F.col("b.revenue").alias("revenue")
        )
        parts.append(best)
    tops = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return _long(tops, "top_performers", "dimension", ["revenue"], ["member"])


def risk_panel(rollup: DataFrame) -> DataFrame:
    risk = F.coalesce(F.col("status").isin(AT_RISK_STATUSES), F.lit(False))
    totals = _dimension(rollup, "month").agg(
        F.sum(F.when(risk, F.col("rows"))).alias("orders_at_risk"),
        money_sum(F.when(risk, F.col("net"))).alias("revenue_at_risk"),
        round_div_double(F.sum(F.when(_done(), F.col("rows"))) * 100, F.sum("rows"), 4).alias("win_rate_pct"),
    )
    return _long(totals, "win_rate", None, ["win_rate_pct", "orders_at_risk", "revenue_at_risk"])


def _yearly(rollup: DataFrame) -> DataFrame:
    dated = rollup.filter(F.col("member").isNotNull())
    return _by(dated, "month", "year", _year_of_month()).withColumn("y", F.col("year").cast("int"))


def growth_panels(rollup: DataFrame) -> list[DataFrame]:
    yearly = _yearly(rollup)
    everything = Window.partitionBy()
    base = F.max(F.when(F.col("y") == F.min("y").over(everything), F.col("revenue"))).over(everything)
    vs_base = yearly.withColumn("base", base).withColumn(
        "growth_pct", round_div_double((F.col("revenue") - F.col("base")) * 100, F.col("base"), 1)
    )
    prior = F.sum("revenue").over(Window.orderBy("y").rangeBetween(-1, -1))
    yoy = yearly.withColumn("prior", prior).withColumn(
        "yoy_pct", round_div_double((F.col("revenue") - F.col("prior")) * 100, F.col("prior"), 1)
    )
    return [
        _long(vs_base, "growth_vs_base", "year", ["revenue", "growth_pct"]),
        _long(yoy, "yearly_growth", "year", ["orders", "revenue", "profit", "yoy_pct"]),
    ]


def monthly_panels(rollup: DataFrame) -> list[DataFrame]:
    monthly = _by(rollup, "month", "month")
    trend = _long(monthly, "monthly_trend", "month", ["orders", "revenue", "profit"])
    dated = monthly.filter(F.col("month").isNotNull()).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast(MONEY_TOTAL))
    )
    everything = Window.partitionBy()
    lo, hi = F.min("revenue").over(everything), F.max("revenue").over(everything)
    scaled = dated.withColumn("scaled", round_div_double(F.col("revenue") - lo, hi - lo, 4))
    return [trend, _long(scaled, "monthly_scaled", "month", ["scaled"])]


def status_panel(rollup: DataFrame) -> DataFrame:
    per = _dimension(rollup, "month").groupBy("status").agg(F.sum("rows").alias("order_count"), money_sum("net").alias("revenue_value"))
    per = per.withColumn(
        "pct_of_total", round_div_double(F.col("order_count") * 100, F.sum("order_count").over(Window.partitionBy()), 2)
    )
    return _long(per, "status_funnel", "status", ["order_count", "pct_of_total", "revenue_value"])


def leader_panels(rollup: DataFrame) -> list[DataFrame]:
    parts = []
    for d, source, key in (("region", "region", None), ("sales_rep", "sales_rep", None),
                           ("year", "month", _year_of_month())):
        per = _by(rollup, source, "member", key).select(F.lit(d).alias("dimension"), "member", "revenue")
        parts.append(per)
    members = parts[0].unionByName(parts[1]).unionByName(parts[2])
    leader = F.max("revenue").over(Window.partitionBy("dimension"))
    pct = members.withColumn("pct_of_leader", round_div_double(F.col("revenue") * 100, leader, 1))
    item = F.concat_ws(":", "dimension", "member")

    shares = _by(rollup, "category", "category")
    shares = shares.withColumn(
        "share_pct", round_div_double(F.col("revenue") * 100, F.sum("revenue").over(Window.partitionBy()), 1)
    )
    reps = _by(rollup, "sales_rep", "sales_rep")
    position = F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("sales_rep")))
    reps = reps.withColumn("position", position)
    label = F.when(F.col("position") == 1, MEDALS[1]).when(F.col("position") == 2, MEDALS[2])
    label = label.when(F.col("position") == 3, MEDALS[3]).otherwise(F.concat(F.lit(" #"), F.col("position").cast("string")))
    reps = reps.withColumn("rank_label", label)

    channels = _by(rollup, "channel", "channel").select(
        "channel",
        "orders",
        "revenue",
        round_div_double(F.col("discount_sum") * 100, F.col("discount_n"), 2).alias("avg_discount_pct"),
        round_div_double(F.col("margin_sum") * 100, F.col("margin_n"), 2).alias("avg_margin_pct"),
        round_div("revenue", "orders", 2).alias("avg_order_value"),
    )
    return [
        _long(pct, "percent_of_leader", item, ["revenue", "pct_of_leader"]),
        _long(shares, "category_share", "category", ["revenue", "share_pct"]),
        _long(reps, "leaderboard", "sales_rep", ["position", "orders", "revenue", "profit"], ["rank_label"]),
        _long(channels, "channels", "channel",
              ["orders", "revenue", "avg_discount_pct", "avg_margin_pct", "avg_order_value"]),
    ]


def dashboard_snapshot(orders: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Every dashboard figure from one scan of the order table (see the module notes).

    With ``work_dir`` the rollup is written there (replacing earlier output)
    and read back, which cuts the lineage: a lost executor costs a re-read of
    the small rollup, not a rescan of the orders. Without it the rollup is cached.
    """
    return snapshot_of(rollup_module.keep_rollup(orders, work_dir))


def snapshot_of(rollup: DataFrame) -> DataFrame:
    """Every dashboard figure from a rollup of the orders."""
    panels = [kpi_panel(rollup), top_panel(rollup), risk_panel(rollup), *growth_panels(rollup),
              *monthly_panels(rollup), status_panel(rollup), *leader_panels(rollup)]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
