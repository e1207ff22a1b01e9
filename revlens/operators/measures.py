"""Report measures evaluated at a caller-chosen grain and filter.

A measure is a named aggregate over the order table. Unlike the fixed
reports, measures work at any grain (``by`` columns) and under slicer
``filters``, with the filter rules of report measures:

* A measure carries its own status test (completed, at risk), which replaces
  any status filter of the caller. Only the win rate's denominator keeps it.
* Groups are the by-values found among filtered rows of any status, so a
  group without completed rows still appears (with NULL sums and 0 counts).
* A rank ranks a member among all members of its dimension: a filter on the
  ranked column does not change ranks, it only hides members afterwards.
* A share divides by completed revenue of the whole unfiltered table.

All base aggregates are computed in one grouped aggregation over one scan;
ranks are windows over the aggregated groups. When a share is asked for, the
filters act as gates inside that same aggregation and the unfiltered grand
total is a window sum over its groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import period_start
from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import exact, money_sum, round_div_double
from ..functions.predicates import (
    Filters,
    field_condition,
    has_filter,
    is_at_risk,
    is_completed,
    slice_condition,
)
from ..schema import MONEY_TOTAL
from . import time_measures

BAND_HIGH = "High (60%+)"
BAND_MEDIUM = "Medium (45–60%)"
BAND_LOW = "Low (30–45%)"
BAND_VERY_LOW = "Very Low (<30%)"

RANK_DIMENSIONS = ("sales_rep", "region", "category")


def _as_list(by: Sequence[str] | str) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def base_aggregates(filters: Filters | None = None, gate: Column | None = None) -> list[Column]:
    """The shared partial sums every measure is derived from.

    ``gate`` (when given) limits every sum to the rows it is true for, so the
    filter can be applied inside the aggregate instead of before it.
    """
    ok = F.lit(True) if gate is None else gate
    done = is_completed() & ok
    risk = is_at_risk() & ok
    in_status = slice_condition({"status": (filters or {}).get("status")}) if has_filter(filters, "status") else F.lit(True)
    in_status = F.coalesce(in_status, F.lit(False)) & ok

    def when_done(c: str) -> Column:
        return F.when(done, F.col(c))

    return [
        money_sum(when_done("net_revenue")).alias("total_revenue"),
        money_sum(when_done("profit")).alias("total_profit"),
        F.count_if(done).alias("total_orders"),
        money_sum(when_done("gross_revenue")).alias("gross_revenue"),
        F.sum(when_done("profit_margin")).alias("_margin_sum"),
        F.count(when_done("profit_margin")).alias("_margin_n"),
        F.sum(when_done("discount")).alias("_discount_sum"),
        F.count(when_done("discount")).alias("_discount_n"),
        F.sum(when_done("days_to_ship")).alias("_days_sum"),
        F.count(when_done("days_to_ship")).alias("_days_n"),
        F.count_if(risk).alias("orders_at_risk"),
        money_sum(F.when(risk, F.col("net_revenue"))).alias("revenue_at_risk"),
        F.count_if(in_status).alias("_status_rows"),
    ]


def margin_band(margin_sum: Column, margin_n: Column) -> Column:
    """Band of the unrounded mean margin (in percent), compared exactly."""
    pct_times_n = exact(margin_sum) * 100
    n = exact(margin_n)
    return (
        F.when(margin_n == 0, F.lit(BAND_VERY_LOW))
        .when(pct_times_n >= n * 60, BAND_HIGH)
        .when(pct_times_n >= n * 45, BAND_MEDIUM)
        .when(pct_times_n >= n * 30, BAND_LOW)
        .otherwise(BAND_VERY_LOW)
    )


def measure_columns(target_pct: float | int | str | None = None) -> dict[str, Column]:
    """Final expressions of every measure over the base aggregates."""
    zero = F.lit(0.0)
    out = {
        "total_revenue": F.col("total_revenue"),
        "total_profit": F.col("total_profit"),
        "total_orders": F.col("total_orders"),
        "avg_order_value": F.when(F.col("total_orders") == 0, zero).otherwise(
            round_div_double("total_revenue", "total_orders", 4)
        ),
        "avg_profit_margin_pct": round_div_double(F.col("_margin_sum") * 100, F.col("_margin_n"), 4),
        "gross_revenue": F.col("gross_revenue"),
        "total_discount_amount": (F.col("gross_revenue") - F.col("total_revenue")).cast(MONEY_TOTAL),
        "avg_discount_pct": round_div_double(F.col("_discount_sum") * 100, F.col("_discount_n"), 4),
        "avg_days_to_ship": round_div_double("_days_sum", "_days_n", 4),
        "orders_at_risk": F.col("orders_at_risk"),
        "revenue_at_risk": F.col("revenue_at_risk"),
        "win_rate_pct": F.when(F.col("_status_rows") == 0, zero).otherwise(
            round_div_double(F.col("total_orders") * 100, F.col("_status_rows"), 4)
        ),
        "margin_band": margin_band(F.col("_margin_sum"), F.col("_margin_n")),
    }
    if target_pct is not None:
        target = F.lit(Decimal(str(target_pct)))
        out["target_pct"] = F.lit(float(target_pct))
        out["gap_pct"] = round_div_double(
            exact(F.col("_discount_sum")) * 100 - target * exact(F.col("_discount_n")), F.col("_discount_n"), 4
        )
    return out


def grouped_measures(orders: DataFrame, by: Sequence[str], filters: Filters | None = None,
                     keep_filter_on: Sequence[str] = (), with_total: bool = False) -> DataFrame:
    """Base aggregates per ``by`` group over rows passing the non-status filters.

    Filters on the fields in ``keep_filter_on`` are not applied here (the
    caller applies them to the groups afterwards, e.g. for ranks).

    With ``with_total`` every row is aggregated, the filters act as a gate
    inside the sums, and two more columns come out: ``_passing`` (rows passing
    the filters; groups without any are not members) and ``_all_completed``
    (completed revenue ignoring every filter), so the unfiltered grand total
    needs no second scan.
    """
    condition = slice_condition(filters, exclude=("status", *keep_filter_on))
    if not with_total:
        return orders.filter(condition).groupBy(*by).agg(*base_aggregates(filters))
    passes = F.coalesce(condition, F.lit(False))
    return orders.groupBy(*by).agg(
        *base_aggregates(filters, gate=passes),
        F.count_if(passes).alias("_passing"),
        F.sum(F.when(is_completed(), F.col("net_revenue"))).alias("_all_completed"),
    )


def _group_filter(filters: Filters | None, fields: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        part = field_condition(f, (filters or {}).get(f)) if has_filter(filters, f) else None
        if part is not None:
            cond = cond & F.coalesce(part, F.lit(False))
    return cond


def share_of_total(revenue: Column, total: Column) -> Column:
    """revenue / total x 100 to 4 places; 0 when the total is 0 or NULL; NULL when revenue is."""
    return (
        F.when(revenue.isNull(), F.lit(None).cast("double"))
        .when(total.isNull() | (total == 0), F.lit(0.0))
        .otherwise(round_div_double(revenue * 100, total, 4))
    )


DEFAULT_MEASURES = (
    "total_orders",
    "total_revenue",
    "total_profit",
    "avg_profit_margin_pct",
    "avg_order_value",
    "revenue_share_pct",
    "revenue_rank",
    "win_rate_pct",
    "margin_band",
)


def measure_table(
    orders: DataFrame,
    measures: Sequence[str] = DEFAULT_MEASURES,
    by: Sequence[str] | str = ("sales_rep",),
    filters: Filters | None = None,
    target_pct: float | int | str | None = None,
    grain: str | None = None,
) -> DataFrame:
    """Any set of measures at one grain and filter, one column per measure.

    Supported names: those of :func:`measure_columns` plus ``revenue_share_pct``
    (share of the unfiltered completed total) and ``revenue_rank`` (dense rank
    of total_revenue among the members of the last ``by`` column, within the
    other ``by`` columns; a filter on the ranked column does not change ranks).

    With ``grain`` (day, month, quarter or year) every period is a group of its own, named
    by ``period_start``, and the measures of ``TIME_MEASURES`` can be asked for too.
    """
    by = _as_list(by)
    if grain is not None:
        return _measures_per_period(orders, measures, by, filters, target_pct, grain)
    ranked = "revenue_rank" in measures
    rank_field = by[-1] if by else None
    hold_back = [rank_field] if ranked and rank_field else []
    share = "revenue_share_pct" in measures
    grouped = grouped_measures(orders, by, filters, keep_filter_on=hold_back, with_total=share)
    columns = measure_columns(target_pct)
    out = grouped
    if share:
        # The grand total adds up the per-group unfiltered sums before groups are hidden: no second scan.
        total = F.sum("_all_completed").over(Window.partitionBy()).cast(MONEY_TOTAL)
        out = out.withColumn("_grand_total", total).filter(F.col("_passing") > 0)
        columns["revenue_share_pct"] = share_of_total(F.col("total_revenue"), F.col("_grand_total"))
    if ranked:
        order = Window.partitionBy(*by[:-1]).orderBy(F.desc_nulls_last("total_revenue"))
        out = out.withColumn("revenue_rank", F.dense_rank().over(order).cast("int"))
        out = out.filter(_group_filter(filters, hold_back))
    if ranked:
        columns["revenue_rank"] = F.col("revenue_rank")
    unknown = [m for m in measures if m not in columns]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; known: {sorted(columns)}")
    return out.select(*by, *[columns[m].alias(m) for m in measures])


#: Measures that look at other periods too, with the function that gives each.
TIME_MEASURES = {
    "revenue_py": time_measures.revenue_prior_year,
    "revenue_yoy_growth_pct": time_measures.revenue_yoy_growth,
    "revenue_ytd": time_measures.revenue_to_date,
    "revenue_qtd": time_measures.revenue_to_date,
    "revenue_mtd": time_measures.revenue_to_date,
    "running_total": time_measures.running_total_revenue,
    "rolling_3m": time_measures.rolling_3m_revenue,
}


def _measures_per_period(orders: DataFrame, measures: Sequence[str], by: list[str], filters: Filters | None,
                         target_pct: float | int | str | None, grain: str) -> DataFrame:
    """Measures per period and ``by`` group.

    Time measures have a row for every period of the calendar, also one without orders, where
    the other measures are NULL. Orders without a date keep a row of their own.
    """
    keys = [*by, "period_start"]
    timed = [m for m in measures if m in TIME_MEASURES]
    plain = [m for m in measures if m not in TIME_MEASURES]
    parts = []
    if plain or not timed:
        dated = orders.withColumn("period_start", period_start("order_date", grain))
        parts.append(measure_table(dated, plain, ["period_start", *by], filters, target_pct))
    if timed:
        series = time_measures.DailySeries(orders, by, filters)
        for measure in dict.fromkeys(TIME_MEASURES[m] for m in timed):
            parts.append(measure(series, grain).select(*keys, *(m for m in timed if TIME_MEASURES[m] is measure)))
    out = parts[0]
    for part in parts[1:]:
        right = part.select(*(F.col(k).alias(f"_r_{k}") for k in keys), *(c for c in part.columns if c not in keys))
        joined = out.join(right, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys], "full")
        out = joined.select(
            *(F.coalesce(k, f"_r_{k}").alias(k) for k in keys), *(c for c in [*out.columns, *part.columns] if c not in keys)
        )
    return out.select(*keys, *measures)


CORE_MEASURES = (
    "total_revenue",
    "total_profit",
    "total_orders",
    "avg_order_value",
    "avg_profit_margin_pct",
    "gross_revenue",
    "total_discount_amount",
    "avg_discount_pct",
    "avg_days_to_ship",
)


def core_measures(orders: DataFrame, by: Sequence[str] | str = ("region",), filters: Filters | None = None) -> DataFrame:
    """Revenue, profit, orders, order value, margin, gross, discount and shipping measures per group."""
    return measure_table(orders, CORE_MEASURES, by, filters)


CORE_MEASURES_SQL = f"""
SELECT region,
       CAST(sum(net_revenue) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS total_profit,
       count(*) FILTER (WHERE status = 'Completed') AS total_orders,
       CASE WHEN count(*) FILTER (WHERE status = 'Completed') = 0 THEN 0.0 ELSE
         {rd("sum(net_revenue) FILTER (WHERE status = 'Completed')", "count(*) FILTER (WHERE status = 'Completed')", 4)}
       END AS avg_order_value,
       {rd("sum(profit_margin) FILTER (WHERE status = 'Completed') * 100", "count(profit_margin) FILTER (WHERE status = 'Completed')", 4)} AS avg_profit_margin_pct,
       CAST(sum(gross_revenue) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(gross_revenue) FILTER (WHERE status = 'Completed') - sum(net_revenue) FILTER (WHERE status = 'Completed')
            AS DECIMAL(38,2)) AS total_discount_amount,
       {rd("sum(discount) FILTER (WHERE status = 'Completed') * 100", "count(discount) FILTER (WHERE status = 'Completed')", 4)} AS avg_discount_pct,
       {rd("sum(days_to_ship) FILTER (WHERE status = 'Completed')", "count(days_to_ship) FILTER (WHERE status = 'Completed')", 4)} AS avg_days_to_ship
FROM order_facts GROUP BY region
"""


def dimension_revenue_ranks(orders: DataFrame, filters: Filters | None = None,
                            dimensions: Sequence[str] = RANK_DIMENSIONS) -> DataFrame:
    """Rank of each rep, region and category by completed revenue among all members of its dimension.

    One scan: each row is exploded into one (dimension, member) pair per
    dimension, kept when it passes every filter except the one on that
    dimension; members outside the dimension's own filter are hidden after ranking.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("dimension"),
                    F.col(d).cast("string").alias("member"),
                    slice_condition(filters, exclude=("status", d)).alias("passes"),
                    _group_filter(filters, [d]).alias("shown"),
                )
                for d in dimensions
            ]
        )
    ).alias("p")
    rows = orders.select(pairs, "status", "net_revenue").filter(F.col("p.passes"))
    per_member = rows.groupBy(F.col("p.dimension").alias("dimension"), F.col("p.member").alias("member")).agg(
        money_sum(F.when(is_completed(), F.col("net_revenue"))).alias("revenue"),
        F.max(F.col("p.shown")).alias("shown"),
    )
    order = Window.partitionBy("dimension").orderBy(F.desc_nulls_last("revenue"))
    return (
        per_member.withColumn("revenue_rank", F.dense_rank().over(order).cast("int"))
        .filter(F.col("shown"))
        .select("dimension", "member", "revenue", "revenue_rank")
    )


DIMENSION_REVENUE_RANKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, member, revenue,
       CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT CAST({d} AS VARCHAR) AS member,
             CAST(sum(net_revenue) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS revenue
      FROM order_facts GROUP BY 1)"""
    for d in RANK_DIMENSIONS
)


def revenue_share_of_total(orders: DataFrame, by: Sequence[str] | str = ("category",),
                           filters: Filters | None = None) -> DataFrame:
    """Completed revenue per group and its share of the whole unfiltered table's completed revenue."""
    table = measure_table(orders, ("total_revenue", "revenue_share_pct"), by, filters)
    return table.withColumnRenamed("total_revenue", "revenue")


REVENUE_SHARE_OF_TOTAL_SQL = f"""
WITH g AS (SELECT category, CAST(sum(net_revenue) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS revenue
           FROM order_facts GROUP BY category),
t AS (SELECT sum(net_revenue) FILTER (WHERE status = 'Completed') AS total FROM order_facts)
SELECT category, revenue,
       CASE WHEN revenue IS NULL THEN NULL WHEN (SELECT total FROM t) IS NULL OR (SELECT total FROM t) = 0 THEN 0.0
            ELSE {rd('revenue * 100', '(SELECT total FROM t)', 4)} END AS revenue_share_pct
FROM g
"""


def profit_margin_band(orders: DataFrame, by: Sequence[str] | str = ("product",),
                       filters: Filters | None = None) -> DataFrame:
    """Mean completed margin per group (4 places) and its band from the unrounded mean."""
    return measure_table(orders, ("avg_profit_margin_pct", "margin_band"), by, filters)


PROFIT_MARGIN_BAND_SQL = f"""
WITH g AS (SELECT product, sum(profit_margin) FILTER (WHERE status = 'Completed') * 100 AS s,
                  count(profit_margin) FILTER (WHERE status = 'Completed') AS n
           FROM order_facts GROUP BY product)
SELECT product, {rd('s', 'n', 4)} AS avg_profit_margin_pct,
       CASE WHEN n = 0 THEN '{BAND_VERY_LOW}' WHEN s >= 60 * n THEN '{BAND_HIGH}'
            WHEN s >= 45 * n THEN '{BAND_MEDIUM}' WHEN s >= 30 * n THEN '{BAND_LOW}'
            ELSE '{BAND_VERY_LOW}' END AS margin_band
FROM g
"""


def risk_measures(orders: DataFrame, by: Sequence[str] | str = ("region",), filters: Filters | None = None) -> DataFrame:
    """Orders and revenue at risk and the win rate per group."""
    return measure_table(orders, ("orders_at_risk", "revenue_at_risk", "win_rate_pct"), by, filters)


RISK_MEASURES_SQL = f"""
SELECT region,
       count(*) FILTER (WHERE status IN ('Pending', 'Cancelled', 'Returned')) AS orders_at_risk,
       CAST(sum(net_revenue) FILTER (WHERE status IN ('Pending', 'Cancelled', 'Returned')) AS DECIMAL(38,2))
         AS revenue_at_risk,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE
         {rd("count(*) FILTER (WHERE status = 'Completed') * 100", 'count(*)', 4)} END AS win_rate_pct
FROM order_facts GROUP BY region
"""


def discount_vs_target(orders: DataFrame, target_pct: float | int | str, by: Sequence[str] | str = ("channel",),
                       filters: Filters | None = None) -> DataFrame:
    """Mean completed discount (percent, 4 places) per group against a target and the gap."""
    return measure_table(orders, ("avg_discount_pct", "target_pct", "gap_pct"), by, filters, target_pct=target_pct)


DISCOUNT_VS_TARGET_SQL = f"""
SELECT channel,
       {rd("sum(discount) FILTER (WHERE status = 'Completed') * 100", "count(discount) FILTER (WHERE status = 'Completed')", 4)} AS avg_discount_pct,
       10.0 AS target_pct,
       {rd("sum(discount) FILTER (WHERE status = 'Completed') * 100 - 10 * count(discount) FILTER (WHERE status = 'Completed')", "count(discount) FILTER (WHERE status = 'Completed')", 4)} AS gap_pct
FROM order_facts GROUP BY channel
"""


def rep_scorecard(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Per rep: completed orders, revenue, profit, mean margin and revenue rank."""
    return measure_table(
        orders,
        ("total_orders", "total_revenue", "total_profit", "avg_profit_margin_pct", "revenue_rank"),
        ("sales_rep",),
        filters,
    )


REP_SCORECARD_SQL = f"""
WITH g AS (SELECT sales_rep, count(*) FILTER (WHERE status = 'Completed') AS total_orders,
                  CAST(sum(net_revenue) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS total_revenue,
                  CAST(sum(profit) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS total_profit,
                  {rd("sum(profit_margin) FILTER (WHERE status = 'Completed') * 100", "count(profit_margin) FILTER (WHERE status = 'Completed')", 4)} AS avg_profit_margin_pct
           FROM order_facts GROUP BY sales_rep)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g
"""
