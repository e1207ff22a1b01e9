"""One-row headline figures: the dataset profile, the executive KPIs and their display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import duckdb_round_div_decimal as rdd
from ..functions.numeric import money_sum, round_div, round_div_double
from ..functions.predicates import is_completed
from ..functions.text import count_text, millions_text, money_text, percent_text
from .growth import TOP_DIMENSIONS, _top_sql


def dataset_profile(orders: DataFrame) -> DataFrame:
    """Rows, columns, date range, whole-unit totals and mean margin over every row."""
    return orders.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(orders.columns)).cast("int").alias("n_cols"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.round(F.sum("net_revenue"), 0).cast("decimal(38,0)").alias("total_revenue"),
        F.round(F.sum("profit"), 0).cast("decimal(38,0)").alias("total_profit"),
        round_div_double(F.sum("profit_margin") * 100, F.count("profit_margin"), 1).alias("avg_margin_pct"),
    )


DATASET_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, 20 AS n_cols, min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(round(sum(net_revenue), 0) AS DECIMAL(38,0)) AS total_revenue,
       CAST(round(sum(profit), 0) AS DECIMAL(38,0)) AS total_profit,
       {rd('sum(profit_margin) * 100', 'count(profit_margin)', 1)} AS avg_margin_pct
FROM order_facts
"""


_WHOLE = "_all"


def kpi_row(orders: DataFrame) -> DataFrame:
    """One row of record count, date range, completed totals and the best region, category and rep.

    One scan: each order row is exploded into a whole-table pair plus one
    (dimension, member) pair per top dimension, aggregated once (partially on
    each partition), and the few grouped rows are folded into one row by a
    final aggregate. The best member is the non-null member with the largest
    completed revenue among members with completed rows; ties go to the
    smallest text.
    """
    done = is_completed()
    pairs = F.explode(
        F.array(
            F.struct(F.lit(_WHOLE).alias("dimension"), F.lit(None).cast("string").alias("member")),
            *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("member")) for d in TOP_DIMENSIONS],
        )
    ).alias("p")
    rows = orders.select(pairs, "status", "order_date", "net_revenue", "profit", "profit_margin")
    net = F.when(done, F.col("net_revenue"))
    margin = F.when(done, F.col("profit_margin"))
    grouped = rows.groupBy(F.col("p.dimension").alias("dimension"), F.col("p.member").alias("member")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(done).alias("completed"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        money_sum(net).alias("revenue"),
        money_sum(F.when(done, F.col("profit"))).alias("profit"),
        (F.sum(margin) * 100).alias("margin_sum"),
        F.count(margin).alias("margin_n"),
        F.sum(net).alias("net_sum"),
        F.count(net).alias("net_n"),
    )
    whole = F.col("dimension") == _WHOLE

    def total(c: str):
        return F.max(F.when(whole, F.col(c)))

    def best(d: str):
        eligible = (F.col("dimension") == d) & F.col("member").isNotNull() & (F.col("completed") > 0)
        ordering = F.when(eligible, F.struct(F.col("revenue").isNull(), -F.col("revenue"), F.col("member")))
        return F.min_by(F.when(eligible, F.col("member")), ordering)

    return grouped.agg(
        total("rows").alias("total_records"),
        total("completed").alias("completed_orders"),
        total("first_date").alias("first_date"),
        total("last_date").alias("last_date"),
        total("revenue").alias("total_revenue"),
        total("profit").alias("total_profit"),
        total("margin_sum").alias("_margin_sum"),
        total("margin_n").alias("_margin_n"),
        total("net_sum").alias("_net_sum"),
        total("net_n").alias("_net_n"),
        *[best(d).alias(f"top_{d}") for d in TOP_DIMENSIONS],
    )


def executive_kpis(orders: DataFrame) -> DataFrame:
    """Headline figures in one row: record count, date range, completed totals, margin,
    order value and the top region, category and rep."""
    return kpi_row(orders).select(
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        "first_date",
        "last_date",
        "total_revenue",
        "total_profit",
        round_div_double("_margin_sum", "_margin_n", 1).alias("avg_margin_pct"),
        round_div("total_revenue", "completed_orders", 2).alias("avg_order_value"),
        F.col("top_region"),
        F.col("top_category"),
        F.col("top_sales_rep").alias("top_rep"),
    )


EXECUTIVE_KPIS_SQL = f"""
WITH t AS (
  SELECT count(*) AS total_records, count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
         min(order_date) AS first_date, max(order_date) AS last_date,
         CAST(sum(net_revenue) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(profit) FILTER (WHERE status = 'Completed') AS DECIMAL(38,2)) AS total_profit,
         sum(profit_margin) FILTER (WHERE status = 'Completed') * 100 AS ms,
         count(profit_margin) FILTER (WHERE status = 'Completed') AS mn
  FROM order_facts),
tops AS ({"\nUNION ALL".join(_top_sql(d) for d in TOP_DIMENSIONS)})
SELECT total_records, completed_orders, first_date, last_date, total_revenue, total_profit,
       {rd('ms', 'mn', 1)} AS avg_margin_pct,
       {rdd('total_revenue', 'completed_orders', 2)} AS avg_order_value,
       (SELECT member FROM tops WHERE dimension = 'region') AS top_region,
       (SELECT member FROM tops WHERE dimension = 'category') AS top_category,
       (SELECT member FROM tops WHERE dimension = 'sales_rep') AS top_rep
FROM t
"""


def formatted_kpis(orders: DataFrame) -> DataFrame:
    """The KPI card as display text, e.g. ``$225.8M``, ``52.6%``, ``3,954``, ``$57,123``.

    Every figure is rounded exactly first and only then formatted, so the
    formatter's own rounding never applies.
    """
    return kpi_row(orders).select(
        millions_text("total_revenue").alias("revenue_text"),
        millions_text("total_profit").alias("profit_text"),
        percent_text(round_div("_margin_sum", "_margin_n", 1)).alias("margin_text"),
        count_text(F.coalesce("completed_orders", F.lit(0))).alias("orders_text"),
        money_text(round_div("_net_sum", "_net_n", 0)).alias("aov_text"),
        F.col("top_region"),
        F.col("top_sales_rep").alias("top_rep"),
    )
