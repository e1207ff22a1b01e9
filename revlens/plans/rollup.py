"""A per-dimension rollup of the order table, and report results derived from it.

Report runs that produce many small results (the dashboard, the report
sections, the chart tables) would otherwise scan the order table once per
result. Instead the table is scanned once into decomposable sums per
(dimension, member, member2, status): each order row is exploded into one
pair per dimension (month, region, rep, category, channel, and the
channel x category pair) and a single grouped aggregation follows, partial
on each partition before the shuffle. None of the results needs more than
these keys, so the rollup's size is the sum of the dimension cardinalities
times the statuses (a few thousand rows), whatever the order count.

Each function here returns exactly what its row-level counterpart in
:mod:`revlens.operators` returns; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text
from ..functions.numeric import money_sum, round_div, round_div_double
from ..operators.explore import in_millions
from ..operators.growth import leaderboard_positions
from ..operators.reports import discount_tier
from ..schema import COMPLETED, MONEY_TOTAL

# Dimension name -> (member, second member) expressions over an order row.
ROLLUP_DIMENSIONS = {
    "month": ("month", None),
    "region": ("region", None),
    "sales_rep": ("sales_rep", None),
    "category": ("category", None),
    "channel": ("channel", None),
    "discount_tier": ("discount_tier", None),
    "channel_category": ("channel", "category"),
    "product_category": ("product", "category"),
    "rep_month": ("sales_rep", "month"),
}


def _member(name: str | None) -> Column:
    if name is None:
        return F.lit(None).cast("string")
    if name == "month":
        return month_text("order_date")
    if name == "discount_tier":
        return discount_tier()
    return F.col(name).cast("string")


def order_rollup(orders: DataFrame) -> DataFrame:
    """Decomposable sums per (dimension, member, member2, status); months are ``yyyy-MM`` text."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), _member(a).alias("member"), _member(b).alias("member2"))
                for d, (a, b) in ROLLUP_DIMENSIONS.items()
            ]
        )
    ).alias("p")
    rows = orders.select(
        pairs, "status", "order_date", "net_revenue", "profit", "profit_margin", "discount", "quantity",
        "unit_price", "days_to_ship",
    )
    keys = [F.col(f"p.{k}").alias(k) for k in ("dimension", "member", "member2")]
    return rows.groupBy(*keys, "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("net_revenue").alias("net"),
        F.sum("profit").alias("profit"),
        F.sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_n"),
        F.sum("discount").alias("discount_sum"),
        F.count("discount").alias("discount_n"),
        F.min("discount").alias("discount_min"),
        F.sum("quantity").alias("quantity_sum"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
        F.sum("days_to_ship").alias("days_sum"),
        F.count("days_to_ship").alias("days_n"),
        F.min("days_to_ship").alias("days_min"),
        F.max("days_to_ship").alias("days_max"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def keep_rollup(orders: DataFrame, work_dir: str | None) -> DataFrame:
    """The rollup written under ``work_dir`` and read back (cutting the lineage), or cached."""
    if work_dir:
        path = f"{work_dir.rstrip('/')}/rollup"
        order_rollup(orders).write.mode("overwrite").parquet(path)
        return orders.sparkSession.read.parquet(path)
    return order_rollup(orders).cache()


def is_done() -> Column:
    return F.coalesce(F.col("status") == COMPLETED, F.lit(False))


def dimension(rollup: DataFrame, d: str) -> DataFrame:
    """The rollup rows of one dimension; each order row is counted once per dimension."""
    return rollup.filter(F.col("dimension") == d)


def year_of_month() -> Column:
    return F.substring("member", 1, 4)


def by_member(rollup: DataFrame, d: str, name: str | list[str], key: Column | list[Column] | None = None,
              completed: bool = True) -> DataFrame:
    """Totals per member of dimension ``d`` (or per ``key`` of its members), completed rows by default."""
    rows = dimension(rollup, d)
    if completed:
        rows = rows.filter(is_done())
    names = [name] if isinstance(name, str) else name
    keys = [F.col("member")] if key is None else ([key] if isinstance(key, Column) else key)
    return rows.groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(
        F.sum("rows").alias("orders"),
        money_sum("net").alias("revenue"),
        money_sum("profit").alias("profit"),
        F.sum("margin_sum").alias("margin_sum"),
        F.sum("margin_n").alias("margin_n"),
        F.sum("discount_sum").alias("discount_sum"),
        F.sum("discount_n").alias("discount_n"),
        F.min("discount_min").alias("discount_min"),
        F.sum("quantity_sum").cast("bigint").alias("units_sold"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
        F.min("days_min").cast("int").alias("days_min"),
        F.max("days_max").cast("int").alias("days_max"),
        F.min("first_date").alias("first_sale"),
        F.max("last_date").alias("last_sale"),
    )


def _mean_pct(sum_col: str, n_col: str, digits: int = 2) -> Column:
    return round_div_double(F.col(sum_col) * 100, F.col(n_col), digits)


def dimension_summaries(rollup: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """As :func:`revlens.operators.explore.dimension_summaries`."""
    parts = []
    for d in dimensions:
        if d == "year":
            per = by_member(rollup, "month", "member", F.when(F.col("member").isNotNull(), year_of_month()))
        else:
            per = by_member(rollup, d, "member")
        parts.append(per.select(F.lit(d).alias("dimension"), "member", "orders", "revenue", "profit"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("margin_pct", round_div_double(F.col("profit") * 100, F.col("revenue"), 1))


def monthly_trend(rollup: DataFrame) -> DataFrame:
    """As :func:`revlens.operators.reports.monthly_trend`."""
    return by_member(rollup, "month", "month").select(
        "month", "orders", "revenue", "profit",
        round_div_double(F.col("margin_sum") * 100, F.col("margin_n"), 2).alias("avg_margin_pct"),
    )


def category_share(rollup: DataFrame) -> DataFrame:
    """As :func:`revlens.operators.explore.category_share`."""
    per = by_member(rollup, "category", "category").select("category", "revenue")
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("share_pct", round_div_double(F.col("revenue") * 100, total, 1))


def status_value_counts(rollup: DataFrame) -> DataFrame:
    """As :func:`revlens.operators.explore.status_value_counts`."""
    rows = dimension(rollup, "month").filter(F.col("status").isNotNull())
    return rows.groupBy("status").agg(F.sum("rows").alias("count"))


def quarter_year_pivot(rollup: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """As :func:`revlens.operators.explore.quarter_year_pivot`."""
    months = dimension(rollup, "month").filter(is_done() & F.col("member").isNotNull())
    months = months.select(
        year_of_month().alias("year"),
        ((F.substring("member", 6, 2).cast("int") + 2) / 3).cast("int").alias("quarter"),
        "net",
    )
    if years is not None:
        months = months.filter(F.col("year").isin([str(int(y)) for y in years]))
    grouped = months.groupBy("quarter")
    pivoted = (grouped.pivot("year", [str(int(y)) for y in years]) if years is not None else grouped.pivot("year")).agg(
        F.sum("net")
    )
    cells = [(F.col(f"`{c}`").cast("double") / F.lit(1e6)).alias(c) for c in pivoted.columns if c != "quarter"]
    return pivoted.select("quarter", *cells)


def channel_category_pivot(rollup: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """As :func:`revlens.operators.explore.channel_category_pivot`."""
    pairs = dimension(rollup, "channel_category").filter(is_done()).select(
        F.col("member").alias("channel"), F.col("member2").alias("category"), "net"
    )
    grouped = pairs.groupBy("channel")
    pivoted = (grouped.pivot("category", list(categories)) if categories else grouped.pivot("category")).agg(
        F.sum("net")
    )
    return in_millions(pivoted)


def rep_leaderboard(rollup: DataFrame) -> DataFrame:
    """As :func:`revlens.operators.growth.rep_leaderboard`."""
    per_rep = by_member(rollup, "sales_rep", "sales_rep").select("sales_rep", "orders", "revenue", "profit")
    return leaderboard_positions(per_rep)


def executive_kpis(rollup: DataFrame) -> DataFrame:
    """As :func:`revlens.operators.kpis.executive_kpis`."""
    months = dimension(rollup, "month")
    done_rows = F.when(is_done(), F.col("rows"))
    totals = months.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum(done_rows), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        money_sum(F.when(is_done(), F.col("net"))).alias("total_revenue"),
        money_sum(F.when(is_done(), F.col("profit"))).alias("total_profit"),
        round_div_double(F.sum(F.when(is_done(), F.col("margin_sum"))) * 100,
                         F.sum(F.when(is_done(), F.col("margin_n"))), 1).alias("avg_margin_pct"),
    ).withColumn("avg_order_value", round_div("total_revenue", "completed_orders", 2))
    members = None
    for d in ("region", "category", "sales_rep"):
        per = by_member(rollup, d, "member").select(F.lit(d).alias("dimension"), "member", "revenue")
        members = per if members is None else members.unionByName(per)

    def best(d: str) -> Column:
        eligible = (F.col("dimension") == d) & F.col("member").isNotNull()
        ordering = F.when(eligible, F.struct(F.col("revenue").isNull(), -F.col("revenue"), F.col("member")))
        return F.min_by(F.when(eligible, F.col("member")), ordering)

    tops = members.agg(best("region").alias("top_region"), best("category").alias("top_category"),
                       best("sales_rep").alias("top_rep"))
    # Two single-row results folded into one row by one aggregate (each column is set in one of them).
    columns = ["total_records", "completed_orders", "first_date", "last_date", "total_revenue", "total_profit",
               "avg_margin_pct", "avg_order_value", "top_region", "top_category", "top_rep"]
    stacked = totals.unionByName(tops, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


# --- the SQL suite ---------------------------------------------------------------------


def _year_quarter() -> list[Column]:
    quarter = ((F.substring("member", 6, 2).cast("int") + 2) / 3).cast("int")
    return [F.when(F.col("member").isNotNull(), year_of_month()), quarter]


def yearly_summary(rollup: DataFrame) -> DataFrame:
    per = by_member(rollup, "month", "year", F.when(F.col("member").isNotNull(), year_of_month()))
    return per.select(F.col("year"), F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"),
                      F.col("profit").alias("total_profit"), _mean_pct("margin_sum", "margin_n").alias("avg_margin_pct"))


def _quarterly(rollup: DataFrame) -> DataFrame:
    return by_member(rollup, "month", ["year", "quarter"], _year_quarter()).select("year", "quarter", "revenue", "profit")


def quarterly_revenue(rollup: DataFrame) -> DataFrame:
    return _quarterly(rollup)


def quarterly_yoy(rollup: DataFrame) -> DataFrame:
    cur = _quarterly(rollup)
    prev = cur.select(F.col("year").alias("p_year"), F.col("quarter").alias("p_quarter"),
                      F.col("revenue").alias("prev_year_revenue"))
    joined = cur.join(prev, (F.col("quarter") == F.col("p_quarter"))
                      & (F.col("year").cast("int") - 1 == F.col("p_year").cast("int")), "left")
    return joined.select(
        "year", "quarter", "revenue", "profit", "prev_year_revenue",
        round_div_double((F.col("revenue") - F.col("prev_year_revenue")) * 100, F.col("prev_year_revenue"), 2)
        .alias("yoy_growth_pct"),
    )


def region_revenue_share(rollup: DataFrame) -> DataFrame:
    per = by_member(rollup, "region", "region").select(
        "region", "orders", "revenue", "profit", _mean_pct("margin_sum", "margin_n").alias("avg_margin_pct"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("revenue_share_pct", round_div_double(F.col("revenue") * 100, total, 2))


def top_products(rollup: DataFrame, k: int = 10) -> DataFrame:
    per = by_member(rollup, "product_category", ["product", "category"], [F.col("member"), F.col("member2")])
    out = per.select(
        "product", "category", "orders", "units_sold", "revenue", "profit",
        round_div("price_sum", "price_n", 2).alias("avg_unit_price"),
        _mean_pct("discount_sum", "discount_n").alias("avg_discount_pct"),
    )
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product"), F.asc_nulls_last("category")).limit(k)


def category_breakdown(rollup: DataFrame) -> DataFrame:
    return by_member(rollup, "category", "category").select(
        "category", "orders", "revenue", "profit", _mean_pct("margin_sum", "margin_n").alias("avg_margin_pct"))


def rep_performance(rollup: DataFrame) -> DataFrame:
    return by_member(rollup, "sales_rep", "sales_rep").select(
        "sales_rep", F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"), _mean_pct("margin_sum", "margin_n").alias("avg_margin_pct"),
        round_div("revenue", "orders", 2).alias("avg_order_value"), "first_sale", "last_sale",
    )


def rep_quarterly_trend(rollup: DataFrame) -> DataFrame:
    quarter = ((F.substring("member2", 6, 2).cast("int") + 2) / 3).cast("int")
    year = F.when(F.col("member2").isNotNull(), F.substring("member2", 1, 4))
    per = by_member(rollup, "rep_month", ["sales_rep", "year", "quarter"], [F.col("member"), year, quarter])
    return per.select("sales_rep", "year", "quarter", "orders", "revenue")


def channel_performance(rollup: DataFrame) -> DataFrame:
    return by_member(rollup, "channel", "channel").select(
        "channel", "orders", "revenue", "profit", _mean_pct("discount_sum", "discount_n").alias("avg_discount_pct"),
        _mean_pct("margin_sum", "margin_n").alias("avg_margin_pct"),
        round_div("revenue", "orders", 2).alias("avg_order_value"),
    )


def channel_category_crosstab(rollup: DataFrame) -> DataFrame:
    per = by_member(rollup, "channel_category", ["channel", "category"], [F.col("member"), F.col("member2")])
    return per.select("channel", "category", "orders", "revenue")


def status_funnel(rollup: DataFrame) -> DataFrame:
    per = dimension(rollup, "month").groupBy("status").agg(
        F.sum("rows").alias("order_count"), money_sum("net").alias("revenue_value"))
    total = F.sum("order_count").over(Window.partitionBy())
    return per.select("status", "order_count",
                      round_div_double(F.col("order_count") * 100, total, 2).alias("pct_of_total"), "revenue_value")


def shipping_by_channel(rollup: DataFrame) -> DataFrame:
    return by_member(rollup, "channel", "channel").select(
        "channel", round_div_double("days_sum", "days_n", 1).alias("avg_days_to_ship"),
        F.col("days_min").alias("min_days"), F.col("days_max").alias("max_days"), F.col("orders").alias("total_orders"),
    )


def discount_tier_impact(rollup: DataFrame) -> DataFrame:
    return by_member(rollup, "discount_tier", "discount_tier").select(
        "discount_tier", "orders", _mean_pct("margin_sum", "margin_n").alias("avg_margin_pct"),
        F.col("revenue").alias("total_revenue"),
    )


def _dated_months(rollup: DataFrame) -> DataFrame:
    return by_member(rollup, "month", "month").filter(F.col("month").isNotNull()).select("month", "revenue")


def cumulative_monthly_revenue(rollup: DataFrame) -> DataFrame:
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = _dated_months(rollup).select(
        "month", F.coalesce("revenue", F.lit(0).cast(MONEY_TOTAL)).alias("monthly_revenue"))
    return monthly.withColumn("cumulative_revenue", F.sum("monthly_revenue").over(running).cast(MONEY_TOTAL))


def rep_rank_by_year(rollup: DataFrame) -> DataFrame:
    year = F.when(F.col("member2").isNotNull(), F.substring("member2", 1, 4))
    per = by_member(rollup, "rep_month", ["year", "sales_rep"], [year, F.col("member")]).select(
        "year", "sales_rep", "revenue")
    by_year = Window.partitionBy("year").orderBy(F.desc_nulls_last("revenue"))
    return per.withColumn("rank_in_year", F.dense_rank().over(by_year).cast("int"))


def mom_growth(rollup: DataFrame) -> DataFrame:
    monthly = _dated_months(rollup).withColumn("prev_month_revenue", F.lag("revenue").over(Window.orderBy("month")))
    return monthly.withColumn(
        "mom_growth_pct",
        round_div_double((F.col("revenue") - F.col("prev_month_revenue")) * 100, F.col("prev_month_revenue"), 2),
    )


# Each analysis of the SQL suite from the rollup, in the order of the SQL file;
# Q13 (individual high-value orders) needs the order rows.
SQL_SUITE_FROM_ROLLUP = {
    "Q1": yearly_summary,
    "Q2": monthly_trend,
    "Q3": quarterly_yoy,
    "Q4": region_revenue_share,
    "Q5": top_products,
    "Q6": category_breakdown,
    "Q7": rep_performance,
    "Q8": rep_quarterly_trend,
    "Q9": channel_performance,
    "Q10": channel_category_crosstab,
    "Q11": status_funnel,
    "Q12": shipping_by_channel,
    "Q14": discount_tier_impact,
    "Q15": cumulative_monthly_revenue,
    "Q16": rep_rank_by_year,
    "Q17": mom_growth,
}
