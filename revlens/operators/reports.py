"""The seventeen analyses of the order SQL suite, as DataFrame functions.

Each function takes the order table and returns one small result. They share
one plan shape: a pushed-down status filter at the scan, a partial (map-side)
hash aggregate, one shuffle on the group key, a final aggregate. Windows run
only on the aggregated rows, never on the fact table, so an unpartitioned
window here sees at most one row per month, region or rep.

Each result is paired with a DuckDB statement over the same table
(``<NAME>_SQL``) that states what it returns; the tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text, year_text
from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import duckdb_round_div_decimal as rdd
from ..functions.numeric import mean, money_sum, round_div, round_div_double
from ..schema import MONEY_TOTAL
from .filters import completed_orders


def _rows():
    return F.count(F.lit(1))


def _all_rows():
    return Window.partitionBy()


def yearly_summary(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue, profit and mean margin per order year (text)."""
    return (
        completed_orders(orders)
        .groupBy(year_text("order_date").alias("year"))
        .agg(
            _rows().alias("total_orders"),
            money_sum("net_revenue").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
            mean("profit_margin", 2, 100).alias("avg_margin_pct"),
        )
    )


YEARLY_SUMMARY_SQL = f"""
SELECT strftime(order_date, '%Y') AS year, count(*) AS total_orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit,
       {rd('sum(profit_margin) * 100', 'count(profit_margin)', 2)} AS avg_margin_pct
FROM order_facts WHERE status = 'Completed' GROUP BY 1
"""


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue, profit and mean margin per ``yyyy-MM`` month."""
    return (
        completed_orders(orders)
        .groupBy(month_text("order_date").alias("month"))
        .agg(
            _rows().alias("orders"),
            money_sum("net_revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
            mean("profit_margin", 2, 100).alias("avg_margin_pct"),
        )
    )


MONTHLY_TREND_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       {rd('sum(profit_margin) * 100', 'count(profit_margin)', 2)} AS avg_margin_pct
FROM order_facts WHERE status = 'Completed' GROUP BY 1
"""


def _quarterly(orders: DataFrame) -> DataFrame:
    return (
        completed_orders(orders)
        .groupBy(
            year_text("order_date").alias("year"),
            F.quarter("order_date").cast("int").alias("quarter"),
        )
        .agg(money_sum("net_revenue").alias("revenue"), money_sum("profit").alias("profit"))
    )


def quarterly_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue and profit per year (text) and quarter (int)."""
    return _quarterly(orders)


QUARTERLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y') AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit
FROM order_facts WHERE status = 'Completed' GROUP BY 1, 2
"""


def quarterly_yoy(orders: DataFrame) -> DataFrame:
    """Quarterly revenue beside the same quarter of the previous year, and the growth.

    The previous year is found by its number (year - 1, same quarter), so a missing
    quarter never shifts the comparison. The window runs over a few dozen aggregated rows.
    """
    year = F.col("year").cast("int")
    year_before = Window.partitionBy("quarter").orderBy(year).rangeBetween(-1, -1)
    # A missing date has no year before it.
    compared = _quarterly(orders).withColumn("prev_year_revenue", F.when(year.isNotNull(), F.max("revenue").over(year_before)))
    return compared.select(
        "year",
        "quarter",
        "revenue",
        "profit",
        "prev_year_revenue",
        round_div_double(
            (F.col("revenue") - F.col("prev_year_revenue")) * 100, F.col("prev_year_revenue"), 2
        ).alias("yoy_growth_pct"),
    )


QUARTERLY_YOY_SQL = f"""
WITH q AS ({QUARTERLY_REVENUE_SQL})
SELECT c.year, c.quarter, c.revenue, c.profit, p.revenue AS prev_year_revenue,
       {rd('(c.revenue - p.revenue) * 100', 'p.revenue', 2)} AS yoy_growth_pct
FROM q c LEFT JOIN q p
  ON c.quarter = p.quarter AND CAST(c.year AS INTEGER) - 1 = CAST(p.year AS INTEGER)
"""


def region_revenue_share(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue, profit, margin and share of completed revenue per region."""
    per_region = (
        completed_orders(orders)
        .groupBy("region")
        .agg(
            _rows().alias("orders"),
            money_sum("net_revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
            mean("profit_margin", 2, 100).alias("avg_margin_pct"),
        )
    )
    total = F.sum("revenue").over(_all_rows())
    return per_region.withColumn("revenue_share_pct", round_div_double(F.col("revenue") * 100, total, 2))


REGION_REVENUE_SHARE_SQL = f"""
WITH r AS (
  SELECT region, count(*) AS orders,
         CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
         {rd('sum(profit_margin) * 100', 'count(profit_margin)', 2)} AS avg_margin_pct
  FROM order_facts WHERE status = 'Completed' GROUP BY region)
SELECT r.*, {rd('revenue * 100', '(SELECT sum(revenue) FROM r)', 2)} AS revenue_share_pct FROM r
"""


def top_products(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k (product, category) groups with the highest completed revenue.

    Sort-and-limit plans as a top-k (TakeOrderedAndProject): each partition
    keeps its best k, so no full sort of the groups happens.
    """
    grouped = (
        completed_orders(orders)
        .groupBy("product", "category")
        .agg(
            _rows().alias("orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            money_sum("net_revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
            round_div(F.sum("unit_price"), F.count("unit_price"), 2).alias("avg_unit_price"),
            mean("discount", 2, 100).alias("avg_discount_pct"),
        )
    )
    return grouped.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("product"), F.asc_nulls_last("category")
    ).limit(k)


TOP_PRODUCTS_SQL = f"""
SELECT product, category, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       {rdd('sum(unit_price)', 'count(unit_price)', 2)} AS avg_unit_price,
       {rd('sum(discount) * 100', 'count(discount)', 2)} AS avg_discount_pct
FROM order_facts WHERE status = 'Completed' GROUP BY product, category
ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10
"""


def category_breakdown(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue, profit and mean margin per category."""
    return (
        completed_orders(orders)
        .groupBy("category")
        .agg(
            _rows().alias("orders"),
            money_sum("net_revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
            mean("profit_margin", 2, 100).alias("avg_margin_pct"),
        )
    )


CATEGORY_BREAKDOWN_SQL = f"""
SELECT category, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       {rd('sum(profit_margin) * 100', 'count(profit_margin)', 2)} AS avg_margin_pct
FROM order_facts WHERE status = 'Completed' GROUP BY category
"""


def rep_performance(orders: DataFrame) -> DataFrame:
    """Completed totals, mean margin, average order value and first and last sale per rep."""
    return (
        completed_orders(orders)
        .groupBy("sales_rep")
        .agg(
            _rows().alias("total_orders"),
            money_sum("net_revenue").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
            mean("profit_margin", 2, 100).alias("avg_margin_pct"),
            round_div(F.sum("net_revenue"), _rows(), 2).alias("avg_order_value"),
            F.min("order_date").alias("first_sale"),
            F.max("order_date").alias("last_sale"),
        )
    )


REP_PERFORMANCE_SQL = f"""
SELECT sales_rep, count(*) AS total_orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit,
       {rd('sum(profit_margin) * 100', 'count(profit_margin)', 2)} AS avg_margin_pct,
       {rdd('sum(net_revenue)', 'count(*)', 2)} AS avg_order_value,
       min(order_date) AS first_sale, max(order_date) AS last_sale
FROM order_facts WHERE status = 'Completed' GROUP BY sales_rep
"""


def rep_quarterly_trend(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per rep, year (text) and quarter."""
    return (
        completed_orders(orders)
        .groupBy(
            "sales_rep",
            year_text("order_date").alias("year"),
            F.quarter("order_date").cast("int").alias("quarter"),
        )
        .agg(_rows().alias("orders"), money_sum("net_revenue").alias("revenue"))
    )


REP_QUARTERLY_TREND_SQL = """
SELECT sales_rep, strftime(order_date, '%Y') AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
FROM order_facts WHERE status = 'Completed' GROUP BY 1, 2, 3
"""


def channel_performance(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue, profit, mean discount, mean margin and order value per channel."""
    return (
        completed_orders(orders)
        .groupBy("channel")
        .agg(
            _rows().alias("orders"),
            money_sum("net_revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
            mean("discount", 2, 100).alias("avg_discount_pct"),
            mean("profit_margin", 2, 100).alias("avg_margin_pct"),
            round_div(F.sum("net_revenue"), _rows(), 2).alias("avg_order_value"),
        )
    )


CHANNEL_PERFORMANCE_SQL = f"""
SELECT channel, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       {rd('sum(discount) * 100', 'count(discount)', 2)} AS avg_discount_pct,
       {rd('sum(profit_margin) * 100', 'count(profit_margin)', 2)} AS avg_margin_pct,
       {rdd('sum(net_revenue)', 'count(*)', 2)} AS avg_order_value
FROM order_facts WHERE status = 'Completed' GROUP BY channel
"""


def channel_category_crosstab(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per (channel, category), long form."""
    return (
        completed_orders(orders)
        .groupBy("channel", "category")
        .agg(_rows().alias("orders"), money_sum("net_revenue").alias("revenue"))
    )


CHANNEL_CATEGORY_CROSSTAB_SQL = """
SELECT channel, category, count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
FROM order_facts WHERE status = 'Completed' GROUP BY channel, category
"""


def status_funnel(orders: DataFrame) -> DataFrame:
    """Rows, share of all rows and summed revenue per status value, over every status."""
    per_status = orders.groupBy("status").agg(
        _rows().alias("order_count"), money_sum("net_revenue").alias("revenue_value")
    )
    total = F.sum("order_count").over(_all_rows())
    return per_status.select(
        "status",
        "order_count",
        round_div_double(F.col("order_count") * 100, total, 2).alias("pct_of_total"),
        "revenue_value",
    )


STATUS_FUNNEL_SQL = f"""
WITH s AS (SELECT status, count(*) AS order_count,
                  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue_value
           FROM order_facts GROUP BY status)
SELECT status, order_count,
       {rd('order_count * 100', '(SELECT sum(order_count) FROM s)', 2)} AS pct_of_total,
       revenue_value
FROM s
"""


def shipping_by_channel(orders: DataFrame) -> DataFrame:
    """Mean (1 place), fastest and slowest days to ship per channel, completed orders."""
    return (
        completed_orders(orders)
        .groupBy("channel")
        .agg(
            mean("days_to_ship", 1).alias("avg_days_to_ship"),
            F.min("days_to_ship").cast("int").alias("min_days"),
            F.max("days_to_ship").cast("int").alias("max_days"),
            _rows().alias("total_orders"),
        )
    )


SHIPPING_BY_CHANNEL_SQL = f"""
SELECT channel, {rd('sum(days_to_ship)', 'count(days_to_ship)', 1)} AS avg_days_to_ship,
       min(days_to_ship) AS min_days, max(days_to_ship) AS max_days, count(*) AS total_orders
FROM order_facts WHERE status = 'Completed' GROUP BY channel
"""


def high_value_orders(orders: DataFrame, threshold: float | int | str = 50000, k: int = 25) -> DataFrame:
    """The k largest orders of any status with net revenue strictly above ``threshold``."""
    limit = F.lit(Decimal(str(threshold)))
    return (
        orders.filter(F.col("net_revenue") > limit)
        .orderBy(F.desc("net_revenue"), F.asc_nulls_last("order_id"), F.asc_nulls_last("status"))
        .limit(k)
        .select(
            "order_id",
            "order_date",
            "sales_rep",
            "product",
            "region",
            "net_revenue",
            "profit",
            F.round(F.col("profit_margin") * 100, 2).cast("double").alias("margin_pct"),
            "status",
        )
    )


HIGH_VALUE_ORDERS_SQL = """
SELECT order_id, order_date, sales_rep, product, region, net_revenue, profit,
       CAST(round(profit_margin * 100, 2) AS DOUBLE) AS margin_pct, status
FROM order_facts WHERE net_revenue > 50000
ORDER BY net_revenue DESC, order_id ASC NULLS LAST, status ASC NULLS LAST
LIMIT 25
"""

# Discount tiers: first match wins; a NULL discount falls through to the last tier.
TIER_NONE = "0% — No Discount"
TIER_LOW = "1–5%"
TIER_MID = "6–10%"
TIER_HIGH = "11–20%"
TIER_TOP = "21%+"


def discount_tier(discount: str = "discount"):
    d = F.col(discount)
    return (
        F.when(d == 0, TIER_NONE)
        .when(d <= Decimal("0.05"), TIER_LOW)
        .when(d <= Decimal("0.10"), TIER_MID)
        .when(d <= Decimal("0.20"), TIER_HIGH)
        .otherwise(TIER_TOP)
    )


def discount_tier_rank(tier):
    """Position of a tier label in discount order, for presenting tiers."""
    labels = [TIER_NONE, TIER_LOW, TIER_MID, TIER_HIGH, TIER_TOP]
    rank = F.when(tier == labels[0], 0)
    for i, label in enumerate(labels[1:], start=1):
        rank = rank.when(tier == label, i)
    return rank


def discount_tier_impact(orders: DataFrame) -> DataFrame:
    """Completed orders, mean margin and revenue per discount tier, tiers in discount order."""
    return (
        completed_orders(orders)
        .groupBy(discount_tier().alias("discount_tier"))
        .agg(
            _rows().alias("orders"),
            mean("profit_margin", 2, 100).alias("avg_margin_pct"),
            money_sum("net_revenue").alias("total_revenue"),
        )
    )


DISCOUNT_TIER_IMPACT_SQL = f"""
SELECT CASE WHEN discount = 0 THEN '{TIER_NONE}'
            WHEN discount <= 0.05 THEN '{TIER_LOW}'
            WHEN discount <= 0.10 THEN '{TIER_MID}'
            WHEN discount <= 0.20 THEN '{TIER_HIGH}'
            ELSE '{TIER_TOP}' END AS discount_tier,
       count(*) AS orders,
       {rd('sum(profit_margin) * 100', 'count(profit_margin)', 2)} AS avg_margin_pct,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM order_facts WHERE status = 'Completed' GROUP BY 1
"""


def _dated_monthly_revenue(orders: DataFrame) -> DataFrame:
    return (
        completed_orders(orders)
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_text("order_date").alias("month"))
        .agg(money_sum("net_revenue").alias("revenue"))
    )


def cumulative_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue per dated month and its running total, never reset."""
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = _dated_monthly_revenue(orders).select(
        "month", F.coalesce("revenue", F.lit(0).cast(MONEY_TOTAL)).alias("monthly_revenue")
    )
    return monthly.withColumn(
        "cumulative_revenue", F.sum("monthly_revenue").over(running).cast(MONEY_TOTAL)
    )


CUMULATIVE_MONTHLY_REVENUE_SQL = """
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS month,
                  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,2)) AS monthly_revenue
           FROM order_facts WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1)
SELECT month, monthly_revenue,
       CAST(sum(monthly_revenue) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
         AS cumulative_revenue
FROM m
"""


def rep_rank_by_year(orders: DataFrame) -> DataFrame:
    """Dense rank of reps by completed revenue within each year; NULL revenue ranks last."""
    per_rep = (
        completed_orders(orders)
        .groupBy(year_text("order_date").alias("year"), "sales_rep")
        .agg(money_sum("net_revenue").alias("revenue"))
    )
    by_year = Window.partitionBy("year").orderBy(F.desc_nulls_last("revenue"))
    return per_rep.withColumn("rank_in_year", F.dense_rank().over(by_year).cast("int"))


REP_RANK_BY_YEAR_SQL = """
WITH r AS (SELECT strftime(order_date, '%Y') AS year, sales_rep,
                  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
           FROM order_facts WHERE status = 'Completed' GROUP BY 1, 2)
SELECT year, sales_rep, revenue,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INTEGER)
         AS rank_in_year
FROM r
"""


def mom_growth(orders: DataFrame) -> DataFrame:
    """Monthly completed revenue against the previous month that has rows."""
    by_month = Window.orderBy("month")
    monthly = _dated_monthly_revenue(orders).withColumn(
        "prev_month_revenue", F.lag("revenue").over(by_month)
    )
    return monthly.withColumn(
        "mom_growth_pct",
        round_div_double(
            (F.col("revenue") - F.col("prev_month_revenue")) * 100, F.col("prev_month_revenue"), 2
        ),
    )


MOM_GROWTH_SQL = f"""
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS month,
                  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
           FROM order_facts WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1),
l AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM m)
SELECT month, revenue, prev_month_revenue,
       {rd('(revenue - prev_month_revenue) * 100', 'prev_month_revenue', 2)} AS mom_growth_pct
FROM l
"""

# The suite in the order of the SQL file: name -> analysis over the order table.
SQL_SUITE = {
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
    "Q13": high_value_orders,
    "Q14": discount_tier_impact,
    "Q15": cumulative_monthly_revenue,
    "Q16": rep_rank_by_year,
    "Q17": mom_growth,
}
