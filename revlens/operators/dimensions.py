"""Dimension tables used to slice the order table, and the calendar relationship.

The calendar has one row per day, so its size is bounded by its date span
(366 rows per year), not by the order volume. The other dimensions are the
distinct member pairs found in the orders; distinct runs as a partial
aggregate on each partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_name, quarter_label, week_no

CALENDAR_COLUMNS = ["year", "quarter", "month", "month_name", "week_no"]


def calendar_fields(d: Column) -> list[Column]:
    """year, quarter label, month, month name and week number of a date column."""
    return [
        F.year(d).cast("int").alias("year"),
        quarter_label(d).alias("quarter"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        week_no(d).alias("week_no"),
    ]


def _as_date(value: dt.date | str | None) -> Column | None:
    if value is None:
        return None
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def calendar_bounds(orders: DataFrame) -> DataFrame:
    """One row: 1 January of the earliest and 31 December of the latest order year."""
    return orders.agg(
        F.make_date(F.year(F.min("order_date")), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year(F.max("order_date")), F.lit(12), F.lit(31)).alias("end"),
    )


def calendar_dimension(
    orders: DataFrame | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with its calendar fields.

    Missing bounds default to whole calendar years around the non-null order
    dates. The bounds stay inside Spark (a one-row aggregate), so no data is
    collected to build the calendar.
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo is None or hi is None:
        if orders is None:
            raise ValueError("orders are needed to default the calendar bounds")
        bounds = calendar_bounds(orders)
        bounds = bounds.select(
            (lo if lo is not None else F.col("start")).alias("start"),
            (hi if hi is not None else F.col("end")).alias("end"),
        )
    else:
        session = spark or (orders.sparkSession if orders is not None else SparkSession.active())
        bounds = session.range(1).select(lo.alias("start"), hi.alias("end"))
    days = bounds.filter(F.col("start").isNotNull() & (F.col("start") <= F.col("end"))).select(
        F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select("date", *calendar_fields(F.col("date")))


def _calendar_sql() -> str:
    return """
WITH b AS (SELECT make_date(year(min(order_date)), 1, 1) AS s, make_date(year(max(order_date)), 12, 31) AS e
           FROM order_facts),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, CAST(year(date) AS INTEGER) AS year, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
       CAST(month(date) AS INTEGER) AS month, strftime(date, '%b') AS month_name,
       CAST(floor((dayofyear(date) + dayofweek(make_date(year(date), 1, 1)) - 1) / 7) + 1 AS INTEGER) AS week_no
FROM d
"""


CALENDAR_DIMENSION_SQL = _calendar_sql()


def region_dimension(orders: DataFrame) -> DataFrame:
    """Distinct (region, country) pairs as stored; NULL counts as a value."""
    return orders.select("region", "country").distinct()


REGION_DIMENSION_SQL = "SELECT DISTINCT region, country FROM order_facts"


def product_dimension(orders: DataFrame) -> DataFrame:
    """Distinct (product, category) pairs as stored."""
    return orders.select("product", "category").distinct()


PRODUCT_DIMENSION_SQL = "SELECT DISTINCT product, category FROM order_facts"


def rep_dimension(orders: DataFrame) -> DataFrame:
    """Distinct (sales_rep, region) pairs: reps sell in several regions, so the pair is the key."""
    return orders.select("sales_rep", "region").distinct()


REP_DIMENSION_SQL = "SELECT DISTINCT sales_rep, region FROM order_facts"


def orders_with_calendar(orders: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Each order with the calendar fields of its order_date; never adds or drops rows.

    With the default calendar, which by construction spans every order date,
    the many-to-one lookup equals evaluating the calendar's own expressions on
    order_date, so no join or shuffle is needed. A caller-supplied calendar is
    joined on date = order_date; it holds one row per day, so it is broadcast.
    """
    if calendar is None:
        return orders.select("*", *calendar_fields(F.col("order_date")))
    cal = calendar.select(F.col("date").alias("_cal_date"), *CALENDAR_COLUMNS)
    joined = orders.join(F.broadcast(cal), orders["order_date"] == cal["_cal_date"], "left")
    return joined.drop("_cal_date")


ORDERS_WITH_CALENDAR_SQL = """
SELECT o.*, CAST(year(order_date) AS INTEGER) AS year, 'Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%b') AS month_name,
       CAST(floor((dayofyear(order_date) + dayofweek(make_date(year(order_date), 1, 1)) - 1) / 7) + 1 AS INTEGER)
         AS week_no
FROM order_facts o
"""
