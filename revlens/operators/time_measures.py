"""Time-intelligence measures at the period ends of a dense calendar.

Completed revenue is first aggregated to one row per (member, day), in one
scan of the orders, and written; that table is bounded by the days and members that
occur, whatever the order volume. Every period of the calendar adds a row without
revenue on its last day, for each member. Running, to-date and rolling sums are
windows over these few rows, read at the added ones, so they carry through empty periods.

Rules shared by all measures: the measure's own status test (completed)
replaces a status filter; other non-date filters apply before summing; date
filters (``years``, ``quarters``) only select output periods, so slicing to
one year keeps its prior year available.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import GRAINS, period_end, period_start
from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import round_div_double
from ..functions.predicates import Filters, is_completed, slice_condition
from ..schema import MONEY_TOTAL
from ..session import written


def _zero() -> Column:
    return F.lit(0).cast(MONEY_TOTAL)


def _as_list(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _output_period_filter(filters: Filters | None) -> Column:
    cond = F.lit(True)
    years = (filters or {}).get("years")
    quarters = (filters or {}).get("quarters")
    if years:
        cond = cond & F.year("period_start").isin([int(y) for y in years])
    if quarters:
        cond = cond & F.quarter("period_start").isin([int(q) for q in quarters])
    return cond


#: Length of each grain's periods.
_STEPS = {"day": "1 DAY", "month": "1 MONTH", "quarter": "3 MONTH", "year": "1 YEAR"}


def _date(value: dt.date | str | None, default: dt.date | None) -> dt.date | None:
    return default if value is None else dt.date.fromisoformat(value) if isinstance(value, str) else value


class DailySeries:
    """Completed revenue per member and day within a calendar, summed up per period.

    The calendar spans whole years around all order dates unless ``start`` or ``end`` say
    otherwise. Members are those with an order of any status that passes the filters.
    """

    def __init__(
        self,
        orders: DataFrame,
        by: Sequence[str] | str | None = None,
        filters: Filters | None = None,
        start: dt.date | str | None = None,
        end: dt.date | str | None = None,
    ):
        self.by = _as_list(by)
        self.filters = filters
        narrowing = {k: v for k, v in (filters or {}).items() if k not in ("status", "years", "quarters") and v}
        passes = F.coalesce(slice_condition(narrowing), F.lit(False)) if narrowing else F.lit(True)
        self.days = written(
            orders.groupBy(*self.by, F.col("order_date").alias("date")).agg(
                F.sum(F.when(is_completed() & passes, F.col("net_revenue"))).cast(MONEY_TOTAL).alias("day_revenue"),
                F.max(passes).alias("passes"),
            )
        )
        first, last = self.days.agg(F.min("date"), F.max("date")).first()
        self.start = _date(start, first and dt.date(first.year, 1, 1))
        self.end = _date(end, last and dt.date(last.year, 12, 31))

    def _period_ends(self, grain: str) -> DataFrame:
        """``period_start`` and the ``date`` of the last day in the calendar, for every member and period."""
        spark = self.days.sparkSession
        members = self.days.filter("passes").select(*self.by).distinct() if self.by else spark.range(1).select()
        if self.start is None or self.end is None or self.start > self.end:
            members, start, end = members.limit(0), F.current_date(), F.current_date()
        else:
            start, end = F.lit(self.start), F.lit(self.end)
        starts = F.sequence(period_start(start, grain), end, F.expr(f"INTERVAL {_STEPS[grain]}"))
        periods = members.select(*self.by, F.explode(starts).alias("period_start"))
        return periods.withColumn("date", F.least(period_end("period_start", grain), end))

    def periods(self, grain: str, running: Mapping[str, str | None] | None = None, before: Column | None = None) -> DataFrame:
        """One row per member and period: ``period_start``, ``revenue`` (0 when empty) and running sums.

        ``running`` names sums up to the period's last day, with the span (``year``, ``quarter``, ``month``)
        in which each starts anew, or None. With ``before``, a day worked out from the last day
        (``date``), the sums leave out what lies up to that day.
        """
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")
        names = list(running or {})
        ends = self._period_ends(grain).withColumn("sign", F.lit(1))
        if before is not None:
            ends = ends.union(ends.withColumn("date", before).withColumn("sign", F.lit(-1)))
        paid = self.days.filter(F.col("date").between(F.lit(self.start), F.lit(self.end)) & F.col("day_revenue").isNotNull())
        rows = paid.select(*self.by, "date", "day_revenue").unionByName(
            ends.withColumn("day_revenue", _zero()), allowMissingColumns=True
        )
        in_period = Window.partitionBy(*self.by, period_start("date", grain))

        def upto(span: str | None) -> Column:
            parts = [] if span is None else [F.trunc("date", span)]
            # All rows of a day count at once, whatever their order.
            return F.sum("day_revenue").over(Window.partitionBy(*self.by, *parts).orderBy("date"))

        summed = rows.select(
            *self.by,
            "period_start",
            "sign",
            F.sum("day_revenue").over(in_period).cast(MONEY_TOTAL).alias("revenue"),
            *(upto(span).cast(MONEY_TOTAL).alias(name) for name, span in (running or {}).items()),
        ).filter("sign IS NOT NULL")
        if before is None:
            return summed.drop("sign")
        return summed.groupBy(*self.by, "period_start").agg(
            F.max(F.when(F.col("sign") == 1, F.col("revenue"))).alias("revenue"),
            *(F.sum(F.col(name) * F.col("sign")).cast(MONEY_TOTAL).alias(name) for name in names),
        )

    def matched(self, left: DataFrame, right: DataFrame, date: str) -> DataFrame:
        """``left`` with the columns of ``right`` for the same member, NULL ones too, and ``date``."""
        keys = [*self.by, date]
        right = right.select(*(F.col(k).alias(f"_r_{k}") for k in keys), *(c for c in right.columns if c not in keys))
        same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in self.by]
        joined = left.join(right, [*same, F.col(date) == F.col(f"_r_{date}")], "left")
        return joined.drop(*(f"_r_{k}" for k in keys))

    def finish(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.filter(_output_period_filter(self.filters)).select(*self.by, "period_start", *columns)


def _series(orders: DataFrame | DailySeries, by, filters: Filters | None, start, end) -> DailySeries:
    """The daily series of the orders; one that is given already serves several measures."""
    return orders if isinstance(orders, DailySeries) else DailySeries(orders, by, filters, start, end)


def revenue_prior_year(orders: DataFrame | DailySeries, grain: str = "month", by=None, filters: Filters | None = None,
                       start=None, end=None) -> DataFrame:
    """Completed revenue per period beside the same period one year earlier.

    0 when that earlier period lies in the calendar but is empty; NULL when it
    precedes the calendar. At day grain 29 February looks back to 28 February.
    """
    series = _series(orders, by, filters, start, end)
    periods = series.periods(grain)
    prior = periods.select(
        *series.by, F.col("period_start").alias("_py_start"), F.col("revenue").alias("_py_revenue")
    )
    cur = periods.withColumn("_py_start", F.add_months("period_start", -12))
    joined = series.matched(cur, prior, "_py_start")
    revenue_py = F.when(F.col("_py_start") < F.lit(series.start), F.lit(None).cast(MONEY_TOTAL)).otherwise(
        F.coalesce(F.col("_py_revenue"), _zero())
    )
    return series.finish(joined.withColumn("revenue_py", revenue_py), ["revenue", "revenue_py"])


def revenue_yoy_growth(orders: DataFrame | DailySeries, grain: str = "month", by=None, filters: Filters | None = None,
                       start=None, end=None) -> DataFrame:
    """Year-over-year growth of completed revenue per period (4 places); 0 without prior revenue."""
    series = _series(orders, by, filters, start, end)
    py = revenue_prior_year(series, grain)
    growth = round_div_double((F.col("revenue") - F.col("revenue_py")) * 100, F.col("revenue_py"), 4)
    return py.select(*series.by, "period_start", "revenue", F.coalesce(growth, F.lit(0.0)).alias("revenue_yoy_growth_pct"))


def revenue_to_date(orders: DataFrame | DailySeries, grain: str = "month", by=None, filters: Filters | None = None,
                    start=None, end=None) -> DataFrame:
    """Year-, quarter- and month-to-date completed revenue as of each period's last day."""
    series = _series(orders, by, filters, start, end)
    spans = {"revenue_ytd": "year", "revenue_qtd": "quarter", "revenue_mtd": "month"}
    return series.finish(series.periods(grain, spans), ["revenue", *spans])


def running_total_revenue(orders: DataFrame | DailySeries, grain: str = "month", by=None, filters: Filters | None = None,
                          start=None, end=None) -> DataFrame:
    """Completed revenue from the calendar's first day to each period's last day."""
    series = _series(orders, by, filters, start, end)
    return series.finish(series.periods(grain, {"running_total": None}), ["revenue", "running_total"])


def rolling_window_start(end: Column) -> Column:
    """First day of the three-month window ending on ``end``.

    At a month end: the first day of the month two months back. Otherwise the
    day after the same day three months earlier (clamped to that month's end).
    """
    month_end = end == F.last_day(end)
    return F.when(month_end, F.trunc(F.add_months(end, -2), "month")).otherwise(
        F.date_add(F.add_months(end, -3), 1)
    )


def rolling_3m_revenue(orders: DataFrame | DailySeries, grain: str = "month", by=None, filters: Filters | None = None,
                       start=None, end=None) -> DataFrame:
    """Completed revenue over the three calendar months ending on each period's last day.

    It is the running total at that day less the one on the day before the window.
    """
    series = _series(orders, by, filters, start, end)
    before = F.date_sub(rolling_window_start(F.col("date")), 1)
    return series.finish(series.periods(grain, {"rolling_3m": None}, before), ["revenue", "rolling_3m"])


# --- DuckDB statements for the monthly defaults --------------------------------------

_MONTHS_SQL = """
b AS (SELECT make_date(year(min(order_date)), 1, 1) AS s, make_date(year(max(order_date)), 12, 31) AS e
      FROM order_facts),
p AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS period_start FROM b),
r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS ps, sum(net_revenue) AS rev
      FROM order_facts WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1),
x AS (SELECT p.period_start, CAST(coalesce(r.rev, 0) AS DECIMAL(38,2)) AS revenue
      FROM p LEFT JOIN r ON r.ps = p.period_start)"""

REVENUE_PRIOR_YEAR_SQL = f"""
WITH {_MONTHS_SQL}
SELECT c.period_start, c.revenue,
       CASE WHEN c.period_start - INTERVAL 12 MONTH < (SELECT s FROM b) THEN NULL
            ELSE coalesce(p.revenue, 0) END AS revenue_py
FROM x c LEFT JOIN x p ON p.period_start = c.period_start - INTERVAL 12 MONTH
"""

REVENUE_YOY_GROWTH_SQL = f"""
WITH {_MONTHS_SQL},
y AS (SELECT c.period_start, c.revenue,
             CASE WHEN c.period_start - INTERVAL 12 MONTH < (SELECT s FROM b) THEN NULL
                  ELSE coalesce(p.revenue, 0) END AS py
      FROM x c LEFT JOIN x p ON p.period_start = c.period_start - INTERVAL 12 MONTH)
SELECT period_start, revenue, coalesce({rd('(revenue - py) * 100', 'py', 4)}, 0.0) AS revenue_yoy_growth_pct FROM y
"""

REVENUE_TO_DATE_SQL = f"""
WITH {_MONTHS_SQL}
SELECT period_start, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(period_start) ORDER BY period_start) AS DECIMAL(38,2)) AS revenue_ytd,
       CAST(sum(revenue) OVER (PARTITION BY year(period_start), quarter(period_start) ORDER BY period_start)
            AS DECIMAL(38,2)) AS revenue_qtd,
       revenue AS revenue_mtd
FROM x
"""

RUNNING_TOTAL_REVENUE_SQL = f"""
WITH {_MONTHS_SQL}
SELECT period_start, revenue, CAST(sum(revenue) OVER (ORDER BY period_start) AS DECIMAL(38,2)) AS running_total FROM x
"""

ROLLING_3M_REVENUE_SQL = f"""
WITH {_MONTHS_SQL}
SELECT period_start, revenue,
       CAST(sum(revenue) OVER (ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS rolling_3m
FROM x
"""
