"""Row filters over the order table: completed, at-risk and slicer selections.

All three are narrow transformations (no shuffle); the status and date
conditions are pushed to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import Filters, slice_condition
from ..schema import AT_RISK_STATUSES, COMPLETED


def completed_orders(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``"Completed"``; repeated rows stay repeated.

    A plain equality (NULL drops out of a filter anyway) so Spark pushes it
    to the Parquet scan.
    """
    return orders.filter(F.col("status") == COMPLETED)


def at_risk_orders(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly Pending, Cancelled or Returned."""
    return orders.filter(F.col("status").isin(AT_RISK_STATUSES))


def slice_orders(orders: DataFrame, filters: Filters | None = None, **lists) -> DataFrame:
    """Rows matching every given slicer list (any value within a list).

    Fields: ``years``, ``quarters``, ``region``, ``country``, ``sales_rep``,
    ``category``, ``product``, ``channel``, ``status``. An empty or absent list
    does not filter; a NULL value matches no list.
    """
    merged = dict(filters or {})
    merged.update(lists)
    return orders.filter(slice_condition(merged))


COMPLETED_ORDERS_SQL = "SELECT * FROM order_facts WHERE status = 'Completed'"

AT_RISK_ORDERS_SQL = (
    "SELECT * FROM order_facts WHERE status IN ('Pending', 'Cancelled', 'Returned')"
)

# With no slicer lists every row is kept.
SLICE_ORDERS_SQL = "SELECT * FROM order_facts"

# An example selection and the rows it keeps.
SLICE_EXAMPLE = {"years": [2023, 2024], "region": ["Boreal", "Orient"], "channel": ["Web", "Field"]}
SLICE_EXAMPLE_SQL = """
SELECT * FROM order_facts
WHERE year(order_date) IN (2023, 2024)
  AND region IN ('Boreal', 'Orient')
  AND channel IN ('Web', 'Field')
"""


def preview_rows(orders: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` rows by order_id, then loaded_at, then status (NULLs last), unchanged.

    Sort-and-limit plans as a top-k: each partition keeps its first n rows and
    only those are merged, so the table is never fully sorted.
    """
    return orders.orderBy(
        F.asc_nulls_last("order_id"), F.asc_nulls_last("loaded_at"), F.asc_nulls_last("status")
    ).limit(n)


PREVIEW_ROWS_SQL = """
SELECT * FROM order_facts ORDER BY order_id ASC NULLS LAST, loaded_at ASC NULLS LAST, status ASC NULLS LAST
LIMIT 500
"""
