"""Publishing the order table that its declared schema promises.

The loaded order table repeats orders, lacks required fields and spells names in several
ways. The published one has one current row per order, every required field, and names
as the domain tables spell them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import folded
from ..operators.quality import DEDUPLICATE_ORDERS_SQL, deduplicate_orders
from ..schema import AT_RISK_STATUSES, COMPLETED, ORDER_TABLE_COLUMNS, REQUIRED_COLUMNS
from .tables import replace_orders_table

STATUSES = [COMPLETED, *AT_RISK_STATUSES]


def lacks_required() -> Column:
    """Whether a row misses a field that the declared table requires."""
    return reduce(lambda a, b: a | b, (F.col(c).isNull() for c in REQUIRED_COLUMNS))


def with_known_spelling(orders: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``column`` spelled as in ``names`` where the two differ only in case or outer white space.

    Other values stay. Where ``names`` itself has several spellings, each of them
    stays and others become the least. The names are a short list, which Spark broadcasts.
    """
    key, known = f"{column}__key", f"{column}__known"
    spelled = names.select(F.col(column).alias(known)).dropna().groupBy(folded(known).alias(key)).agg(
        F.array_sort(F.collect_set(known)).alias(known)
    )
    stays = F.col(known).isNull() | F.array_contains(known, F.col(column))
    found = orders.join(spelled, folded(column) == F.col(key), "left")
    return found.withColumn(column, F.when(stays, F.col(column)).otherwise(F.col(known)[0])).select(orders.columns)


def conformed_orders(
    orders: DataFrame, territories: DataFrame, product_catalog: DataFrame, channel_terms: DataFrame, rep_roster: DataFrame
) -> DataFrame:
    """One current row per order that has all required fields, with names and status in their declared spelling.

    Incomplete rows take no part, so an order may fall back on an earlier complete row. A
    missing discount becomes 0; unknown names stay. Running it on its own output changes nothing.
    """
    rows = deduplicate_orders(orders.filter(~lacks_required()))
    for names, columns in (
        (territories, ["region", "country"]),
        (rep_roster, ["sales_rep"]),
        (product_catalog, ["category", "product"]),
        (channel_terms, ["channel"]),
    ):
        for column in columns:
            rows = with_known_spelling(rows, column, names)
    status = F.col("status")
    for known in STATUSES:
        status = F.when(folded("status") == known.lower(), known).otherwise(status)
    discount = F.coalesce("discount", F.lit(0).cast(orders.schema["discount"].dataType))
    return rows.withColumn("status", status).withColumn("discount", discount).select(ORDER_TABLE_COLUMNS)


def publish_conformed_orders(
    orders: DataFrame,
    territories: DataFrame,
    product_catalog: DataFrame,
    channel_terms: DataFrame,
    rep_roster: DataFrame,
    name: str,
    location_root: str,
) -> DataFrame:
    """Replaces table ``name`` with the conformed orders and ``<name>_quarantine`` with the incomplete rows."""
    replace_orders_table(orders.filter(lacks_required()), f"{name}_quarantine", location_root)
    conformed = conformed_orders(orders, territories, product_catalog, channel_terms, rep_roster)
    return replace_orders_table(conformed, name, location_root)


def _spelling_sql(column: str, table: str) -> str:
    return (
        f"coalesce((SELECT min(n.{column}) FROM {table} n WHERE lower(trim(n.{column})) = lower(trim(o.{column}))), "
        f"o.{column}) AS {column}"
    )


CONFORM_ORDERS_SQL = f"""
WITH complete AS (SELECT * FROM order_facts WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED_COLUMNS)}),
newest AS ({DEDUPLICATE_ORDERS_SQL.replace('FROM order_facts', 'FROM complete')})
SELECT order_id, order_date, ship_date, {_spelling_sql('region', 'territories')}, {_spelling_sql('country', 'territories')},
       {_spelling_sql('sales_rep', 'rep_roster')}, {_spelling_sql('category', 'product_catalog')},
       {_spelling_sql('product', 'product_catalog')}, {_spelling_sql('channel', 'channel_terms')},
       quantity, unit_price, coalesce(discount, 0) AS discount, gross_revenue, net_revenue, cogs, profit, profit_margin,
       CASE lower(trim(status)) {' '.join(f"WHEN '{s.lower()}' THEN '{s}'" for s in STATUSES)} ELSE status END AS status,
       days_to_ship, loaded_at
FROM newest o
"""
