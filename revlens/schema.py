"""Column layout of the order tables.

The order table holds one row per order of one product. Money is exact
decimal so that sums do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)
PRICE = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(4, 3)
MARGIN = T.DecimalType(9, 4)

# The nineteen business columns, in table order.
ORDER_FIELDS: list[T.StructField] = [
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("sales_rep", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", PRICE),
    T.StructField("discount", DISCOUNT),
    T.StructField("gross_revenue", MONEY),
    T.StructField("net_revenue", MONEY),
    T.StructField("cogs", MONEY),
    T.StructField("profit", MONEY),
    T.StructField("profit_margin", MARGIN),
    T.StructField("status", T.StringType()),
    T.StructField("days_to_ship", T.IntegerType()),
]

ORDER_COLUMNS: list[str] = [f.name for f in ORDER_FIELDS]

# The loaded order table adds the time each row reached it.
LOADED_AT = T.StructField("loaded_at", T.TimestampNTZType())
ORDER_SCHEMA = T.StructType(ORDER_FIELDS + [LOADED_AT])
ORDER_TABLE_COLUMNS: list[str] = ORDER_COLUMNS + ["loaded_at"]

# Business columns only (no load time), as written by the generator and CSV exports.
ORDER_CORE_SCHEMA = T.StructType(ORDER_FIELDS)

# Raw CSV feed: one row per data line, every order field as text.
FEED_META_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
]
FEED_SCHEMA = T.StructType(
    FEED_META_FIELDS + [T.StructField(name, T.StringType()) for name in ORDER_COLUMNS]
)

# Typed feed rows keep their provenance columns after the order fields.
TYPED_FEED_SCHEMA = T.StructType(ORDER_FIELDS + FEED_META_FIELDS)

# Columns that the declared table requires to be present.
REQUIRED_COLUMNS = [
    "order_date",
    "region",
    "sales_rep",
    "category",
    "product",
    "channel",
    "quantity",
    "unit_price",
    "status",
]

# Status values with a defined meaning; matching is exact (case and spaces matter).
COMPLETED = "Completed"
AT_RISK_STATUSES = ["Pending", "Cancelled", "Returned"]

DIMENSION_TABLES = ["territories", "product_catalog", "channel_terms", "rep_roster"]
