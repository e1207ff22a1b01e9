"""The order table as a star for reports: one fact row per order, linked by keys to four dimension tables.

Reports filter and group by the small dimension tables and reach the orders through numbers. All
five tables are published together, so a reader never joins facts with dimensions of another run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import dimensions
from ..schema import ORDER_TABLE_COLUMNS
from ..session import written
from .versions import Versions

#: Columns that each numbered dimension stands for, in the order its rows are numbered by.
LINKED = {"region": ["region", "country"], "product": ["product", "category"], "rep": ["sales_rep", "region"]}
TABLES = ["orders", "calendar", *LINKED]
_REPLACED = {"order_date"}.union(*LINKED.values())
FACT_COLUMNS = ["order_id", "date_key", *[f"{d}_key" for d in LINKED], *[c for c in ORDER_TABLE_COLUMNS[1:] if c not in _REPLACED]]


def date_key(day: Column) -> Column:
    """A date as a number, such as 20240131."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("int")


def numbered(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``rows`` numbered from 1 by ``columns``, NULLs first.

    Each range of values numbers its own rows from where the ranges before it end, so no task sees them all.
    """
    ranges = written(rows.repartitionByRange(*columns).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*columns))
    return ranges.withColumn("_place", place).join(starts, "_range").select(
        (F.col("_start") + F.col("_place")).cast("bigint").alias(key), *rows.columns
    )


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> list[Column]:
    return [left[c].eqNullSafe(right[c]) for c in columns]


def write_star_schema(orders: DataFrame, folder: str) -> None:
    """Writes the five tables of ``orders``, which has one row per order, each dated."""
    orders = written(orders)
    calendar = dimensions.calendar_dimension(orders)
    calendar.select(date_key(F.col("date")).alias("date_key"), "*").write.parquet(f"{folder}/calendar")
    found = {"region": dimensions.region_dimension, "product": dimensions.product_dimension, "rep": dimensions.rep_dimension}
    facts = orders.withColumn("date_key", date_key(F.col("order_date")))
    for name, columns in LINKED.items():
        numbered(found[name](orders), columns, f"{name}_key").write.parquet(f"{folder}/{name}")
        members = orders.sparkSession.read.parquet(f"{folder}/{name}")
        facts = facts.join(members, _same(facts, members, columns)).select(*[facts[c] for c in facts.columns], f"{name}_key")
    facts.select(FACT_COLUMNS).write.parquet(f"{folder}/orders")


def read_star_schema(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that were published last under ``root``, by name."""
    folder = Versions(spark, root).current()
    if folder is None:
        raise FileNotFoundError(f"no star schema has been published under {root}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in TABLES}


def publish_star_schema(orders: DataFrame, root: str) -> dict[str, DataFrame]:
    """Replaces all five tables under ``root`` at once and returns them by name."""
    spark = orders.sparkSession
    Versions(spark, root).replace(lambda folder: write_star_schema(orders, folder))
    return read_star_schema(spark, root)


def joined_orders(star: dict[str, DataFrame]) -> DataFrame:
    """The orders with the columns of their dimensions again."""
    orders = star["orders"].join(star["calendar"].select("date_key", F.col("date").alias("order_date")), "date_key")
    orders = orders.join(star["region"], "region_key").join(star["product"], "product_key")
    return orders.join(star["rep"].drop("region"), "rep_key").select(ORDER_TABLE_COLUMNS)
