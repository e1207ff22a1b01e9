"""An order table arranged so that a selection on any of several columns reads a small part of it.

A folder per value serves one or two columns and breaks the data into splinters for more. Here
every row gets a place on a curve through the space of all columns: each column's values are cut
into ranges that hold about equally many rows, and the bits of the range numbers take turns in the
place. Rows that lie close together on the curve are alike in all columns, so each file spans few
values of each, and the minima and maxima in the Parquet files tell a reader what to skip.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import ORDER_SCHEMA
from .tables import typed_orders

#: Selected columns; where the bits of a place don't suffice for all, the earlier ones come first.
CLUSTER_COLUMNS = ("sales_rep", "region", "category", "order_date", "status")
#: Each column's values are cut into up to 2 ^ BITS ranges.
BITS = 5
#: Folders of the written table, one per stretch of the curve.
STRETCH = "stretch"


def value_ranges(orders: DataFrame, columns: Sequence[str]) -> dict[str, list[tuple[int, str]]]:
    """The ranges of each column as (number, first value), in rising order; values as text.

    A range's number is the share of rows that come before the middle of its values. So a value that holds
    most rows gets a range of its own, however the others are spread. One aggregation counts the values of all
    columns; at most 2 ^ BITS ranges per column come back.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = orders.select(pairs.alias("p")).groupBy("p.name", "p.value").agg(F.count(F.lit(1)).alias("n")).dropna()
    upto = Window.partitionBy("name").orderBy("value")
    share = (F.sum("n").over(upto) - F.col("n") / 2) / F.sum("n").over(Window.partitionBy("name"))
    ranges = counts.withColumn("number", F.floor(share * 2**BITS)).groupBy("name", "number").agg(F.min("value").alias("first"))
    found: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for name, number, first in sorted(ranges.collect()):
        found[name].append((number, first))
    return found


def range_number(column: str, ranges: Sequence[tuple[int, str]]) -> Column:
    """The number of the range that a row's value lies in; 0 for nulls."""
    value, number = F.col(column).cast("string"), None
    for n, first in reversed(ranges):
        number = F.when(value >= first, n) if number is None else number.when(value >= first, n)
    return F.coalesce(number, F.lit(0)) if number is not None else F.lit(0)


def curve_place(ranges: Mapping[str, Sequence[tuple[int, str]]]) -> Column:
    """The place of a row on the curve: the highest bits of all range numbers, then the next ones, and so on."""
    numbers = {c: range_number(c, r) for c, r in ranges.items()}
    place = F.lit(0).cast("long")
    for bit in reversed(range(BITS)):
        for number in numbers.values():
            place = F.shiftleft(place, 1) + F.getbit(number.cast("long"), F.lit(bit))
    return place


def write_clustered_orders(
    orders: DataFrame, path: str, columns: Sequence[str] = CLUSTER_COLUMNS, file_rows: int = 2_000_000, least_files: int = 128
) -> DataFrame:
    """Writes all orders to ``path``, a new folder, clustered by ``columns``; returns them read back.

    Repeated rows stay and no value changes. The curve is cut into stretches of about ``file_rows`` rows, each with files of
    its own, so that no file spans distant stretches. A small table gets up to ``least_files`` stretches if each still holds
    about 1,000 rows, so that there is something to skip. A stretch that most rows lie in is split over many
    tasks and files. Filters on the result reach the scan, which skips whole files and pages within them.
    """
    rows = typed_orders(orders)
    n = rows.count()
    bits = min(max(n // file_rows, min(least_files, n // 1000), 1).bit_length() - 1, BITS * len(columns))
    placed = rows.withColumn("_place", curve_place(value_ranges(rows, columns)))
    placed = placed.withColumn(STRETCH, F.shiftright("_place", BITS * len(columns) - bits))
    ordered = placed.hint("rebalance", STRETCH).sortWithinPartitions(STRETCH, "_place", "order_date")
    ordered.drop("_place").write.partitionBy(STRETCH).parquet(path)
    return read_clustered_orders(orders.sparkSession, path)


def read_clustered_orders(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*ORDER_SCHEMA.fields, T.StructField(STRETCH, T.LongType())])
    return spark.read.schema(schema).parquet(path).drop(STRETCH)
