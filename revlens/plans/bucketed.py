"""An order table in buckets of order ids, so that a merge moves only the incoming rows.

Stored orders lie in the bucket of their id. A merge sends each incoming row to the machine that
reads its bucket; the stored rows are read, compared and written again without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import latest_per_order
from ..schema import ORDER_TABLE_COLUMNS
from .refresh import STORED_COLUMNS, STORED_SCHEMA, TIE_ORDER
from .versions import Versions

#: Rows that a bucket should hold at most, as a merge sorts a bucket in one task.
BUCKET_ROWS = 250_000
_RANKED = TIE_ORDER + [c for c in STORED_COLUMNS if c not in TIE_ORDER]


class BucketedOrders:
    """The newest statement of each order under ``root``, in ``buckets`` buckets.

    A merge sorts each bucket in one task, see ``BUCKET_ROWS``. Another number of buckets is another
    table, so build it by merging the ``table`` of the old one.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self._versions = Versions(spark, f"{root.rstrip('/')}/buckets-{buckets}")

    def _name(self, folder: str) -> str:
        return f"bucketed_orders_{folder.rsplit('/', 1)[1]}"

    def table(self) -> DataFrame:
        """The current orders with ``line_no``, the place of their line in a feed file (0 for others)."""
        folder = self._versions.current()
        if folder is None:
            return self.spark.createDataFrame([], STORED_SCHEMA).select(STORED_COLUMNS)
        # Files know their bucket, but only a catalog entry tells Spark so; another session has to make its own.
        columns = ", ".join(f"{c} {STORED_SCHEMA[c].dataType.simpleString()}" for c in STORED_COLUMNS)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(folder)} ({columns}) USING parquet "
            f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self.buckets} BUCKETS LOCATION '{folder}'"
        )
        return self.spark.table(self._name(folder))

    def merged(self, incoming: DataFrame) -> DataFrame:
        """The stored orders and ``incoming`` typed rows, reduced to the newest statement of each order."""
        rows = incoming if "line_no" in incoming.columns else incoming.withColumn("line_no", F.lit(0))
        rows = rows.withColumn("line_no", F.col("line_no").cast("bigint"))
        latest = latest_per_order(rows, TIE_ORDER, STORED_COLUMNS).repartition(self.buckets, "order_id")
        new = latest.select("order_id", F.struct(*_RANKED).alias("new"))
        held = self.table().select("order_id", F.struct(*_RANKED).alias("held"))
        newest = F.when(F.col("held").isNull() | (F.col("new") > F.col("held")), F.col("new")).otherwise(F.col("held"))
        both = held.join(new, "order_id", "full").select(newest.alias("row"))
        return both.select(*[F.col(f"row.{c}").alias(c) for c in STORED_COLUMNS])

    def merge(self, incoming: DataFrame) -> None:
        """Makes the merged orders current once all are written. Merging rows again changes nothing."""
        rows = self.merged(incoming)

        def write(folder: str) -> None:
            writer = rows.write.bucketBy(self.buckets, "order_id").sortBy("order_id").option("path", folder)
            writer.format("parquet").saveAsTable(self._name(folder))

        self._versions.replace(write)


def merge_into_buckets(orders: DataFrame, lines: DataFrame, root: str, buckets: int) -> DataFrame:
    """Merges loaded orders, then typed feed lines; returns the current order table.

    It has ``buckets`` buckets at first. They are doubled as the orders grow, so that none holds much more than ``BUCKET_ROWS``.
    """
    spark = orders.sparkSession
    layouts = Versions(spark, f"{root.rstrip('/')}/layouts")
    layout = layouts.current()
    held = spark.read.parquet(layout).first()[0] if layout else buckets
    old = BucketedOrders(spark, root, held)
    rows, buckets = max(orders.count(), old.table().count()), held
    while rows > buckets * BUCKET_ROWS:
        buckets *= 2
    table = BucketedOrders(spark, root, buckets)
    if buckets != held:
        table.merge(old.table())
    table.merge(orders)
    table.merge(lines)
    if buckets != held:
        layouts.replace(lambda folder: spark.createDataFrame([(buckets,)], "buckets int").write.parquet(folder))
    return table.table().select(ORDER_TABLE_COLUMNS)
