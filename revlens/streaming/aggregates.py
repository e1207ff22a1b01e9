"""Running aggregates over order rows as they arrive.

Each job is a stateful streaming aggregation in update mode. The state store
keeps one running total per key (month, day and region, or order id) in the
checkpoint, so a restart resumes from saved progress. No watermark is set:
late rows, up to a year or more after their order date, must still update
their key, and these keys are bounded (months, days x regions) except for
the per-order state, which holds one row per order id by design.

Every micro-batch's updated keys are written to their own ``batch_id=<n>``
folder with overwrite (a replayed batch replaces its own output). The
current result is the last update of each key: a ``max_by`` on the batch id,
which is a partial aggregate and so never gathers one key's updates in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_text
from ..functions.predicates import is_completed
from ..operators.quality import latest_per_order
from ..schema import MONEY_TOTAL


def _run_updates(aggregated: DataFrame, out_dir: str, checkpoint_dir: str,
                 state_partitions: int | None = None) -> None:
    """Run the aggregation over everything that has landed, writing each batch's updated keys.

    ``state_partitions`` sets the number of state-store partitions when the
    checkpoint is first created (Spark keeps that number for the query's
    life); it is applied to the session only while this query runs.
    """
    root = out_dir.rstrip("/")
    spark = aggregated.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def latest_updates(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The last written value of each key across the per-batch update folders."""
    updates = spark.read.parquet(out_dir)
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_last")
    return updates.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def stream_monthly_revenue(order_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                           state_partitions: int | None = None) -> DataFrame:
    """Completed orders and revenue per ``yyyy-MM`` month (NULL for undated), kept current."""
    aggregated = (
        order_stream.filter(is_completed())
        .groupBy(month_text("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast(MONEY_TOTAL).alias("revenue"))
    )
    _run_updates(aggregated, out_dir, checkpoint_dir, state_partitions)
    return latest_updates(order_stream.sparkSession, out_dir, ["month"], ["orders", "revenue"])


def stream_daily_region_revenue(order_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                state_partitions: int | None = None) -> DataFrame:
    """Completed orders and revenue per (order_date, region), kept current."""
    aggregated = (
        order_stream.filter(is_completed())
        .groupBy("order_date", "region")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast(MONEY_TOTAL).alias("revenue"))
    )
    _run_updates(aggregated, out_dir, checkpoint_dir, state_partitions)
    return latest_updates(order_stream.sparkSession, out_dir, ["order_date", "region"], ["orders", "revenue"])


def stream_current_status_counts(order_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                 state_partitions: int | None = None) -> DataFrame:
    """Orders and revenue per latest status, each order id counted once under its newest row.

    The newest row per order id (latest loaded_at, then greatest status, then
    greatest net revenue) is kept in streaming state; the counts are taken
    over the current rows.
    """
    # Rows tied on (loaded_at, status, net_revenue) count the same, so the
    # state holds only those columns per order id.
    kept = ["order_id", "loaded_at", "status", "net_revenue"]
    newest = latest_per_order(order_stream, ["loaded_at", "status", "net_revenue"], kept)
    _run_updates(newest, out_dir, checkpoint_dir, state_partitions)
    current = latest_updates(order_stream.sparkSession, out_dir, ["order_id"], ["status", "net_revenue"])
    return current.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast(MONEY_TOTAL).alias("revenue")
    )
