"""Merging CSV feed drops into the order table.

Each order_id keeps its newest statement: the candidate with the latest
loaded_at, then the highest line number (table rows count as line 0), then
the greatest status text, then the greatest net revenue. The merge is a
``max(struct(...))`` per order_id: an associative reduction, so applying drops
one at a time gives the same table as applying them all at once, and applying
a drop twice changes nothing.

The table is partitioned by order month, and a run writes only the months it
touches: those of the incoming rows and those holding earlier rows of the same
order ids. Other months are never read in full or rewritten.

State lives under one folder:

* ``table/attempt=<k>`` the months that attempt k merged;
* ``months/``           one row per (attempt, month) that took effect;
* ``quarantine/v=<k>``  invalid lines of the drops applied in run k;
* ``applied/``          one row per (file_name, loaded_at) load applied, with its run.

Nothing is overwritten or removed. A month's rows are those of its latest attempt in
``months``, and an attempt is entered there only once all its files are written, so a run
stopped at any point leaves the table as it was before or after. Loads enter ``applied``
last; if they are missing there, the next run merges them again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_text
from ..operators.quality import latest_per_stored_order
from ..schema import ORDER_SCHEMA, ORDER_TABLE_COLUMNS
from ..session import written
from ..sources.feed import parse_feed, quarantine_rows, valid_rows
from .versions import MonthVersions

TIE_ORDER = ["loaded_at", "line_no", "status", "net_revenue"]
STORED_COLUMNS = ORDER_TABLE_COLUMNS + ["line_no"]
PARTITION = "order_month"
STORED_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields
    + [T.StructField("line_no", T.LongType()), T.StructField(PARTITION, T.StringType())]
)


def merge_candidates(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Reduce table rows and incoming typed rows to the newest row per order_id (line_no kept)."""
    both = current.select(*STORED_COLUMNS).unionByName(incoming.select(*STORED_COLUMNS))
    return latest_per_stored_order(both, TIE_ORDER, STORED_COLUMNS)


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.select(*STORED_COLUMNS).withColumn(PARTITION, month_text("order_date"))


APPLIED_SCHEMA = "file_name string, loaded_at timestamp_ntz, version int"


class OrderTableState:
    """The merged order table and its logs under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.months = MonthVersions(spark, self.root, STORED_SCHEMA, PARTITION)
        self.applied_path = f"{self.root}/applied"
        # The log always exists (created empty once), so no read probes a missing path.
        spark.createDataFrame([], APPLIED_SCHEMA).write.mode("ignore").parquet(self.applied_path)

    def table(self) -> DataFrame:
        return self.months.table()

    def applied(self) -> DataFrame:
        return self.spark.read.schema(APPLIED_SCHEMA).parquet(self.applied_path)

    def last_run(self) -> int:
        # One row per applied load: metadata, not data.
        return self.applied().agg(F.max("version")).first()[0] or 0

    def newer(self, orders: DataFrame) -> DataFrame:
        """The latest row of each order that the table lacks or that beats the table's row.

        An empty table lacks all of them. The merge reduces them anyway, so they are given as they are.
        """
        names = TIE_ORDER + [c for c in STORED_COLUMNS if c not in TIE_ORDER]
        stated = orders.select(*ORDER_TABLE_COLUMNS).withColumn("line_no", F.lit(0).cast("bigint"))
        if self.months.is_new():
            return stated
        latest = latest_per_stored_order(stated, TIE_ORDER, STORED_COLUMNS)
        held = self.table().select("order_id", F.struct(*names).alias("_held"))
        beats = F.col("_held").isNull() | (F.struct(*names) > F.col("_held"))
        return written(latest.join(held, "order_id", "left").filter(beats).select(*STORED_COLUMNS))

    def add(self, rows: DataFrame) -> None:
        """Merge typed rows into the months they touch."""
        incoming = _with_month(rows)
        current = self.table()
        months = incoming.select(PARTITION)
        if not self.months.is_new():
            ids = incoming.select("order_id").distinct()
            months = months.union(current.select("order_id", PARTITION).join(ids, "order_id", "left_semi").select(PARTITION))
        # Touched months are partition keys: metadata for pruning, not data.
        touched = [r[0] for r in months.distinct().collect()]
        if not touched:
            return
        self.months.replace(_with_month(merge_candidates(current.filter(self.months.among(touched)), incoming)), touched)

    def pending_loads(self, feed: DataFrame) -> DataFrame:
        done = self.applied().select("file_name", "loaded_at")
        return feed.select("file_name", "loaded_at").distinct().join(done, ["file_name", "loaded_at"], "left_anti")

    def merge(self, feed: DataFrame, loads: DataFrame, run: int, rows: DataFrame | None = None) -> None:
        """Merge the feed lines of ``loads``, together with typed ``rows`` if given; does not record them as applied."""
        pending = feed.join(loads, ["file_name", "loaded_at"], "left_semi")
        # The parsed drop feeds the quarantine, the touched months and the merge;
        # it is sized by the drop, not the table, so it is kept for this run.
        parsed = parse_feed(pending).persist()
        quarantine_rows(parsed).write.mode("overwrite").parquet(f"{self.root}/quarantine/v={run}")
        lines = valid_rows(parsed).withColumn("line_no", F.col("line_no").cast("bigint")).select(*STORED_COLUMNS)
        self.add(lines if rows is None else rows.select(*STORED_COLUMNS).union(lines))
        parsed.unpersist()

    def record(self, loads: DataFrame, run: int) -> None:
        loads.select("file_name", "loaded_at", F.lit(run).cast("int").alias("version")).write.mode("append").parquet(
            self.applied_path
        )


def refresh_orders_from_feed(orders: DataFrame, feed: DataFrame, state_dir: str) -> DataFrame:
    """Apply every feed load not yet applied to the order table kept under ``state_dir``.

    Rows of ``orders`` that are new or newer than the table's take part in every run, in the same
    merge as the feed, so each month is written once. Returns the current table (the order columns, one
    row per order_id).
    """
    state = OrderTableState(orders.sparkSession, state_dir)
    newer = state.newer(orders)
    loads = state.pending_loads(feed).cache()
    if loads.isEmpty():
        state.add(newer)
    else:
        run = state.last_run() + 1
        state.merge(feed, loads, run, newer)
        state.record(loads, run)
    loads.unpersist()
    return state.table().select(*ORDER_TABLE_COLUMNS)


def applied_loads(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every feed load applied so far: file_name, loaded_at and the run that applied it."""
    return OrderTableState(spark, state_dir).applied()


def read_refresh_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every quarantined feed line across applied runs."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/quarantine")
