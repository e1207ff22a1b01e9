"""Writing the order table: atomic replacement of a named table and a partitioned layout.

Replacement never overwrites the files a table currently points to. Each
run writes a fresh version folder; only after that write has committed is
the table switched to it with ``ALTER TABLE ... SET LOCATION``, a single
catalog update. A run that stops mid-write leaves the table on its old
contents, and rerunning simply writes another version. Version folders of
earlier runs are left in place for the table's owner to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import ORDER_SCHEMA, ORDER_TABLE_COLUMNS
from ..session import run_id


def _ddl_columns() -> str:
    """Column list of the order table; an omitted discount defaults to 0 (an explicit NULL stays NULL)."""
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (" DEFAULT 0" if f.name == "discount" else "")
        for f in ORDER_SCHEMA.fields
    )


def typed_orders(orders: DataFrame) -> DataFrame:
    """The order columns in table order, cast to the declared types."""
    return orders.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA.fields])


def replace_orders_table(orders: DataFrame, name: str, location_root: str) -> DataFrame:
    """Create the typed order table ``name`` if absent and replace its contents with ``orders``.

    Returns the table read back by name: exactly the input rows as a
    multiset, NULLs kept (an explicit NULL discount stays NULL).
    """
    spark: SparkSession = orders.sparkSession
    version = f"{location_root.rstrip('/')}/{name}/v-{run_id()}"
    typed_orders(orders).write.mode("errorifexists").parquet(version)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns()}) USING parquet LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


PARTITION_COLUMNS = ["status", "order_year"]
#: Folder value of an empty status, as partition folders would take it for NULL.
EMPTY = "\u0001"


def write_partitioned_orders(orders: DataFrame, path: str) -> DataFrame:
    """Write the orders split into folders by status and order year, replacing earlier output.

    ``order_year`` is the year of order_date (NULL folder when undated); the
    status text is kept exactly. A rebalance on the partition columns lets
    adaptive execution split a hot (status, year) folder across several
    writers and merge small ones, so one value holding most rows does not
    become one task. Returns the written data read back.
    """
    with_year = typed_orders(orders).withColumn("order_year", F.year("order_date").cast("int"))
    with_year = with_year.withColumn("status", F.when(F.col("status") == "", EMPTY).otherwise(F.col("status")))
    (
        with_year.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return read_partitioned_orders(orders.sparkSession, path)


def read_partitioned_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned layout back; filters on status or order_year prune folders."""
    schema = T.StructType(ORDER_SCHEMA.fields + [T.StructField("order_year", T.IntegerType())])
    status = F.when(F.col("status") == EMPTY, "").otherwise(F.col("status"))
    return spark.read.schema(schema).parquet(path).withColumn("status", status).select(*ORDER_TABLE_COLUMNS, "order_year")
