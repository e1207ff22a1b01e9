"""Readers for the order tables stored as Parquet under one folder.

Each table lives at ``<data_dir>/<name>.parquet``. Reads are lazy: column
pruning and filters of the query that uses them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import FEED_SCHEMA, ORDER_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded order table (``order_facts``) with its declared schema."""
    return spark.read.schema(ORDER_SCHEMA).parquet(table_path(data_dir, "order_facts"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV feed (``order_feed``): one row per data line, fields as text."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "order_feed"))


def read_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "territories")


def read_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_channel_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_terms")


def read_rep_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rep_roster")


def run_sql(spark: SparkSession, orders: DataFrame, sql: str, view_name: str = "order_facts") -> DataFrame:
    """Run Spark SQL text against ``orders`` exposed as the temporary view ``view_name``."""
    orders.createOrReplaceTempView(view_name)
    return spark.sql(sql)
