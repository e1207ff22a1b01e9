"""Display text of report figures and running SQL text against the order table."""

from __future__ import annotations

from decimal import Decimal

from revlens.functions.text import format_report_columns
from revlens.sources.tables import read_orders, run_sql


def test_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("225812345.67"), Decimal("57149.99"), Decimal("52.55"), Decimal("7.55"), 3954, Decimal("1234.5"))],
        "m decimal(38,2), k decimal(38,2), p decimal(38,2), s decimal(38,2), n bigint, d decimal(38,2)",
    )
    row = format_report_columns(
        df, {"m": "millions", "k": "thousands", "p": "percent", "s": "signed_percent", "n": "count", "d": "money"}
    ).first()
    assert (row["m"], row["k"], row["p"], row["s"], row["n"], row["d"]) == (
        "$225.8M", "$57.1K", "52.6%", "+7.6%", "3,954", "$1,235")
    neg = format_report_columns(spark.createDataFrame([(Decimal("-2.05"),)], "s decimal(10,2)"), {"s": "signed_percent"})
    assert neg.first()["s"] == "-2.1%"


def test_run_sql(spark, sf0001):
    orders = read_orders(spark, sf0001)
    n = run_sql(spark, orders, "SELECT count(*) AS n FROM order_facts WHERE status = 'Completed'").first()["n"]
    assert n == orders.filter("status = 'Completed'").count()


def test_omitted_discount_defaults_to_zero(spark, sf0001):
    import tempfile

    from revlens.plans import tables

    orders = read_orders(spark, sf0001).limit(3)
    tables.replace_orders_table(orders, "orders_default_test", tempfile.mkdtemp(prefix="tables-"))
    spark.sql("INSERT INTO orders_default_test (order_id, loaded_at) VALUES ('ORD-X', TIMESTAMP_NTZ '2025-01-01 00:00:00')")
    row = spark.table("orders_default_test").filter("order_id = 'ORD-X'").first()
    assert row["discount"] == Decimal("0.000")
