"""Streaming jobs over drops landed by the test: final results equal the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from revlens.operators import reports
from revlens.operators.quality import deduplicate_orders
from revlens.schema import FEED_SCHEMA, ORDER_SCHEMA
from revlens.sources import feed
from revlens.sources.tables import read_feed, read_orders
from revlens.streaming import aggregates, feed_ingest


def _land(rows, folder, key, values):
    for i, v in enumerate(values):
        rows.filter(key == v).coalesce(1).write.mode("overwrite").parquet(f"{folder}/drop={i:03d}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_streams_match_batch_after_a_restart(spark, sf0001):
    orders = read_orders(spark, sf0001)
    root = tempfile.mkdtemp(prefix="stream-orders-")
    year = F.year("loaded_at")
    years = sorted(r[0] for r in orders.select(year).distinct().collect())
    half = len(years) // 2
    _land(orders, f"{root}/landing", year, years[:half])
    aggregates.stream_monthly_revenue(_stream(spark, f"{root}/landing", ORDER_SCHEMA), f"{root}/m", f"{root}/mck", 4)
    aggregates.stream_current_status_counts(_stream(spark, f"{root}/landing", ORDER_SCHEMA), f"{root}/s", f"{root}/sck")
    # More drops land; the same checkpoints resume from where they stopped.
    for i, v in enumerate(years[half:], start=half):
        orders.filter(year == v).coalesce(1).write.mode("overwrite").parquet(f"{root}/landing/drop={i:03d}")
    monthly = aggregates.stream_monthly_revenue(
        _stream(spark, f"{root}/landing", ORDER_SCHEMA), f"{root}/m", f"{root}/mck", 4)
    statuses = aggregates.stream_current_status_counts(
        _stream(spark, f"{root}/landing", ORDER_SCHEMA), f"{root}/s", f"{root}/sck")
    _same(monthly, reports.monthly_trend(orders).select("month", "orders", "revenue"))
    current = deduplicate_orders(orders).groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(38,2)").alias("revenue"))
    _same(statuses, current)


def test_feed_stream_matches_batch_load(spark, sf0001):
    rows = read_feed(spark, sf0001)
    root = tempfile.mkdtemp(prefix="stream-feed-")
    week = F.date_trunc("week", "loaded_at")
    weeks = sorted(r[0] for r in rows.select(week).distinct().collect())
    _land(rows, f"{root}/landing", week, weeks)
    got = feed_ingest.ingest_feed(_stream(spark, f"{root}/landing", FEED_SCHEMA), f"{root}/out", f"{root}/ck")
    _same(got, feed.valid_rows(feed.parse_feed(rows)))
    quarantined = feed_ingest.read_ingest_quarantine(spark, f"{root}/out")
    assert quarantined.count() + got.count() == rows.count()


def test_replayed_batch_is_written_once(spark, sf0001):
    import os

    rows = read_feed(spark, sf0001)
    root = tempfile.mkdtemp(prefix="stream-replay-")
    week = F.date_trunc("week", "loaded_at")
    weeks = sorted(r[0] for r in rows.select(week).distinct().collect())
    _land(rows, f"{root}/landing", week, weeks)
    first = feed_ingest.ingest_feed(_stream(spark, f"{root}/landing", FEED_SCHEMA), f"{root}/out", f"{root}/ck")
    expected = first.count()
    # Made-up stop: the last batch's output exists but its commit marker does not, as after a
    # crash between the write and the commit. The restart replays that batch under the same id.
    commits = f"{root}/ck/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    again = feed_ingest.ingest_feed(_stream(spark, f"{root}/landing", FEED_SCHEMA), f"{root}/out", f"{root}/ck")
    assert again.count() == expected
    _same(again, feed.valid_rows(feed.parse_feed(rows)))
