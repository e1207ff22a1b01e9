"""Continuous ingest of feed drops.

The stream of feed rows is parsed with the same rules as the batch load
(:mod:`revlens.sources.feed`). Each micro-batch is written, accepted and
quarantined lines together, to its own ``batch_id=<n>`` folder with
overwrite. Structured Streaming replays an unfinished batch under the same
id after a restart, so the replay replaces its own partial output: every
feed row lands exactly once, and the checkpoint resumes from saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.feed import parse_feed, read_accepted, read_quarantine, write_outcomes


def start_feed_ingest(
    feed_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting a streaming DataFrame of feed rows into ``out_dir``.

    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it keeps running on ``processing_time`` triggers.
    """
    root = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_outcomes(parse_feed(batch), f"{root}/batch_id={batch_id}")

    writer = feed_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_feed(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Ingest everything that has landed, then return the typed rows written so far."""
    query = start_feed_ingest(feed_stream, out_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    return read_ingested(feed_stream.sparkSession, out_dir)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of every ingested batch."""
    return read_accepted(spark, out_dir)


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines of every ingested batch."""
    return read_quarantine(spark, out_dir)
