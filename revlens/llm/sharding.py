"""Reproducible shuffling of documents into shards.

Every row gets a global row number, and a keyed permutation of all row numbers
gives its place in the shuffled order. Shard and slot follow from the place by
arithmetic, so they can be computed for any row number without the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Half rounds of the permutation.
HALF_ROUNDS = 6
#: Steps that a row number may need to walk back into range. The domain exceeds the
#: row count by under its square root, so even a few steps are rare.
MAX_WALK = 64


def _mixed(x: Column, columns: Column, rows: Column, seed: int) -> Column:
    """One pass of a Feistel network over ``rows * columns`` numbers."""
    left, right = F.floor(x / columns), x % columns
    for k in range(0, HALF_ROUNDS, 2):
        left = (left + F.pmod(F.xxhash64(right, F.lit(seed + k)), rows)) % rows
        right = (right + F.pmod(F.xxhash64(left, F.lit(seed + k + 1)), columns)) % columns
    return left * columns + right


def permuted(x: Column, total: Column, seed: int = 0) -> Column:
    """A keyed permutation of 0 .. ``total`` - 1, as a column expression.

    Numbers that leave the range walk on along their cycle until they are back.
    """
    rows = F.greatest(F.ceil(F.sqrt(total)), F.lit(1))
    columns = F.greatest(F.ceil(total / rows), F.lit(1))
    first = _mixed(x, columns, rows, seed)
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)),
        first,
        lambda at, _: F.when(at < total, at).otherwise(_mixed(at, columns, rows, seed)),
    )
    return F.when(first < total, first).otherwise(walked)


def numbered(rows: DataFrame, keys: list[str], buckets: int = 4096) -> DataFrame:
    """Adds ``row_number``, gapless from 0 over all rows, and ``total``.

    Rows are counted and numbered within hash buckets of ``keys``, in key order;
    a table of one offset per bucket makes the numbers global. The numbers depend
    on the rows alone, not on files or partitions. Rows that agree in all keys
    are interchangeable.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.select(bucket).groupBy("bucket").count().select(
        "bucket",
        F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("offset"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*keys))
    return (
        rows.select("*", bucket)
        .withColumn("place", place)
        .join(F.broadcast(offsets), "bucket")  # one row per bucket, so its size is fixed
        .withColumn("row_number", F.col("offset") + F.col("place") - 1)
        .drop("bucket", "place", "offset")
    )


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Deals all documents into ``shards`` shards in a reproducible random order.

    Returns ``doc_id, size, text_crc32, row_number, shard, slot``. Shards differ by one
    row at most and slots are gapless from 0. ``size`` is the text's UTF-8 bytes plus 8.
    A null text counts as empty; rows with null or repeated ids each get a slot of
    their own; an empty table gives no rows. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    place = permuted(F.col("row_number"), F.col("total"), seed)
    return (
        numbered(rows, ["doc_id", "text_crc32", "size"])
        .withColumn("at", place)
        .select(
            "doc_id", "size", "text_crc32", "row_number",
            (F.col("at") % shards).cast("int").alias("shard"),
            F.floor(F.col("at") / shards).cast("long").alias("slot"),
        )
    )
