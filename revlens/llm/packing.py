"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .pretokens import blocks, vocabulary


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut into pieces of at most ``length``.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds unsigned 32-bit
    little-endian numbers. All pieces of a document but its last are full. A null text is
    empty and so gives the end id alone. Other columns are not read.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_file, (end_id,))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, end in blocks(texts):
                ids = known.encode(texts[first:end])
                n = np.array([len(x) for x in ids])
                pieces = -(-n // length)
                row = np.repeat(np.arange(len(ids)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                size = np.minimum(n[row] - start, length)
                cuts = [ids[r][s : s + length].astype("<u4").tobytes() for r, s in zip(row.tolist(), start.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array(start), pa.array(size), pa.array(n[row]), pa.array(cuts, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item.

    Items go from the largest to the smallest into the first bin with room. A
    tournament tree over the bins holds the most room in each subtree, so that
    the first such bin is found in logarithmic time.
    """
    n = len(sizes)
    leaves = 1 << max(n - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    for item in np.argsort(-np.asarray(sizes), kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length``.

    The rows are dealt at random, whatever their keys, into groups of about
    ``group_rows``, and each group is packed on its own by first fit decreasing.
    Every row lies whole in one sequence; offsets are gapless from 0. Lengths
    must be 1 to ``capacity``. The rows are counted first, so pass a table that
    is cheap to read.
    """
    groups = max(1, -(-pieces.count() // group_rows))
    out = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    names = pieces.columns

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, rows_offset = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        rows = rows[names]
        return rows.assign(sequence_id=bins * groups + key[0], offset=rows_offset)

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(groups))
    return pieces.withColumn("_group", dealt).groupBy("_group").applyInPandas(pack, out)
