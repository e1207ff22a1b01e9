"""Packing of tokenised documents by a plan over their lengths.

Only the number of pieces per length is planned, so the plan is as small for a billion
documents as for a thousand. Afterwards every piece looks up its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed
from .pretokens import blocks, vocabulary


def cut_at_end(docs: DataFrame, tokenizer_file: str, end_id: int = 2, length: int = 1024) -> DataFrame:
    """Token ids of every document with ``end_id`` after them; longer ones are cut so that the first piece is the short one.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds unsigned 32-bit little-endian
    numbers. A null text is empty and so gives the end id alone. Other columns are not read.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_file, (end_id,))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, end in blocks(texts):
                row, piece, start, size, cuts = [], [], [], [], []
                for k, ids in enumerate(known.encode(texts[first:end]), first):
                    edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                    for p, (lo, hi) in enumerate(zip(edges, edges[1:])):
                        row.append(k), piece.append(p), start.append(lo), size.append(hi - lo)
                        cuts.append(ids[lo:hi].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(cuts, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class Slots(NamedTuple):
    """Places for pieces of one length: ``per_sequence`` side by side from ``first_offset`` on, in one sequence after another."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Places for ``counts[length]`` pieces of each length, by best fit from the longest to the shortest.

    A piece goes into the fullest sequence that has room for it. Sequences that are filled
    alike are handled together. At least half of a sequence's room is gone after each step
    that uses it, so the plan has at most about 20 entries per possible length.
    """
    plan: list[Slots] = []
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of sequences as (first, number)
    opened = 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} does not fit into sequences of {capacity}")
        left, fitting = counts[length], sorted((r for r in room if r >= length), reverse=True)
        while left:
            if fitting:
                free = fitting[-1]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free]
                    fitting.pop()
            else:
                free, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            per = min(free // length, left)
            used = min(n, left // per)
            plan.append(Slots(length, counts[length] - left, used * per, first, per, capacity - free))
            left -= used * per
            if rest := free - per * length:
                room.setdefault(rest, []).append((first, used))
            if used < n:
                room.setdefault(free, []).append((first + used, n - used))
                if free not in fitting and free >= length:
                    fitting.append(free)
    return plan


def pack_by_plan(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Every row lies whole in one sequence; offsets are gapless from 0. Equal rows each get a
    place of their own, and an empty table gives no rows. Ranks are counted within the part of
    the input that a row comes from and shifted by the counts of earlier parts, so a length
    that most rows share is still spread over many tasks.
    """
    names = pieces.columns
    numbered = checkpointed(pieces.withColumn("_row", F.monotonically_increasing_id()))
    # The upper bits of these row numbers tell the part.
    rows = numbered.withColumn("_part", F.shiftright("_row", 33))
    per_part = rows.groupBy("_part", F.col("length").alias("_length")).agg(F.count(F.lit(1)).alias("_n"))
    counts = {n: total for n, total in per_part.groupBy("_length").agg(F.sum("_n")).collect()}
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_part.select(
        F.col("_part").alias("_of_part"), "_length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift")
    )
    place = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    ranked = (
        rows.withColumn("_place", place)
        .join(shifts, (F.col("_part") == F.col("_of_part")) & (F.col("length") == F.col("_length")))
        .withColumn("_rank", F.col("_shift") + F.col("_place"))
        .select(*names, "_rank")
    )
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity), "_length long, _first long, _pieces long, _sequence long, _per long, _offset long"
    )
    at = F.col("_rank") - F.col("_first")
    return ranked.join(
        F.broadcast(plan),  # bounded by the capacity, see best_fit_plan
        (F.col("length") == F.col("_length")) & (at >= 0) & (at < F.col("_pieces")),
    ).select(
        *names,
        (F.col("_sequence") + F.floor(at / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + at % F.col("_per") * F.col("length")).cast("long").alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces of each sequence joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
