"""Search for windows of text that occur more than once in a corpus.

Two operators share this plan and differ in how they cut texts and compare windows.

1. Every window gets a key that depends on its content alone. Neighbouring windows
   mostly share one, so a text becomes a few runs of windows.
2. Runs whose key occurs once are dropped, unless their own windows may be equal.
3. The content of the other runs goes to the task of its key, where runs with equal
   content are folded into one and the rest are compared window by window.
4. The repeated windows go back to their texts.

The texts are shuffled once, by a row number of their own, and all steps use that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of content that are compared together, if a single key doesn't have more.
SHARD_BYTES = 1_000_000
#: Copies of whole runs that a task holds before it passes them on.
HELD_COPIES = 100_000


#: Bits of a packed place that hold the number of windows; longer runs are split.
WINDOW_BITS = 22


def packed(starts: np.ndarray, windows: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Start, number of windows and the ``again`` flag of runs in one number each, as most of the shuffled rows hold little else."""
    return (starts << (WINDOW_BITS + 1)) | ((windows - 1) << 1) | again


def unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> (WINDOW_BITS + 1), ((places >> 1) & ((1 << WINDOW_BITS) - 1)) + 1


@dataclass
class Run:
    """Windows of one text that start at ``start`` and the following places."""

    order: tuple
    row: int
    start: int
    windows: int
    content: bytes
    repeated: bool = False


#: Keys, first windows, numbers of windows, and whether windows of the run may equal each other.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Marks = tuple[np.ndarray, np.ndarray, np.ndarray]


def runs_of(keys: np.ndarray, again: np.ndarray) -> Runs:
    """The runs of equal keys. ``again`` marks windows that may have an equal one in their run."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    if len(keys) > 1 << WINDOW_BITS:
        first = np.union1d(first, np.arange(0, len(keys), 1 << WINDOW_BITS))
    return keys[first], first, np.diff(np.append(first, len(keys))), np.logical_or.reduceat(again, first) if len(first) else again


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered_rows(docs: DataFrame, row: str) -> DataFrame:
    """The documents spread evenly by a row number of their own, whatever their ids."""
    return docs.withColumn(row, F.monotonically_increasing_id()).repartition(row)


def find_repeats(
    docs: DataFrame,
    row: str,
    cut: Callable[[str], Runs],
    contents: Callable[[str, np.ndarray, np.ndarray], list[bytes]],
    compare: Callable[[list[Run]], Marks],
    mark_first: bool,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """``row`` and ``marks`` (``start``, ``windows``): the repeated windows of each row that has any.

    ``cut`` gives the runs of a text, ``contents`` what their windows are compared by, and
    ``compare`` the row, start and number of repeated windows among runs with
    different contents. Of runs with equal content the first one (by the columns of ``order``,
    then place) is compared for all of them; the others are repeats as a whole. With
    ``mark_first`` so is the first.
    """

    runs = "runs" + row
    kinds = [docs.schema[c].dataType for c in order]
    ranks = [f"rank{k}" for k in range(len(order))]

    def cuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut(text.as_py() or "") for text in batch.column(1)]
            n = [len(f[0]) for f in found]
            keys, starts, windows, again = (np.concatenate([f[k] for f in found] or [np.empty(0)]) for k in range(4))
            places = packed(starts.astype(np.int64), windows.astype(np.int64), again.astype(np.int64))
            rows = np.repeat(batch.column(0).to_numpy(), n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.uint64).view(np.int64)), pa.array(rows), pa.array(places)], ["key", "row", "place"]
            )

    def filled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own = batch.column(2)[k].values
                keys, places = own.field(0), own.field(1)
                n = len(own)
                content = contents(batch.column(1)[k].as_py() or "", *unpacked(places.to_numpy()))
                same = lambda c, of: pa.array([batch.column(c)[k].as_py()] * n, of)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(content, pa.binary()), *(same(c, to_arrow_type(t)) for c, t in enumerate(kinds, 3)), same(0, pa.int64()), places],
                    ["key", "content", *ranks, "row", "place"],
                )

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[Run] = []
        copies: list[tuple[int, int, int]] = []
        size, last_key = 0, None

        def marks() -> pa.RecordBatch:
            found = compare(shard) if shard else (np.empty(0, np.int64),) * 3
            more = np.array(copies + [(r.row, r.start, r.windows) for r in shard if r.repeated and mark_first], np.int64).reshape(-1, 3)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f, more[:, k]]).astype(np.int64)) for k, f in enumerate(found)], ["row", "start", "windows"]
            )

        for batch in batches:
            starts_, windows_ = (x.tolist() for x in unpacked(batch.columns[-1].to_numpy()))
            for key, content, *ranked, row_, start, windows in zip(*(c.to_pylist() for c in batch.columns[:-1]), starts_, windows_):
                if key == last_key and content == shard[-1].content:
                    shard[-1].repeated = True
                    copies.append((row_, start, windows))
                else:
                    if key != last_key and size > SHARD_BYTES:
                        yield marks()
                        shard, copies, size = [], [], 0
                    shard.append(Run((*((r is not None, r) for r in ranked), row_, start), row_, start, windows, content))
                    size += len(content)
                    last_key = key
                if len(copies) > HELD_COPIES:
                    held, shard = shard, []
                    yield marks()
                    shard, copies = held, []
        yield marks()

    # Every step takes all columns, so that Spark sees one shuffle of the texts and reuses it.
    others = [c for c in docs.columns if c not in (row, "text", *order)]
    cut_rows = docs.select(row, "text", *order, *others).mapInArrow(
        cuts, "key long, row long, place long"
    )
    often = F.count("*").over(Window.partitionBy("key")) > 1
    hits = cut_rows.withColumn("often", often).filter("often OR place % 2 = 1").groupBy("row").agg(F.collect_list(F.struct("key", "place")).alias("runs"))
    content = (
        docs.join(hits.withColumnRenamed("row", row).withColumnRenamed("runs", runs), row)
        .select(row, "text", runs, *order, *others)
        .mapInArrow(filled, f"key long, content binary, {', '.join(f'{r} {t.simpleString()}' for r, t in zip(ranks, kinds))}, row long, place long")
    )
    marks = (
        content.repartition("key")
        .sortWithinPartitions("key", "content", *ranks, "row", "place")
        .mapInArrow(judged, "row long, start long, windows long")
    )
    return marks.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "windows")).alias("marks"))


def covered(size: int, starts: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` places lie in a marked window of ``width``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + windows + width - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def marks_of(cell: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Starts and window counts of a row's marks; none for null."""
    if not cell.is_valid:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return cell.values.field(0).to_numpy(), cell.values.field(1).to_numpy()
