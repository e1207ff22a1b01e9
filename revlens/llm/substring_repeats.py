"""Removal of long byte strings that occurred earlier in the corpus, by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import Marks, Run, Runs, covered, find_repeats, marks_of, mixed, numbered_rows, runs_of, sliding_minimum, stretches
from .suffix_sort import SuffixSorter

#: Bytes of the strings whose hashes serve as keys.
GRAM = 16


def _cut(text: str, length: int) -> Runs:
    """Runs of windows of ``length`` bytes that have the same least hash of a 16-byte string in them."""
    hashes = np.frombuffer(text.encode(), np.uint8).astype(np.uint64) + np.uint64(1)
    if len(hashes) < length:
        return runs_of(hashes[:0], np.empty(0, bool))
    width = 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    hashes = mixed(hashes)
    keys = sliding_minimum(hashes, length - GRAM + 1)
    # Where a window starts with its least string and the next has the same one, it stands there twice.
    again = np.zeros(len(keys), bool)
    again[:-1] = (keys[:-1] == hashes[: len(keys) - 1]) & (keys[1:] == keys[:-1])
    return runs_of(keys, again)


def _compare(runs: list[Run], length: int) -> Marks:
    """Windows that equal one further ahead, by the sorted suffixes of all runs."""
    runs = sorted(runs, key=lambda r: r.order)
    sizes = np.array([len(r.content) for r in runs])
    first = np.cumsum(sizes) - sizes
    windows = np.array([r.windows for r in runs])
    starts_here = covered(int(sizes.sum()), first, windows, 1)
    order, common = SuffixSorter(b"".join(r.content for r in runs), length).sort()
    # Suffixes that share at least a window's length are neighbours.
    group = np.cumsum(common < length)
    own = starts_here[order]
    order, group = order[own], group[own]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    repeated = np.zeros(len(starts_here), bool)
    repeated[order[order != earliest]] = True
    at, n = stretches(repeated)
    run = np.searchsorted(first, at, side="right") - 1
    rows, starts = np.array([r.row for r in runs]), np.array([r.start for r in runs])
    return rows[run], starts[run] + at - first[run], n


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, as_text: bool = False, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller ``doc_id`` (or what other columns ``order`` names), or an earlier place in the same
    document; matches don't cross documents and are judged on the texts as given. Returns all columns of ``docs`` and
    ``kept`` (binary: the bytes that stay) and ``removed`` (``start``, ``length`` of each maximal removed stretch).
    A null text counts as empty. Null ids come before all others, and rows that share an
    id are taken as different documents in the order in which they are read. With ``as_text``,
    ``kept`` is a string, and bytes of characters that a cut went through are dropped too.
    """
    row = "row" + "_" * max(map(len, docs.columns))
    found = "marks" + row
    rows = numbered_rows(docs, row)

    def contents(text: str, starts: np.ndarray, windows: np.ndarray) -> list[bytes]:
        data = text.encode()
        return [data[s : s + n + length - 1] for s, n in zip(starts.tolist(), windows.tolist())]

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, marks in zip(batch.column("text"), batch.column(found)):
                data = (text.as_py() or "").encode()
                starts, windows = marks_of(marks)
                gone = covered(len(data), starts, windows, length)
                removed.append([{"start": a, "length": n} for a, n in zip(*(x.tolist() for x in stretches(gone)))])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if len(starts) else data)
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            own = [batch.column(name) for name in names]
            stays = pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([*own, stays, spans], [*names, "kept", "removed"])

    names = docs.columns
    marks = find_repeats(rows, row, lambda text: _cut(text, length), contents, lambda runs: _compare(runs, length), mark_first=False, order=order)
    schema = docs.select("*", F.lit("" if as_text else b"").alias("kept"), F.expr("array(struct(0L AS start, 0L AS length))").alias("removed")).schema
    return rows.join(marks.withColumnRenamed("marks", found), row, "left").select(*names, found).mapInArrow(clean, schema)


def with_repeats_removed(docs: DataFrame, length: int = 100, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The documents with their ``text`` cleaned and ``n_chars`` counted anew; all rows and columns stay.

    Bytes of characters that a cut went through are dropped too. A string stays in the first document by ``order``.
    """
    cleaned = remove_repeated_strings(docs, length, as_text=True, order=order).withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
