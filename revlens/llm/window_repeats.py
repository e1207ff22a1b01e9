"""Removal of long word sequences that occur more than once, by recompression.

Recompression rewrites a sequence in rounds. First each run of one symbol gets a
name of its own; then symbols are split at random into left and right ones, and each
pair of a left and a right symbol gets a name. Names follow from the content alone, so all
tasks agree on them, and equal passages get equal symbols but for those near their ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .repeats import Marks, Run, Runs, covered, find_repeats, marks_of, mixed, numbered_rows, runs_of, stretches
from .suffix_sort import range_minima

#: Rounds of run and pair naming.
ROUNDS = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def word_names(text: str) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in text.encode().split()), np.uint64)


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """High-level symbols of a sequence: names, and the range of words that decided each.

    Any sequence that has the same words in that range has the same symbol there. Ranges
    of symbols next to an end of the text reach beyond it, as other text may follow elsewhere.
    """
    lo, hi = np.arange(len(names)), np.arange(1, len(names) + 1)

    def before(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[-1], x[:-1]])

    def after(x: np.ndarray) -> np.ndarray:
        return np.concatenate([x[1:], [1 << 60]])

    for k in range(rounds if len(names) else 0):
        # Runs: where one ends is decided by the symbols next to it.
        lo, hi = before(lo), after(hi)
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        size = np.diff(np.append(first, len(names)))
        names, lo, hi = names[first], lo[first], hi[first + size - 1]
        long = size > 1
        names[long] = mixed(names[long] + size[long].astype(np.uint64) * _STEP)
        # Pairs: a left symbol looks at the one after it, a right one at the one before.
        right = mixed(names + np.uint64((k + 1) * int(_STEP) % 2**64)) >> np.uint64(63) == 1
        pair = np.flatnonzero(~right[:-1] & right[1:])
        lo, hi = np.where(right, before(lo), lo), np.where(right, hi, after(hi))
        names, hi = names.copy(), hi.copy()
        names[pair] = mixed(names[pair] * np.uint64(3) + mixed(names[pair + 1]))
        hi[pair] = hi[pair + 1]
        kept = np.ones(len(names), bool)
        kept[pair + 1] = False
        names, lo, hi = names[kept], lo[kept], hi[kept]
    return names, lo, hi


def window_hashes(names: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive names."""
    if len(names) < width:
        return names[:0]
    out = np.zeros(len(names) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + names[k : k + len(out)]
    return mixed(out)


def _cut(text: str, width: int) -> Runs:
    """Runs of windows with the same least high-level symbol among those that the window alone decides."""
    words = word_names(text)
    hashes = window_hashes(words, width)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    names, lo, hi = recompress(words)
    at = np.arange(len(hashes))
    first, last = np.searchsorted(lo, at), np.searchsorted(hi, at + width, side="right") - 1
    # A window without such a symbol, as in a long run of one word, stands for itself.
    inside = last >= first
    hashes[inside] = range_minima(mixed(names ^ _STEP), first[inside], last[inside])
    return runs_of(hashes, again)


def _compare(runs: list[Run]) -> Marks:
    """Windows that equal one of another run, or of a run that has copies."""
    sizes = np.array([r.windows for r in runs])
    hashes = np.frombuffer(b"".join(r.content for r in runs), np.uint64)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    # A gap after each run keeps stretches within one.
    first = np.cumsum(sizes + 1) - sizes - 1
    repeated = np.zeros(int((sizes + 1).sum()), bool)
    repeated[np.arange(len(hashes)) + np.repeat(np.arange(len(runs)), sizes)] = counts[inverse] > 1
    at, n = stretches(repeated)
    # Windows of a run with copies repeat wherever else they stand.
    run = np.searchsorted(first, at, side="right") - 1
    rows, starts = np.array([r.row for r in runs]), np.array([r.start for r in runs])
    return rows[run], starts[run] + at - first[run], n


def remove_repeated_windows(docs: DataFrame, width: int = 35) -> DataFrame:
    """Removes every word covered by ``width`` consecutive words that stand anywhere else too.

    All occurrences go, the first one included; windows are judged on the texts as given.
    Returns ``doc_id, n_words, n_removed, kept`` (binary: the words that stay, joined by one space). A null
    text has no words. Rows that share an id, or have none, are documents of their own.
    """
    row = "row__"
    rows = numbered_rows(docs.select("doc_id", "text"), row)

    def contents(text: str, starts: np.ndarray, windows: np.ndarray) -> list[bytes]:
        hashes = window_hashes(word_names(text), width)
        return [hashes[s : s + n].tobytes() for s, n in zip(starts.tolist(), windows.tolist())]

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, marks in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                starts, windows = marks_of(marks)
                gone = covered(len(words), starts, windows, width)
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if len(starts) else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    marks = find_repeats(rows, row, lambda text: _cut(text, width), contents, _compare, mark_first=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(marks, row, "left").select("doc_id", "text", "marks").mapInArrow(clean, f"doc_id {kind}, n_words long, n_removed long, kept binary")
