"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpointed
from .graph import components

#: Pairs of trie nodes that are looked at together.
FRONT = 1 << 18


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased. A text with fewer words than a shingle has one
    shingle of all its words; one without words has fingerprint 0. A bit is set if
    over half of the shingles' XXH64 values (seed 42) have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64)
    sums = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        part = hashes[k : k + 4096]
        sums += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the same bits) of every document."""

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(prints, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_pairs(values: np.ndarray, groups: np.ndarray, bits: int, errors: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within a group whose last ``bits`` bits differ in at most ``errors`` places.

    ``values`` are unsigned, distinct and sorted within each group, and groups are
    contiguous with equal bits above the last ones. The values form a binary trie whose
    nodes are index ranges. Pairs of nodes go down together; a pair that took
    different branches ``errors`` + 1 times is dropped with all below it.
    """
    n = len(values)
    bounds = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]])) if n else np.zeros(1, np.int64)
    many = np.flatnonzero(np.diff(bounds) > 1)
    lo, hi = bounds[many], bounds[many + 1]
    ones: dict[int, np.ndarray] = {}
    stack = [(bits - 1, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        bit, front = stack.pop()
        if front.shape[1] > FRONT:
            half = front.shape[1] // 2
            stack += [(bit, front[:, :half]), (bit, front[:, half:])]
            continue
        if not front.shape[1]:
            continue
        a0, a1, b0, b1, spent = front
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(values[i] ^ values[j]) <= errors
            yield i[near], j[near]
            a0, a1, b0, b1, spent = front[:, ~single]
        if bit < 0 or not len(a0):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        upto = ones[bit]
        am, bm = a1 - (upto[a1] - upto[a0]), b1 - (upto[b1] - upto[b0])
        own = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, spent]),
                np.stack([am, a1, bm, b1, spent]),
                np.stack([a0, am, bm, b1, spent + 1]),
                np.stack([am, a1, b0, bm, spent + 1])[:, ~own],
            ],
            axis=1,
        )
        a0, a1, b0, b1, spent = below
        open_ = (a1 > a0) & (b1 > b0) & (spent <= errors) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((bit - 1, below[:, open_]))


def _joined(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each of ``n`` indices is linked with."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(prints: DataFrame, errors: int = 2, rows_per_task: int = 300_000) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``errors`` bits apart, directly or by others.

    ``prints`` has distinct values in ``fingerprint``. They are cut into blocks of bits,
    two more than ``errors``: close ones agree in at least two blocks, so they meet in the
    group of some pair of blocks. Each group is joined with itself by its trie. A task
    returns one link per value at most, however many pairs it finds.
    """
    blocks = errors + 2
    width = -(-64 // blocks)
    cuts = [(k * width, min(64, (k + 1) * width)) for k in range(blocks)]
    chosen = [(i, j) for i in range(blocks) for j in range(i)]

    def bits(x: Column, lo: int, hi: int) -> Column:
        return F.shiftrightunsigned(x, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))

    def key(i: int, j: int) -> Column:
        one, other = (bits(F.col("fingerprint"), *cuts[k]) for k in (i, j))
        return F.shiftleft(one, cuts[j][1] - cuts[j][0]).bitwiseOR(other)

    keyed = prints.select(
        "fingerprint", F.posexplode(F.array(*(key(i, j) for i, j in chosen))).alias("pair", "key")
    )
    tasks = max(1, -(-prints.count() * len(chosen) // rows_per_task))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        prints_, pair, key_ = (rows.column(k).to_numpy() for k in range(3))
        found = prints_.view(np.uint64)
        for p, (i, j) in enumerate(chosen):
            mine = pair == p
            value, group = found[mine], key_[mine]
            # The shared blocks need no look: the others are moved together at the low end.
            rest = np.zeros_like(value)
            at = 0
            for k in range(blocks):
                if k not in (i, j):
                    lo, hi = cuts[k]
                    rest |= ((value >> np.uint64(lo)) & np.uint64((1 << (hi - lo)) - 1)) << np.uint64(at)
                    at += hi - lo
            order = np.lexsort((rest, group))
            value, group, rest = value[order], group[order], rest[order]
            root = _joined(len(value), close_pairs(rest, group, at, errors))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked].view(np.int64)), pa.array(value[root[linked]].view(np.int64))], ["a", "b"])

    return keyed.repartition(tasks, "pair", "key").mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, errors: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``errors`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without words,
    null ones included, share fingerprint 0. Every input row gives one row; a null
    ``doc_id`` names no component unless a whole component has no other. Other columns
    are not read.
    """
    return _grouped(docs, shingle_words, errors).drop("root")


def _grouped(docs: DataFrame, shingle_words: int, errors: int) -> DataFrame:
    """:func:`near_duplicates` with ``root``, which differs between all groups even if they share a smallest id."""
    marked = checkpointed(with_fingerprints(docs, shingle_words))
    first = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(first.select("fingerprint"), errors)).withColumnRenamed("node", "fingerprint")
    member = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(member.join(least, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, errors: int = 2) -> DataFrame:
    """The documents that name their component: one of each group of near duplicates, all columns kept.

    Documents without an id stay. Rows that share an id are told apart by their texts.
    """
    found = _grouped(docs, shingle_words, errors)
    other = found.filter("doc_id <> component_id").select("doc_id")
    repeated = checkpointed(found.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if repeated.isEmpty():
        return docs.join(other, "doc_id", "left_anti").select(docs.columns)
    single = docs.join(other.union(repeated), "doc_id", "left_anti").select(docs.columns)
    # Only rows with a repeated id need their fingerprints again. One of them names each group.
    own = "_".join(["fingerprint", *docs.columns])
    signed = F.udf(lambda text: int(np.uint64(fingerprint(text or "", shingle_words)).view(np.int64)), "long")
    names = found.filter("doc_id = component_id").groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("name"))
    names = names.select("name.doc_id", F.col("name.fingerprint").alias(own))
    again = docs.join(repeated, "doc_id", "left_semi").withColumn(own, signed("text"))
    again = again.join(names, ["doc_id", own], "left_semi").dropDuplicates(["doc_id", own])
    return single.union(again.select(docs.columns))
