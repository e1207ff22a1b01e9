"""Shards, fingerprints and densities against plain versions, and repeats among documents with text ids. All texts are made up."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from revlens.llm import sharding, simhash, substring_repeats, window_repeats
from revlens.llm.classifier import N_STATISTICS, Discriminant

from .test_operators import made_up_texts


def plain_place(x: int, total: int, seed: int) -> int:
    """Where a permutation of 0 .. ``total`` - 1 puts ``x``: a Feistel network, walked until back in range."""

    def hashed(value: int, key: int) -> int:
        first = xxhash.xxh64_intdigest(struct.pack("<q", value), 42)
        found = xxhash.xxh64_intdigest(struct.pack("<i", key), first)
        return found - (1 << 64) if found >> 63 else found

    rows = next(r for r in range(1, total + 1) if r * r >= total)
    columns = -(-total // rows)
    while True:
        left, right = divmod(x, columns)
        for k in range(0, sharding.HALF_ROUNDS, 2):
            left = (left + hashed(right, seed + k)) % rows
            right = (right + hashed(left, seed + k + 1)) % columns
        x = left * columns + right
        if x < total:
            return x


@pytest.mark.parametrize("seed", [0, 5])
def test_shards_equal_a_plain_permutation(spark, seed):
    texts = dict(enumerate(made_up_texts()))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = sharding.shard_documents(table, shards=5, seed=seed).collect()
    assert sorted(r["row_number"] for r in rows) == list(range(len(texts)))
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        slot, shard = divmod(plain_place(r["row_number"], len(texts), seed), 5)
        assert (r["shard"], r["slot"]) == (shard, slot)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_ones(spark):
    texts = [t for t in made_up_texts() if len(t or "") < 50_000]
    texts += ["One TWO", "one two", "ÄÖ a\x0bb\x1cc d", "a b c a b c a b c", " ", "x y z w"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in simhash.with_fingerprints(table).collect():
        assert r["fingerprint"] % (1 << 64) == plain_fingerprint(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_scores_equal_plain_gaussian_densities():
    rng = np.random.default_rng(1)
    classes = [rng.normal(size=(400, N_STATISTICS)) @ rng.normal(size=(N_STATISTICS, N_STATISTICS)) + k for k in range(2)]
    moments = [np.array([f(x) for x in classes]) for f in (len, lambda x: x.sum(0), lambda x: x.T @ x)]
    model = Discriminant.fit(*moments)
    rows = np.concatenate([x[:50] for x in classes])
    logs = []
    for k in range(2):
        cov = np.linalg.inv(model.whiteners[k].T @ model.whiteners[k])
        off = rows - model.means[k]
        logs.append(model.log_prior[k] - np.linalg.slogdet(cov)[1] / 2 - np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off) / 2)
        # Shrinkage pulls the covariance towards a diagonal but leaves most of it.
        own = np.cov(classes[k].T, bias=True)
        assert np.corrcoef(cov.ravel(), own.ravel())[0, 1] > 0.95
    expected = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    assert np.allclose(model.score(rows), expected, atol=1e-6)
    assert ((model.score(rows) > 0.5) == np.repeat([False, True], 50)).mean() > 0.95


@pytest.mark.parametrize("clean", [substring_repeats.remove_repeated_strings, window_repeats.remove_repeated_windows])
def test_ids_may_be_text(spark, clean):
    rng = random.Random(4)
    passages = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(45)) for _ in range(6)]
    texts = [" ".join(rng.choices(passages, k=2) + [f"end {k}"]) for k in range(25)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named = table.withColumn("doc_id", F.format_string("é%03d", "doc_id"))
    rows = lambda found: Counter(tuple(map(str, r[1:])) for r in found.collect())
    assert rows(clean(named)) == rows(clean(table))
