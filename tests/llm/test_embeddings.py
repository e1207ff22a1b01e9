"""Clustering, whitening and planned packing against plain Python versions, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import clustering, planned_packing, whitening

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "vec_id long, embedding array<float>, x string, cluster int, n int"
ODD = [None, [], [1.0] * 3, [None] * 5, [float("nan")] + [0.0] * 4, [float("-inf")] + [0.0] * 4]


def table(spark, vectors, first_id=0):
    return spark.createDataFrame([(first_id + k, v, "x", 1, 2) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors() -> list[list[float]]:
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(4, 5))
    made = (middles[rng.integers(0, 4, 200)] + rng.normal(size=(200, 5)) * 0.2).astype(np.float32)
    return [v.tolist() for v in made] + [made[0].tolist()] * 50


def plain_clusters(vectors, clusters, rounds, scale, seed):
    rows = {k: [math.floor(c * scale) for c in v] for k, v in enumerate(vectors)}
    drawn = sorted(rows, key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())
    centroids = [rows[k] for k in drawn[:clusters]]

    def near(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = collections.defaultdict(list)
        for x in rows.values():
            members[near(x)[1]].append(x)
        centroids = [[sum(v) // len(members[k]) for v in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    return {k: (near(x)[1], near(x)[0], centroids[near(x)[1]]) for k, x in rows.items()}


def test_clusters_match_a_plain_version(spark, vectors):
    docs = table(spark, vectors).union(table(spark, ODD, 1000))
    found = clustering.cluster_vectors(docs, clusters=9, rounds=3, dims=5, scale=16).collect()
    expected = plain_clusters(vectors, 9, 3, 16, seed=2)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == expected
    per_cluster = collections.Counter()
    for cluster, distance, _ in expected.values():
        per_cluster[cluster] += distance
    assert all(r["cluster_inertia"] == per_cluster[r["cluster"]] and r["inertia"] == sum(per_cluster.values()) for r in found)


def test_few_or_no_vectors_and_repeated_ids(spark):
    few = table(spark, [[1.0] * 5, [2.0] * 5]).withColumn("vec_id", F.lit(None).cast("long"))
    found = clustering.cluster_vectors(few.union(few), dims=5).collect()
    assert len(found) == 4 and all(r["distance"] == 0 for r in found)
    for run in (lambda t: clustering.cluster_vectors(t, dims=5), whitening.whiten):
        assert run(table(spark, ODD[:2])).count() == 0


def test_whitened_components_match_an_eigendecomposition(spark, vectors):
    docs = table(spark, vectors).union(table(spark, ODD, 1000))
    found = {r["vec_id"]: r for r in whitening.whiten(docs, components=4).collect()}
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:4], axes.T[::-1][:4]
    expected = centred @ axes.T / np.sqrt(values)
    got = np.array([found[k]["whitened"] for k in range(len(x))])
    assert len(found) == len(x) and np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)
    sums = x.sum(axis=0).tolist()
    assert [found[k]["deviation"] for k in range(len(x))] == [sum((len(x) * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert np.allclose(found[0]["explained"], values / np.trace(centred.T @ centred / len(x))) and found[0]["identity_error"] < 1e-9


def test_equal_vectors_have_no_components(spark):
    found = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["whitened"], r["deviation"]) for r in found] == [([], 0)] * 3


def test_deviation_is_exact_at_any_size():
    model = whitening.Whitening(10**9, [3 * 10**9 + 1], np.ones(1), np.eye(1), 1.0)
    assert model.deviation(np.array([[3], [50]])) == [1, (47 * 10**9 - 1) ** 2]


@pytest.mark.parametrize("seed", range(20))
def test_eigenpairs_of_close_equal_and_missing_eigenvalues(seed):
    rng = np.random.default_rng(seed)
    d = int(rng.integers(1, 20))
    values = np.sort(rng.choice([0.0, 1.0, 1.0 + 1e-9, 1e-4, 7.0], d))[::-1]
    turned, _ = np.linalg.qr(rng.normal(size=(d, d)))
    matrix = turned * values @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.leading_eigenpairs(matrix, 12)
    assert np.allclose(found, values[values > 0][:12], atol=1e-13)
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12) and np.allclose(axes @ matrix, found[:, None] * axes, atol=1e-12)
    assert whitening.eigenvalues_below(matrix, 0.5) == (values < 0.5).sum()


def placed(plan):
    for s in plan:
        for k in range(s.pieces):
            yield s.length, s.first_rank + k, s.first_sequence + k // s.per_sequence, s.first_offset + k % s.per_sequence * s.length


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 50, 1024])
    counts = {rng.randint(1, capacity): rng.choice([1, 2, 3, 40]) for _ in range(rng.randint(0, 12))}
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [k for k, room in enumerate(rooms) if room >= length]
            if not fitting:
                rooms.append(capacity)
            rooms[min(fitting, key=rooms.__getitem__) if fitting else -1] -= length
    sequences, ranks = collections.defaultdict(list), collections.defaultdict(list)
    for length, rank, sequence, offset in placed(planned_packing.best_fit_plan(counts, capacity)):
        ranks[length].append(rank)
        sequences[sequence].append((offset, length))
    assert {k: list(range(n)) for k, n in counts.items()} == {k: sorted(v) for k, v in ranks.items()}
    assert len(sequences) == len(rooms)
    for parts in sequences.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [0, *ends[:-1]] == [o for o, _ in sorted(parts)] and ends[-1] <= capacity


def test_documents_come_back_from_packed_sequences(spark):
    from tokenizers import Tokenizer

    words = "alpha beta Gamma, déjà x it's 12 ### omega.".split()
    texts = [None, "", *(" ".join(random.Random(k).choices(words, k=k * 7)) for k in range(40)), *["same text"] * 30]
    docs = spark.createDataFrame([(k, t, 5, 6) for k, t in enumerate(texts)], "doc_id long, text string, length int, _row int")
    pieces = planned_packing.cut_at_end(docs.repartition(4), VOCABULARY, length=64)
    packed = planned_packing.pack_by_plan(pieces, capacity=64)
    sequences = {r["sequence_id"]: bytes(r["ids"]) for r in planned_packing.sequences(packed).collect()}
    found = collections.defaultdict(bytes)
    for r in packed.orderBy("doc_id", "start").collect():
        assert 4 * r["start"] == len(found[r["doc_id"]]) and (r["piece"] == 0 or r["length"] == 64)
        found[r["doc_id"]] += sequences[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])]
    known = Tokenizer.from_file(VOCABULARY)
    for k, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(found[k], "<u4").tolist() == ids
    assert all(0 < len(ids) <= 256 for ids in sequences.values())
    assert planned_packing.pack_by_plan(pieces.limit(0)).count() == 0
