"""Benchmark items in documents, against plain edit distances over every run of words or characters."""

from __future__ import annotations

import random

import regex

from revlens.llm import jobs
from revlens.llm.decontaminate import ItemMatcher, find_leaks, find_word_leaks, least_distance, normal


def fewest_edits(pattern, text):
    """Edits between ``pattern`` and the closest part of ``text``, cell by cell."""
    above = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row = [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j - 1] + (p != t), above[j] + 1, row[j - 1] + 1))
        above = row
    return min(above)


def words(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")]


def expected_leaks(docs, items):
    found = {}
    for doc_id, text in docs:
        for item_id, item in items:
            n = len(words(item))
            if n and (edits := fewest_edits(words(item), words(text))) <= n // 10:
                found[doc_id, item_id] = min((edits, n), found.get((doc_id, item_id), (edits, n)))
    return {(*ids, n, edits) for ids, (edits, n) in found.items()}


def changed(rng, parts, edits, fresh):
    parts = list(parts)
    for _ in range(edits):
        at = rng.randint(0, len(parts))
        parts[at : at + rng.randint(0, 1)] = rng.choice([[], [fresh()], [fresh()]])
    return parts


def test_distance_equals_the_plain_one():
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("abc ") for _ in range(n))
    for _ in range(500):
        pattern, other = text(rng.randint(1, 12)), text(rng.randint(0, 30))
        assert least_distance(pattern, other) == fewest_edits(pattern, other)


def test_characters_found_equal_the_plain_search():
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    items = [(k, letters(rng.randint(20, 70))) for k in range(20)]
    matcher = ItemMatcher(items, chars_per_edit=10)
    for _ in range(300):
        _, item = rng.choice(items)
        copy = "".join(changed(rng, item, rng.randint(0, 8), lambda: letters(1)))
        text = letters(rng.choice([0, 0, 3, 40])) + copy + letters(rng.choice([0, 0, 3, 40]))
        plain = {k: fewest_edits(normal(i), normal(text)) for k, i in items}
        assert dict(matcher.find(text)) == {k: e for k, e in plain.items() if e <= len(items[k][1]) // 10}


def test_words_found_equal_the_plain_search(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["Été", "straße", "7", "x", "नमस्ते", *(f"w{k}" for k in range(30))])
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 4, 9, 10, 20, 35])))) for k in range(25)]
    docs = []
    for k in range(150):
        copy = changed(rng, rng.choice(items)[1].split(), rng.randint(0, 4), word)
        around = lambda: [word() for _ in range(rng.choice([0, 0, 5, 60]))]
        text = rng.choice([" ", ", ", "\n", "-"]).join([*around(), *copy, *around()])
        docs.append((k, rng.choice([text, text.upper(), text.lower()])))
    docs += [(500, None), (501, ""), (502, "?!"), docs[0], (1, docs[2][1]), (None, items[3][1])]
    items += [(900, None), (901, " ... "), items[0]]
    table = lambda rows, key: spark.createDataFrame(rows, f"{key} bigint, text string")
    found = find_word_leaks(table(docs, "doc_id").selectExpr("*", "1 AS item_id", "2 AS edits"), table(items, "item_id"), block_chars=500)
    assert found.columns == ["doc_id", "item_id", "item_words", "edits"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected_leaks(docs, items)))


def test_a_worked_example(spark):
    item = [f"word{k}" for k in range(20)]
    near, far = item[:3] + ["other"] + item[4:9] + item[10:], ["a", "b", "c"] + item[3:]
    docs = spark.createDataFrame([(1, "before " + " ".join(near) + " after"), (2, " ".join(far))], "doc_id string, text string")
    items = spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")
    assert find_word_leaks(docs, items).collect() == [("1", "q", 20, 2)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    for find in (find_leaks, find_word_leaks):
        assert find(docs.limit(0), items).count() == find(docs, items.limit(0)).count() == 0


def test_given_documents(spark, sf0001):
    read = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    docs = [(k, t) for k, t in read("documents", "doc_id") if len(t or "") < 3000]
    found = {tuple(r) for r in jobs.benchmark_word_leaks(spark, sf0001).collect()}
    assert found
    known = {k for k, _ in docs}
    assert {r for r in found if r[0] in known} == expected_leaks(docs, read("benchmark", "item_id"))
