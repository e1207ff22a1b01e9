"""Text corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import (
    classifier,
    decontaminate,
    html_wrappers,
    packing,
    pretokens,
    quality_rules,
    sharding,
    simhash,
    substring_repeats,
    suffix_sort,
    token_counts,
    window_repeats,
)

SCHEMA = "doc_id long, text string, row long, key string, marks string, score int, label int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["alpha", "beta", "Gamma,", "déjà", "x", "it's", "12", "###", "omega."]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passage = line(60)
    return [
        None, "", " \n\t ", "x", "a<|endoftext|>b", "\x00", "   two  spaces ", passage, passage, line(20) + " " + passage + "\n" + line(9),
        "same " * 300, "ab" * 400, line(5000), *(line(k) for k in range(1, 40, 3)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "k", "m", 2, 3) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")


OPERATORS = {
    "shards": lambda d, labels: sharding.shard_documents(d, 3),
    "near_duplicates": lambda d, labels: simhash.near_duplicates(d),
    "packing": lambda d, labels: packing.pack_pieces(packing.cut_documents(d, VOCABULARY).drop("ids")).filter("start = 0"),
    "token_counts": lambda d, labels: token_counts.count_tokens(d, VOCABULARY),
    "scores": lambda d, labels: classifier.score_quality(d, labels),
    "strings": lambda d, labels: substring_repeats.remove_repeated_strings(d),
    "windows": lambda d, labels: window_repeats.remove_repeated_windows(d),
    "rules": lambda d, labels: quality_rules.judge_quality(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gives_one_row(docs, labels, name):
    """Nulls, repeated rows, rows without an id, clashing column names and empty tables."""
    run = OPERATORS[name]
    odd = docs.union(docs.filter("doc_id > 5")).union(docs.filter("doc_id IN (7, 9)").withColumn("doc_id", F.lit(None).cast("long")))
    assert run(odd, labels).count() == odd.count()
    assert run(docs.limit(0), labels.limit(0)).count() == 0


def test_filters_keep_columns_and_rows_without_id(docs, labels):
    odd = docs.union(docs.filter("doc_id = 12").withColumn("doc_id", F.lit(None).cast("long")))
    items = labels.limit(1).select(F.lit(1).alias("item_id"), F.lit("nothing like this is in there").alias("text"))
    for kept in (
        simhash.without_near_duplicates(odd),
        classifier.without_low_quality(odd, labels, least=0.0),
        decontaminate.without_leaks(odd, items),
        substring_repeats.with_repeats_removed(odd),
    ):
        assert kept.columns == odd.columns and kept.filter("doc_id IS NULL").count() == 1


def test_one_of_repeated_and_of_close_documents_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text), (3, "another one"), (3, "another one"), (4, "and a third"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 1, 3, 4]


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    docs = spark.createDataFrame([(5, a), (5, b), (3, b), (5, c), (5, c)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.without_near_duplicates(docs).collect())) == [(3, b), (5, a), (5, c)]
    items = spark.createDataFrame([(1, b)], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.without_leaks(docs, items).collect())) == [(5, a), (5, c), (5, c)]


def test_shards_are_even_and_slots_gapless(docs):
    slots = collections.defaultdict(list)
    for r in sharding.shard_documents(docs, 3).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("n", [1, 2, 3, 5, 24, 97, 1000])
def test_permutation_is_complete(spark, n):
    placed = spark.range(n).select(sharding.permuted(F.col("id"), F.lit(n)).alias("at"))
    assert sorted(r["at"] for r in placed.collect()) == list(range(n))


def test_tokens_match_the_library(docs):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    letters = [*"'strevmld  \n\t12a!,é²½ªٱ​　\x1c\x85", "<|endoftext|>"]
    texts = [t or "" for t in made_up_texts()] + ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(3000)]
    expected = [e.ids for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    known = pretokens.PretokenVocabulary(VOCABULARY, capacity=500)
    got = [ids.tolist() for lo, hi in pretokens.blocks(texts, 2000) for ids in known.encode(texts[lo:hi])]
    assert got == expected
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, VOCABULARY).collect()}
    assert [counts[i] for i in range(len(counts))] == [len(x) for x in expected[: len(counts)]]


def test_packed_pieces_fill_sequences(docs):
    pieces = packing.cut_documents(docs, VOCABULARY, length=64)
    packed = packing.pack_pieces(pieces.withColumn("crc", F.crc32("ids")), capacity=64, group_rows=50).collect()
    sequences, documents = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        assert zlib.crc32(bytes(r["ids"])) == r["crc"] and len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
    for parts, most in [(v, 64) for v in sequences.values()] + [(v, v[0][2]) for v in documents.values()]:
        at = 0
        for first, n, *_ in sorted(parts):
            assert first == at
            at += n
        assert at <= most
    bins, _ = packing.first_fit_decreasing([3, 7, 5, 5], 10)
    assert bins.tolist() == [0, 0, 1, 1]


def test_close_fingerprints_form_components(docs):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([[1 << int(b) for b in rng.integers(0, 64, 3)] for _ in range(400)], np.uint64)
    values = np.unique(np.concatenate([base, base[rng.integers(0, 40, 400)] ^ flips[:, 0] ^ flips[:, 1] * (flips[:, 2] > 1 << 32)]))
    spark = docs.sparkSession
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = {frozenset((r["a"], r["b"])) for r in simhash.near_links(prints, rows_per_task=300).collect()}

    def groups(pairs):
        root = {int(v): int(v) for v in values.view(np.int64)}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        found = collections.defaultdict(set)
        for v in root:
            found[find(v)].add(v)
        return {frozenset(g) for g in found.values()}

    signed = values.view(np.int64).tolist()
    close = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    assert groups(links) == groups([(signed[a], signed[b]) for a, b in close if a != b])


def test_repeats_match_brute_force(docs):
    removed = {r["doc_id"]: bytes(r["kept"]) for r in substring_repeats.remove_repeated_strings(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        assert removed[i] == bytes(b for k, b in enumerate(data) if k not in gone)
    texts = [(t or "").encode().split() for t in made_up_texts()]
    counts = collections.Counter(tuple(w[k : k + 35]) for w in texts for k in range(len(w) - 34))
    kept = {r["doc_id"]: bytes(r["kept"]) for r in window_repeats.remove_repeated_windows(docs).collect()}
    for i, w in enumerate(texts):
        gone = {j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert kept[i] == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_suffixes_are_sorted_with_and_without_disk():
    rng = random.Random(3)
    for _ in range(300):
        text = bytes(rng.choices(b"abc\xff"[: rng.randrange(1, 5)], k=rng.randrange(50)))
        for held in (0, 1 << 20):
            order, common = suffix_sort.SuffixSorter(text, 100, held).sort()
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
            expected = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order[1:], order)]
            assert common[1:].tolist() == expected


def test_edit_distance_and_leaks(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge."
    assert decontaminate.least_distance("abcd", "xxabdxx") == 1 and decontaminate.least_distance("abc", "") == 3
    texts = [None, "", "before " + item.upper().replace(" ", "  ") + " after", item.replace("lazy", "lasy"), item[:40], "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "dog")], "item_id long, text string")
    found = {tuple(r) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(2, 7, 0), (3, 7, 1), (2, 9, 0), (3, 9, 0)}


def test_leaks_lie_anywhere_in_a_text():
    item = "The quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge."
    matcher = decontaminate.ItemMatcher([(7, item)], 20)
    for cut in (1, 2, 4):
        assert matcher.find(item[cut:] + " And so on.") == [(7, cut)]
    assert matcher.find(item[5:]) == []
    # Made-up texts of few letters, in which pieces of an item also stand where the item doesn't.
    rng = random.Random(4)
    for _ in range(500):
        pattern = "".join(rng.choices("ab", k=rng.randrange(20, 70)))
        near = [c for c in pattern if rng.random() > 0.04]
        text = "".join(rng.choices("ab", k=rng.randrange(30))) + "".join(near) + pattern[: rng.randrange(30)]
        least = decontaminate.least_distance(pattern, text)
        assert decontaminate.ItemMatcher([(1, pattern)], 20).find(text) == ([(1, least)] if least <= len(pattern) // 20 else [])


def test_short_items_count_as_whole_words():
    matcher = decontaminate.ItemMatcher([(1, "What is 2+2?"), (2, "7 + 5")], 5, min_chars=20)
    assert matcher.find("Q: what is  2+2? A: 4") == [(1, 0)]
    assert matcher.find("17 + 5, 7 + 53 and what is 2+3?") == []
    assert matcher.find("17 + 5 or 7 + 5") == [(2, 0)]


def test_rules_reject_only_what_looks_bad(spark):
    rng = random.Random(2)
    clean = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(200)]
    bad = [" ".join(w + "$$$" for w in clean[k].split()) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(clean + bad)), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_rules.judge_quality(docs).filter("kept").collect()}
    assert kept == set(range(200))


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='ad'>Buy</div>{0}<h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Four{1}<div id=comments>Me too</div><footer>c</footer>"
    )
    pages = [
        (1, "http://a.example/1", page.format("<article>", "</article>")),
        (2, "http://b.example/1", page.format("<div>", "</div>")),
        (3, None, None),
        (4, "http://a.example/2", ""),
        (5, "http://a.example/3", "<article><p>cut <a hre"),
    ]
    got = {r["page_id"]: r["text"] for r in html_wrappers.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\nOne two three\nFour", 2: "A & B\nOne two three\nFour", 3: "", 4: "", 5: "cut"}


def page_texts(spark, pages):
    rows = [(k, url, html) for k, (url, html) in enumerate(pages)]
    found = html_wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_pages_of_one_host_may_differ_in_layout(spark):
    layouts = ["<article><p>{}</article>", "<div class=post><p>{}</div>", "<div class=post><p>{}</div>", "<div class=story><p>{}</div>"]
    texts = [f"Text {k} of a made-up page." for k in range(len(layouts))]
    for first in (0, 1):
        for url in ("http://a.example/", None):
            pages = [(url, "<body>" + layout.format(text)) for layout, text in zip(layouts, texts)]
            assert page_texts(spark, pages[first:]) == texts[first:]
    table = "<body><div class=post><p>Short text.<table><tr><td>A table with more text than that</table></div><div>x</div>"
    assert page_texts(spark, [(None, table)]) == ["Short text.\nA table with more text than that"]


LAYOUTS = {
    "names of whole pages": "<body><div class='wrapper has-sidebar'><div class=post><p>{}</div><div class=sidebar>Links</div></div>",
    "a fixed header": "<body><div class='site header-fixed'><p>{}</div>",
    "a page in a form": "<body><form id=page><div class=menu>Home</div><div class=post><p>{}</div></form>",
    "a menu without end": "<body><nav><a>Home</a><article><p>{}</article>",
    "custom tags": "<body><article><svg-icon></svg-icon><p>{}</article>",
    "a picture closed in itself": "<body><article><svg width=3 /><p>{}</article>",
    "names with such words": "<body><article><div class='share-price'>{}</div></article>",
    "headers of sections": "<body><article><div class='section-header'>{}</div><div class='share-buttons'>Share</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_common_layouts_give_their_text(spark, layout):
    """Made-up pages."""
    text = "A made-up text that is the only thing to read here."
    assert page_texts(spark, [(None, LAYOUTS[layout].format(text))]) == [text]


def test_sections_are_parts_of_one_text():
    page = "<body><section class=a><p>First part.</section><section class=b><p>And a longer second part.</section><div>x</div>"
    assert html_wrappers.main_text(html_wrappers.parts_of(page)) == "First part.\nAnd a longer second part."
    for page in ("<nav><ul><li>Home</ul></nav><footer><div>Imprint</div></footer>", "<aside><article>Read on</article></aside>", "<form>Name</form>"):
        assert html_wrappers.main_text(html_wrappers.parts_of(page)) == ""


def test_names_of_whole_pages_and_articles_hide_no_text(spark):
    beside = "<div id=comments><article class=comment>A longer comment that a reader made</article></div><div class=sidebar>Links</div>"
    pages = [
        "<body class='has-sidebar'><div class=post><p>Text</div>" + beside.replace("article", "div"),
        "<body class='has-sidebar'><article class='post comments-open'><p>Text</article>" + beside,
        "<body><main class='with-sidebar'><p>Text" + beside.replace("article", "div") + "</main>",
        "<body><div class='page has-sidebar'><article><p>Text</article>" + beside + "</div>",
        "<body><div class='page has-sidebar'><main><article class='comments-open'><p>Text</article></main></div>",
        "<body><div class=post><p>Text</div>" + beside,
    ]
    assert page_texts(spark, [(f"http://{k}.example/", page) for k, page in enumerate(pages)]) == ["Text"] * len(pages)


def test_text_that_all_pages_share_is_template(spark):
    notice = "<div class=legal><p>" + "All rights in this made-up notice are reserved. " * 5 + "</div>"
    texts = [f"Short text {k}." for k in range(5)]
    pages = [("http://a.example/", f"<div class={'post' if k < 3 else 'story'}><p>{text}</div>{notice}") for k, text in enumerate(texts)]
    assert page_texts(spark, pages) == texts
    # Copies of one page say nothing of a template.
    assert page_texts(spark, [("http://b.example/", "<div><p>A text</div><div class=legal>Note</div>")] * 4) == ["A text"] * 4
