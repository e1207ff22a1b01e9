"""Quality counts against a plain version, and what votes that may err add up to. All texts are made up."""

from __future__ import annotations

import random
import re

from revlens.llm import quality_rules

from .test_operators import made_up_texts


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(3, 9))) for _ in range(n))


def test_counts_match_a_plain_version(spark):
    rng = random.Random(2)
    lines = ["one two three", "a # b", "  ", "", "x $$ y\tz", "four five six seven eight nine ten eleven", "ß é 漢字 😀"]
    texts = [t or "" for t in made_up_texts() if len(t or "") < 10_000] + ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.judge_quality(table).collect():
        counts = plain_counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts, texts[r["doc_id"]]
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])


def test_one_weak_vote_is_outweighed_and_several_are_not(spark):
    rng = random.Random(3)
    good = [prose(rng, 100) for _ in range(200)]
    kinds = [lambda t: t.replace(" ", "$$ "), str.upper, lambda t: t.replace(" ", "!! ")]
    bad = [kinds[k % 3](prose(rng, 80)) for k in range(90)]
    one = [prose(rng, 100) + " # $ # * # $ # *" for _ in range(8)]
    several = [prose(rng, 100) + " #$#*#$#* WONDERFUL AMAZING INCREDIBLE OFFERS EVERYWHERE !!!!!!" for _ in range(4)]
    table = spark.createDataFrame(list(enumerate(good + bad + one + several)), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_rules.judge_quality(table).filter("kept").collect()}
    assert kept == {*range(200), *range(290, 298)}
    votes = quality_rules.rules()
    strict = [votes[name] for name in votes if name not in quality_rules.SUSPICIONS]
    judged = quality_rules.judge_quality(table).filter("doc_id >= 298").select(*strict).collect()
    assert not any(0 in r for r in judged)
