"""Quality rules combined by weak supervision.

Each rule looks at counts of one document and votes that it is good, votes that
it is bad, or abstains. How often each rule votes either way on good and on bad
documents is estimated from the votes alone by expectation maximisation, and a
document is kept if it is then more likely good than not.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpointed, let, words

#: Length in words of the windows that count as repeats.
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

        zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("n"), at.alias("last"))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(ordered, lambda s: F.aggregate(starts(s), zero, add, lambda sum_: sum_["n"]))
        )

    hashed = F.transform(F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(hashed, covered))


def document_counts(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at: one row per document, null texts as empty ones.

    ``n_words, word_chars`` (characters in words), ``n_symbols``, ``n_lines`` and
    ``n_dup_lines`` (lines with a word; those equal to an earlier one),
    ``n_repeat_words`` (words in repeated windows), ``n_capitals`` and ``n_marks``
    (capital letters in runs, exclamation marks in runs).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        def of_joined(ink: Column) -> Column:
            return F.struct(
                F.length(ink).alias("chars"),
                (F.length(ink) - F.length(F.regexp_replace(ink, SYMBOLS + "+", ""))).alias("symbols"),
                (F.length(ink) - F.length(F.regexp_replace(ink, r"\p{Lu}{2,}+", ""))).alias("capitals"),
                (F.length(ink) - F.length(F.regexp_replace(ink, "!!+", ""))).alias("marks"),
            )

        return F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeat"), let(F.array_join(w, ""), of_joined).alias("ink"))

    counted = docs.select(
        "doc_id",
        let(words(F.col("text")), counts).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
    )
    as_long = lambda c, name: (F.col(c) if isinstance(c, str) else c).cast("long").alias(name)
    return counted.select(
        "doc_id",
        as_long("w.words", "n_words"),
        as_long("w.ink.chars", "word_chars"),
        as_long("w.ink.symbols", "n_symbols"),
        as_long(F.col("l.n") - F.col("l.distinct"), "n_dup_lines"),
        as_long("w.repeat", "n_repeat_words"),
        as_long("l.n", "n_lines"),
        as_long("w.ink.capitals", "n_capitals"),
        as_long("w.ink.marks", "n_marks"),
    )


def _over(value: Column, of: Column, share: float, least: int = 1) -> Column:
    """A bad vote if ``value`` is above a share of ``of``; else none, as a text may be bad in other ways."""
    return F.when((of >= least) & (value > share * of), 0)


def rules() -> dict[str, Column]:
    """Name and vote of each rule (1 good, 0 bad, null none), over the columns of :func:`document_counts`.

    Those of ``SUSPICIONS`` are looser: good documents trip them now and then.
    """
    c = F.col
    mean_length = c("word_chars") / c("n_words")
    return {
        "symbols": _over(c("n_symbols"), c("word_chars"), 0.06),
        "word_length": F.when(c("n_words") == 0, None).when(mean_length.between(3, 10), 1).when((mean_length < 2) | (mean_length > 15), 0),
        "repeated_lines": _over(c("n_dup_lines"), c("n_lines"), 0.40, 3),
        "repeated_words": _over(c("n_repeat_words"), c("n_words"), 0.25),
        "capitals": _over(c("n_capitals"), c("word_chars"), 0.30),
        "exclamations": _over(c("n_marks"), c("n_words"), 0.20),
        "length": F.when(c("n_words") >= 50, 1).when(c("n_words") < 10, 0),
        "some_symbols": _over(c("n_symbols"), c("word_chars"), 0.01),
        "some_repeated_lines": _over(c("n_dup_lines"), c("n_lines"), 0.10, 3),
        "some_repeated_words": _over(c("n_repeat_words"), c("n_words"), 0.05),
        "some_capitals": _over(c("n_capitals"), c("word_chars"), 0.05),
        "some_exclamations": _over(c("n_marks"), c("n_words"), 0.02),
    }


#: The looser rules.
SUSPICIONS = frozenset({"some_symbols", "some_repeated_lines", "some_repeated_words", "some_capitals", "some_exclamations"})
#: Least and highest share of good documents that a rule may call bad by mistake. The looser ones err at least
#: that often, whatever the votes suggest, so one of them alone doesn't decide.
ERRORS, LOOSE_ERRORS = (0.0, 0.001), (0.1, 0.3)

#: Chances of each outcome (0 bad, 1 good, None no vote) on a good and on a bad document.
Chances = dict[int | None, tuple[float, float]]


def estimate(votes: Mapping[tuple[int | None, ...], int], errors: Sequence[tuple[float, float]], rounds: int = 50) -> tuple[float, list[Chances]]:
    """The share of good documents, and the chances of each rule's outcomes.

    ``votes`` counts the documents of each pattern of votes. ``errors`` has for each rule the least and the highest
    share of good documents that it may call bad: without the latter, kinds of bad text that trip a single rule would
    join the good class. The first guess takes a document as bad if one of the surest rules says so. Two documents a
    rule are added as prior belief.
    """
    total, sure = sum(votes.values()), min(errors)
    good = {p: 0.05 if any(v == 0 and e == sure for v, e in zip(p, errors)) else 0.95 for p in votes}
    share, chances = 0.9, [{0: (e[1], 0.4), 1: (0.4, 0.3), None: (0.6 - e[1], 0.3)} for e in errors]
    for _ in range(rounds if total else 0):
        sums = sum(good[p] * c for p, c in votes.items()), sum((1 - good[p]) * c for p, c in votes.items())
        share = (sums[0] + 1) / (total + 2)
        for k, (least, most) in enumerate(errors):
            cast = {v: [0.5, 0.5] for v in (0, 1, None)}
            for p, c in votes.items():
                cast[p[k]][0] += good[p] * c
                cast[p[k]][1] += (1 - good[p]) * c
            chances[k] = {v: (g / (sums[0] + 1.5), b / (sums[1] + 1.5)) for v, (g, b) in cast.items()}
            chances[k][0] = min(max(chances[k][0][0], least), most), chances[k][0][1]
        good = {p: 1 / (1 + math.exp(-max(-500.0, _log_odds(p, share, chances)))) for p in votes}
    return share, chances


def _log_odds(pattern: tuple[int | None, ...], share: float, chances: list[Chances]) -> float:
    return math.log(share / (1 - share)) + sum(_weight(c, v) for v, c in zip(pattern, chances))


def _weight(chances: Chances, vote: int | None) -> float:
    """What an outcome adds to the log odds of being good."""
    on_good, on_bad = chances[vote]
    return math.log(on_good / on_bad)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``probability`` of being good and ``kept`` for every document.

    Documents of under 20 words, or with over 30 % of their words in repeated windows,
    fail outright. The others are kept if their probability is at least one half. Null
    texts count as empty and so fail. Repeated rows are judged each; an empty table
    gives no rows; other columns are not read.
    """
    counted = checkpointed(document_counts(docs))
    votes = rules()
    names = list(votes)
    # At most three to the power of the number of rules.
    patterns = counted.select(*(v.alias(k) for k, v in votes.items())).groupBy(*names).count().collect()
    errors = [LOOSE_ERRORS if name in SUSPICIONS else ERRORS for name in names]
    share, chances = estimate({tuple(r[k] for k in names): r["count"] for r in patterns}, errors)
    odds = F.lit(math.log(share / (1 - share)))
    for vote, chance in zip(votes.values(), chances):
        odds = odds + F.when(vote == 1, _weight(chance, 1)).when(vote == 0, _weight(chance, 0)).otherwise(_weight(chance, None))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("probability", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))
    )
