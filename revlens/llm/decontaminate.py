"""Benchmark items that leaked into documents, found by approximate matching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def normal(text: str) -> str:
    """Lower case with single spaces between words."""
    return " ".join(text.lower().split())


def within_word(text: str, at: int) -> bool:
    """Whether a word goes on from the character before ``at`` to the one there."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def least_distance(pattern: str, text: str) -> int:
    """Edits between ``pattern`` and the part of ``text`` that is closest to it.

    Myers' algorithm: one bit per place of the pattern holds whether the edit distance
    rises or falls there, and a whole column is updated with a few operations on
    numbers of that many bits.
    """
    m = len(pattern)
    if not m:
        return 0
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for k, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << k
    rises, falls, score, best = full, 0, m, m
    for c in text:
        same = where.get(c, 0)
        down = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        up, less = falls | ~(across | rises) & full, rises & across
        if up & top:
            score += 1
        elif less & top:
            score -= 1
            best = min(best, score)
        up, less = up << 1 & full, less << 1 & full
        rises, falls = less | ~(down | up) & full, up & down
    return best


class ItemMatcher:
    """Finds items in texts with at most one edit per ``chars_per_edit`` characters of an item.

    An item with a budget of k edits is cut into k + 1 pieces: wherever it lies within
    the budget, one piece lies unchanged. One automaton finds all pieces of all
    items, and the surroundings of a hit are verified. Items of under ``min_chars``
    characters have no budget and count only where no word goes on beyond them.
    ``clean`` is applied to items and texts first.
    """

    def __init__(
        self, items: Sequence[tuple[object, str]], chars_per_edit: int, min_chars: int = 0, clean: Callable[[str], str] = normal
    ):
        import ahocorasick

        self._clean = clean
        self._items = [(item, clean(text)) for item, text in items]
        self._pieces = ahocorasick.Automaton()
        self._min_chars = min_chars
        self._edits = [len(text) // chars_per_edit if len(text) >= min_chars else 0 for _, text in self._items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, ((_, text), edits) in enumerate(zip(self._items, self._edits)):
            cuts = [len(text) * j // (edits + 1) for j in range(edits + 2)]
            for lo, hi in zip(cuts, cuts[1:]):
                places.setdefault(text[lo:hi], []).append((k, lo))
        for piece, found in places.items():
            self._pieces.add_word(piece, (len(piece), found))
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[object, int]]:
        """Each item in the text and its fewest edits there."""
        text = self._clean(text)
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (size, places) in self._pieces.iter(text):
            for k, offset in places:
                if best.get(k) == 0:
                    continue
                pattern, edits = self._items[k][1], self._edits[k]
                first = end + 1 - size - offset
                if len(pattern) < self._min_chars:
                    if not (within_word(text, first) or within_word(text, end + 1)):
                        best[k] = 0
                    continue
                if text.startswith(pattern, max(first, 0)):
                    best[k] = 0
                    continue
                # Hits of several pieces of one passage start close together. They share a look that is wide enough for all of them.
                span = first // (edits + 1)
                if (k, span) in tried:
                    continue
                tried.add((k, span))
                least = span * (edits + 1)
                distance = least_distance(pattern, text[max(0, least - edits) : least + len(pattern) + 2 * edits])
                if distance <= min(edits, best.get(k, edits)):
                    best[k] = distance
        return [(self._items[k][0], edits) for k, edits in best.items()]


Block = tuple[tuple[object, str], ...]


@lru_cache(maxsize=1)
def item_matcher(items: Block, chars_per_edit: int, min_chars: int) -> ItemMatcher:
    """The matcher of this process, so that later tasks of a worker don't build it anew."""
    return ItemMatcher(items, chars_per_edit, min_chars)


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[Block]:
    """The items with text, in blocks of at most about ``block_chars`` characters."""
    block, size = [], 0
    for row in items.select("item_id", "text").filter(F.length("text") > 0).dropDuplicates().toLocalIterator():
        if not normal(row["text"]):
            continue
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def find_leaks(
    docs: DataFrame, items: DataFrame, chars_per_edit: int = 20, min_chars: int = 20, block_chars: int = 5_000_000
) -> DataFrame:
    """``doc_id, item_id, edits`` for every item that lies in a document.

    Case and white space don't count; otherwise one edit per ``chars_per_edit`` characters of
    the item is forgiven. Items of under ``min_chars`` characters would match
    by chance that way, so they count only unchanged and as whole words. Null and blank ones are left out. Items are searched in blocks of at most about
    ``block_chars`` characters, each with one pass over the documents, so a task
    holds one block however many items there are. Null texts have no leaks. Repeated rows
    are reported each.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, edits int"
    item_type = items.schema["item_id"].dataType
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def search(block: Block) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = item_matcher(block, chars_per_edit, min_chars)
            for batch in batches:
                found = [(k, item, edits) for k, text in enumerate(batch.column(1)) for item, edits in matcher.find(text.as_py())]
                at, item, edits = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, item_arrow), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"],
                )

        return rows.mapInArrow(find, kinds)

    from pyspark.sql.pandas.types import to_arrow_type

    item_arrow = to_arrow_type(item_type)
    found = None
    for block in item_blocks(items, block_chars):
        part = search(block)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], kinds) if found is None else found


def leaks_marked(
    docs: DataFrame, items: DataFrame, mark: str, chars_per_edit: int = 20, min_chars: int = 20, block_chars: int = 5_000_000
) -> DataFrame:
    """``docs`` with a boolean column ``mark``: whether an item lies in the text as :func:`find_leaks` has it.

    Each row is judged by its own text, whatever its id.
    """
    at = docs.columns.index("text")
    marked = docs.withColumn(mark, F.lit(False))

    def search(block: Block) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = item_matcher(block, chars_per_edit, min_chars)
            for batch in batches:
                leaks = [known.as_py() or bool(matcher.find(text.as_py() or "")) for text, known in zip(batch.column(at), batch.columns[-1])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, pa.bool_())], schema=batch.schema)

        return find

    for block in item_blocks(items, block_chars):
        marked = marked.mapInArrow(search(block), marked.schema)
    return marked


def without_leaks(docs: DataFrame, items: DataFrame, **limits: int) -> DataFrame:
    """The documents in which no item lies, all columns kept; ``limits`` as for :func:`leaks_marked`."""
    return leaks_marked(docs, items, "_leaks", **limits).filter("NOT _leaks").drop("_leaks")


#: The first character that stands for a word; those before it include the surrogates.
FIRST_SYMBOL = 0xE000
#: Stands for all words that are in no item.
OTHER_WORD = " "


@lru_cache(maxsize=1)
def word_pattern():
    """Runs of letters, combining marks and decimal digits."""
    import regex

    return regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def words_of(text: str) -> list[str]:
    return [word.lower() for word in word_pattern().findall(text)]


class WordMatcher:
    """Finds items in texts with at most one changed word per ``words_per_edit`` words of an item.

    Each word of the items is written as one character, so :class:`ItemMatcher` counts changed words as edits.
    """

    def __init__(self, items: Sequence[tuple[object, str]], words_per_edit: int):
        split = [(item, words_of(text)) for item, text in items]
        vocabulary = sorted({word for _, words in split for word in words})
        self._symbols = {word: chr(FIRST_SYMBOL + k) for k, word in enumerate(vocabulary)}
        found = [(item, words) for item, words in split if words]
        # An item's number leads back to its id and length.
        self._items = [(item, len(words)) for item, words in found]
        self._matcher = ItemMatcher([(k, self._written(words)) for k, (_, words) in enumerate(found)], words_per_edit, clean=str) if found else None

    def _written(self, words: Sequence[str]) -> str:
        return "".join([self._symbols.get(word, OTHER_WORD) for word in words])

    def find(self, text: str) -> list[tuple[object, int, int]]:
        """Each item in the text, its words, and the fewest edits there."""
        if self._matcher is None:
            return []
        return [(*self._items[k], edits) for k, edits in self._matcher.find(self._written(words_of(text)))]


@lru_cache(maxsize=1)
def word_matcher(items: Block, words_per_edit: int) -> WordMatcher:
    """The matcher of this process, as :func:`item_matcher`."""
    return WordMatcher(items, words_per_edit)


def find_word_leaks(docs: DataFrame, items: DataFrame, words_per_edit: int = 10, block_chars: int = 2_000_000) -> DataFrame:
    """``doc_id, item_id, item_words, edits`` for every item that lies in a document but for a few words.

    Words are runs of letters, combining marks and digits in any case; what stands between them doesn't
    count. An edit adds, drops or replaces a word, and an item of n words is forgiven n / ``words_per_edit``.
    Texts without words, null ones included, leak nothing. There is one row per document and item,
    the closest if ids repeat. Items are searched in blocks of about ``block_chars`` characters.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType(
        [StructField("doc_id", docs.schema["doc_id"].dataType), StructField("item_id", items.schema["item_id"].dataType)]
        + [StructField(c, IntegerType()) for c in ("item_words", "edits")]
    )
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def search(block: Block) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher, out = word_matcher(block, words_per_edit), to_arrow_schema(schema)
            for batch in batches:
                found = [(k, *leak) for k, text in enumerate(batch.column(1)) for leak in matcher.find(text.as_py())]
                at, *leaks = zip(*found) if found else ((),) * 4
                columns = [batch.column(0).take(pa.array(at, pa.int64()))]
                columns += [pa.array(values, out.field(k).type) for k, values in enumerate(leaks, 1)]
                yield pa.RecordBatch.from_arrays(columns, out.names)

        return rows.mapInArrow(find, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, block_chars):
        found = found.union(search(block))
    closest = F.min(F.struct("edits", "item_words")).alias("closest")
    return found.groupBy("doc_id", "item_id").agg(closest).select("doc_id", "item_id", "closest.item_words", "closest.edits")
