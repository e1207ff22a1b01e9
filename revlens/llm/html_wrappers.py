"""Main text of web pages by page templates inferred per host.

The pages of a host come from few templates. Each page is reduced to its stream of
text slots, named by the tags around them. The streams of a host are aligned one after the
other into a wrapper: a regular expression without alternatives, in which
what some pages lack is optional and what repeats is a repeated group. Slots that
read the same on all pages are the host's template. The main text of each page is
then found among its other slots by where they stand and how much text they hold.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby, takewhile
from operator import itemgetter

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import checkpointed

#: Markup that is no text, then tags. A quoted value may hold angle brackets.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^<>]*)?/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)([^<>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*)*)>|<[!?/a-z][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that hold blocks, by which a slot's place is named.
CONTAINERS = frozenset("article aside body div footer form header main nav section table ul ol dl figure dialog menu".split())
#: Parts of a page that are never its main text.
BESIDE = frozenset("nav header footer aside form menu dialog button select".split())
#: Words in a class, id or role that mark such parts.
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies "
    "reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words for places, which may follow such a word ("share-buttons").
PLACES = frozenset("area bar block bottom box button buttons container content group inner item items left link links list outer panel right row section top wrap wrapper".split())
#: Words that turn the meaning of what follows ("has-sidebar", "section-header").
TURNS = frozenset("has with no without section content text entry".split())
#: Stands in a path for a name that marks such a part.
HIDDEN = "!"
#: Containers that hold the main text where a page has them.
MAIN = ("article", "main")
#: Containers that are part of the text around them.
INSETS = frozenset("table ul ol dl figure".split())
#: What a place's tags and names say of its text.
ASIDE, DOUBTFUL, FRAMED, OPEN, MARKED = range(5)

Slot = tuple[str, str]


def names_beside(name: str) -> bool:
    """Whether a class, id or role names a part beside the main text, rather than just having such a word in it."""
    words = re.findall(r"[a-z]+", name)
    while len(words) > 1 and words[-1] in PLACES:
        words.pop()
    return bool(words) and words[-1] in BESIDE_NAMES and not TURNS & {*words}


def slots(page: str) -> Iterator[Slot]:
    """Every block of text of a page, in order, with the path of containers around it."""
    path: list[str] = []
    parts: list[str] = []
    last = 0

    def block() -> Iterator[Slot]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield "/".join(path), text

    for m in _TAG.finditer(page):
        parts.append(page[last : m.start()])
        last = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        yield from block()
        if name not in CONTAINERS and name not in BESIDE:
            continue
        if not m[2]:
            named = " ".join(x for found in _NAMED.findall(m[4]) for x in found).lower()
            hidden = [HIDDEN] * any(map(names_beside, named.split()))
            path.append(".".join([name, *hidden, *re.findall(r"[a-z]+", named)]))
        else:
            # A closing tag ends the innermost container of its name and whatever was left open inside.
            for k in range(len(path) - 1, -1, -1):
                if path[k].split(".")[0] == name:
                    del path[k:]
                    break
    # A tag that the page's end cuts off is no text.
    parts.append(re.sub(r"<[/!?a-zA-Z][^<>]*\Z", "", page[last:]))
    yield from block()


def parts_of(page: str) -> list[Slot]:
    """A page's text, one part for all blocks that follow each other in the same place, one line per block."""
    return [(path, "\n".join(text for _, text in found)) for path, found in groupby(slots(page), key=itemgetter(0))]


@lru_cache(10_000)
def standing(path: str) -> int:
    """What tags and names say of a place.

    ``MARKED`` is in an article or main element, ``OPEN`` in neither, and ``ASIDE`` beside the text.
    Names of the page's body, of main elements and of articles often tell of a part inside or next to them
    ("has-sidebar"), so they count for nothing. So may those of containers around: an article or
    main element in a container named like a part beside the text is ``FRAMED``, or ``DOUBTFUL`` if its own name
    is such a one too, as those of reader comments are.
    """
    steps = [step.split(".") for step in path.split("/")]
    if any(s[0] in BESIDE for s in steps):
        return ASIDE
    named = [HIDDEN in s for s in steps]
    first = next((k for k, s in enumerate(steps) if s[0] in MAIN), len(steps))
    article = next((k for k, s in enumerate(steps) if s[0] == "article"), len(steps))
    free = [s[0] in ("body", "main") or k == article for k, s in enumerate(steps)]
    if any(n and not f for n, f in zip(named[first:], free[first:])):
        return ASIDE
    if any(n and not f for n, f in zip(named[:first], free)):
        return ASIDE if first == len(steps) else DOUBTFUL if any(named[first:]) else FRAMED
    return MARKED if first < len(steps) or any("main" in s[1:] for s in steps) else OPEN


@lru_cache(10_000)
def container(path: str) -> str:
    """The container that a text belongs to.

    Lists, tables and figures are part of the text around them, and sections of one parent are parts of one text.
    """
    steps = takewhile(lambda step: step.split(".")[0] not in INSETS, path.split("/"))
    return "/".join("section" if step.startswith("section.") else step for step in steps)


def inside(path: str) -> str:
    """A place without the form, menu or header around it, which may hold a whole page or lack its end."""
    steps = path.split("/")
    tags = [step.split(".")[0] for step in steps]
    main = next((k for k, tag in enumerate(tags) if tag in MAIN), None)
    if main is None:
        return "/".join(steps[tags.index("form") + 1 :]) if "form" in tags else ""
    return "/".join(steps[main:]) if {*tags[:main]} & BESIDE <= {"form", "nav", "header", "menu"} else ""


def main_text(parts: list[Slot], template: Container[int] = ()) -> str:
    """The main text of a page.

    Parts beside it are known by their tags and names. Of the others, those in an article or
    main element count; on a page without one, those in the container with the most text, or in
    articles whose surroundings are named like a part beside the text if these hold more.
    What belongs to the host's ``template`` counts only where a page has nothing else. A page that lies
    whole in a form, or in a menu or header that is never closed, is judged by what lies inside.
    """
    found = _main_text(parts, template)
    return found or _main_text([(inside(path), text) for path, text in parts if inside(path)], template)


def _main_text(parts: list[Slot], template: Container[int]) -> str:
    marked, framed, doubtful = ("\n".join(text for path, text in parts if standing(path) == k) for k in (MARKED, FRAMED, DOUBTFUL))
    if marked:
        return marked
    rest = [p for p in parts if standing(p[0]) == OPEN]
    rest = [p for p in rest if digest(*p) not in template] or rest
    sizes: dict[str, int] = {}
    for path, text in rest:
        sizes[container(path)] = sizes.get(container(path), 0) + len(text)
    top = max(sizes, key=lambda p: (sizes[p], p), default="")
    found = "\n".join(text for path, text in rest if f"{container(path)}/".startswith(f"{top}/"))
    return max(found, framed, key=len) or doubtful


def digest(path: str, text: str) -> int:
    """A signed 64-bit name of a text in its place."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


class Wrapper:
    """A union-free expression over parts of pages: each has a path, the digest of its text or None if that varies, and a number of pages."""

    def __init__(self) -> None:
        self.parts: list[tuple[str, int | None, int]] = []

    def align(self, page: list[tuple[str, int | None, int]]) -> None:
        """Widens the wrapper until it also takes pages with these parts."""
        own, paths = [p[0] for p in self.parts], [p[0] for p in page]
        merged = []
        for kind, a0, a1, b0, b1 in SequenceMatcher(None, own, paths, autojunk=False).get_opcodes():
            if kind == "equal":
                merged += [(path, text if text == other else None, n + m) for (path, text, n), (_, other, m) in zip(self.parts[a0:a1], page[b0:b1])]
            else:
                # What only some pages have is optional.
                merged += self.parts[a0:a1] + page[b0:b1]
        # A part that now stands twice in a row is one that repeats.
        self.parts = []
        for path, text, n in merged:
            if self.parts and self.parts[-1][0] == path:
                _, other, m = self.parts[-1]
                self.parts[-1] = (path, text if text == other else None, max(n, m))
            else:
                self.parts.append((path, text, n))

    def template(self, least: int = 3) -> list[int]:
        """The digests of parts that read the same on all pages that have them, ``least`` at least."""
        return [text for _, text, n in self.parts if text is not None and n >= least]


def infer_templates(pages: DataFrame) -> DataFrame:
    """``host`` and the digests of its ``template`` texts, learnt from all pages (``host, html``).

    Only parts that tags and names leave open are aligned. Pages are reduced to digests and equal
    ones dropped before a host's are brought together, so copies of a page don't make its text
    a template, and what meets in one task is a host's distinct layouts, not its pages.
    """

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[p for p in parts_of(page.as_py()) if standing(p[0]) == OPEN] for page in batch.column(1)]
            layouts = ["\n".join(path for path, _ in parts) for parts in found]
            texts = [[digest(*p) for p in parts] for parts in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(layouts, pa.string()), pa.array(texts, pa.list_(pa.int64()))], ["host", "layout", "texts"]
            )

    def infer(key: tuple, layouts: pd.DataFrame) -> pd.DataFrame:
        wrapper = Wrapper()
        # The most common layout comes first, so that rare ones become its optional parts.
        for row in layouts.sort_values(["pages", "layout"], ascending=[False, True]).itertuples():
            texts = [t["least"] if t["least"] == t["most"] else None for t in row.texts]
            wrapper.align([(path, text, row.pages) for path, text in zip(row.layout.split("\n"), texts)])
        return pd.DataFrame({"host": [key[0]], "template": [wrapper.template()]})

    reduced = pages.mapInArrow(reduce, "host string, layout string, texts array<long>").filter(F.size("texts") > 0).distinct()
    placed = reduced.select("host", "layout", F.posexplode("texts").alias("place", "text"))
    summed = placed.groupBy("host", "layout", "place").agg(F.min("text").alias("least"), F.max("text").alias("most"), F.count("*").alias("pages"))
    layouts = summed.groupBy("host", "layout").agg(
        F.max("pages").alias("pages"), F.array_sort(F.collect_list(F.struct("place", "least", "most"))).alias("texts")
    )
    return layouts.groupBy("host").applyInPandas(infer, "host string, template array<long>").filter(F.size("template") > 0)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its main text, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. Character references are decoded and white space within
    a block becomes one space. Null or broken markup gives what text can be read, or
    an empty string. A page without url belongs to the host ''. Repeated rows are extracted each.
    """
    rows = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[^/?#]*:)?//([^/?#]*)", 1)).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    templates = checkpointed(infer_templates(rows.select("host", "html")))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parts_of(page.as_py()), {*(template or ())}) for page, template in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    # So few hosts fit any executor; more are joined by a shuffle.
    templates = F.broadcast(templates) if templates.count() <= 50_000 else templates
    joined = rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
