"""Main text of web pages, by wrappers inferred from the aligned pages of each host."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root
from cratedig.llm.arrays import bound_batches, row_slices
from cratedig.llm.url_rules import url_parts

# Elements that stand inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not text of the page.
SILENT = frozenset("script style noscript template svg math iframe object canvas head title textarea select".split())
# Elements, and words in class, id or role, that mark what surrounds an article.
AROUND = frozenset("nav header footer aside form menu dialog button".split())
AROUND_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|header|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[-_ ])"
)
MAIN = frozenset(("article", "main"))
# Elements that say nothing about their contents.
BOXES = frozenset("div section center table tbody tr td".split())
HEADING = re.compile("h[1-6]")
# Levels of elements that wrappers tell apart; text further inside belongs to the last one.
DEPTH = 60
# Tasks that align the pages of one host at most.
ALIGN_TASKS = 4096
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title|noscript|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"\s+")


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order, each with its enclosing elements.

    An element is its name, a colon and its number in the page, with ``!``
    before the colon if it marks the surroundings of an article.  Unclosed
    elements end with their parent.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    path: list[str] = []
    text: list[str] = []

    def close() -> None:
        if text:
            line = SPACE.sub(" ", html.unescape("".join(text))).strip()
            if line:
                found.append((tuple(path), line))
            text.clear()

    at = 0
    for number, token in enumerate(TOKEN.finditer(page)):
        if token.start() > at:
            text.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in INLINE:
            continue
        close()
        if token[2]:
            for depth in range(len(path) - 1, -1, -1):
                if _name(path[depth]).rstrip("!") == name:
                    del path[depth:]
                    break
        elif name not in VOID and not token[4].endswith("/"):
            if name == "p" and path and _name(path[-1]).rstrip("!") == "p":
                path.pop()
            names = " ".join("".join(x) for x in NAMED.findall(token[4])).lower()
            path.append(name + "!" * (name in AROUND or name in SILENT or bool(AROUND_NAMES.search(names))) + f":{number}")
    text.append(page[at:])
    close()
    return found


def _name(element: str) -> str:
    return element.rpartition(":")[0]


def free_blocks(page: str) -> tuple[list[tuple[tuple[str, ...], str]], bool]:
    """The blocks outside the marked surroundings, and whether any is inside article or main."""
    found = [block for block in blocks(page) if not any("!" in element for element in block[0])]
    return found, any(_name(element) in MAIN for path, _ in found for element in path)


class Part:
    """An element of a wrapper, or a text slot if it has no name.

    ``inner`` is a regular expression without alternatives: each part in turn,
    where ``optional`` ones may be missing and neighbours that are ``repeated``
    come again as one group; of ``several`` parts a page has more than one.
    ``letters`` counts the text that all pages have there.
    """

    __slots__ = ("name", "letters", "optional", "repeated", "several", "inner")

    def __init__(self, name: str, letters: int = 0, optional: int = 0, repeated: int = 0, several: int = 0, inner: Iterable[list] = ()):
        self.name, self.letters, self.optional, self.repeated, self.several = name, letters, optional, repeated, several
        self.inner = [Part(*part) for part in inner]

    def plain(self) -> list:
        return [self.name, self.letters, self.optional, self.repeated, self.several, [part.plain() for part in self.inner]]

    def likeness(self, other: Part) -> float:
        """1 for elements of one kind.  Boxes are told apart by their contents:
        the share of their text that stands in elements which both have."""
        if self.name != other.name:
            return 0.0
        if self.name not in BOXES:
            return 1.0
        both = {part.name for part in self.inner} & {part.name for part in other.inner}
        return min(sum(part.letters for part in box.inner if part.name in both) / max(1, box.letters) for box in (self, other))

    def find(self, other: Part, at: int = 0) -> int | None:
        """The inner part most like ``other``, from ``at`` on if several are."""
        likeness, _, place = max(((part.likeness(other), k >= at, -k) for k, part in enumerate(self.inner)), default=(0.0, False, 0))
        return -place if likeness >= 0.5 else None

    def take(self, part: Part, at: int) -> int:
        """Align one more inner part, expected at ``at``; returns where the next one is expected."""
        k = self.find(part, at)
        if k is None:
            self.inner.insert(at, part)
            return at + 1
        for again in self.inner[k:at]:
            again.repeated = 1
            again.optional |= at - k > 1
        self.inner[k].align(part)
        return max(at, k + 1)

    def align(self, other: Part) -> None:
        """Widen this expression until it also covers ``other``."""
        self.letters += other.letters
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.several |= other.several
        before, at = {id(part): part.letters for part in self.inner}, 0
        for part in other.inner:
            at = self.take(part, at)
        for part in self.inner:  # only one side has it
            part.optional |= before.get(id(part), part.letters) == part.letters


def page_wrapper(found: list[tuple[tuple[str, ...], str]]) -> Part:
    """The expression of one page: elements that come again are folded into repeated groups."""
    root = Part("")
    open_parts: list[tuple[str, Part]] = [("", root)]

    def close(depth: int) -> None:
        while len(open_parts) > depth:
            _, part = open_parts.pop()
            parent = open_parts[-1][1]
            parent.letters += part.letters
            again = parent.find(part)
            if again is not None:
                parent.inner[again].several = 1
            parent.take(part, len(parent.inner))

    for path, line in found:
        path, same = path[:DEPTH], 0
        while same < min(len(path), len(open_parts) - 1) and open_parts[same + 1][0] == path[same]:
            same += 1
        close(same + 1)
        open_parts += [(element, Part(_name(element))) for element in path[same:]]
        open_parts.append(("", Part("", len(line))))
        close(len(open_parts) - 1)
    close(1)
    return root


def main_parts(wrapper: Part) -> list[list[Part]]:
    """Where a wrapper has its main text: the way to each article or main element.

    Without these, go down to the part that has over two thirds of the text,
    as long as it is a single element that holds others.  Headings belong to
    the text beside them, so the way ends at their parent.
    """
    ways: list[list[Part]] = []

    def search(way: list[Part], parts: list[Part]) -> None:
        for part in parts:
            if part.name in MAIN:
                ways.append([*way, part])
            else:
                search([*way, part], part.inner)

    search([], wrapper.inner)
    if ways:
        return ways
    way, part = [], wrapper
    while part.inner and not any(HEADING.fullmatch(x.name) for x in part.inner):
        most = max(part.inner, key=lambda x: x.letters)
        if 3 * most.letters <= 2 * part.letters or most.several or all(not x.name for x in most.inner):
            break
        way.append(most)
        part = most
    return [way]


def _slots(found: list[tuple[tuple[str, ...], str]], wrapper: Part, ways: list[list[Part]]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page that fill main slots of its wrapper; all blocks if none does.

    An article or main element is a main slot even where alignment finds no place for it."""
    shapes: dict[tuple[str, ...], list] = {}
    for path, line in found:
        for depth in range(1, min(len(path), DEPTH) + 1):
            shapes.setdefault(path[:depth], []).append((path[depth:], line))
    places: dict[tuple[str, ...], Part | None] = {(): wrapper}
    for path, inside in shapes.items():  # parents come before their children
        parent = places[path[:-1]]
        k = None
        if parent is not None:
            own = page_wrapper(inside) if _name(path[-1]) in BOXES else Part("")
            own.name = _name(path[-1])
            k = parent.find(own)
        places[path] = None if k is None else parent.inner[k]
    ends = {id(way[-1]) if way else id(wrapper) for way in ways}
    main = {path for path, part in places.items() if id(part) in ends}
    return [(path, line) for path, line in found if any(_name(x) in MAIN for x in path) or any(path[:n] in main for n in range(min(len(path), DEPTH) + 1))] or found


def _key(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _string_key(block: tuple[tuple[str, ...], str]) -> int:
    return _key("/".join(map(_name, block[0])), block[1])


STREAMS = "host string, marked boolean, page long, string long, wrapper string"


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = {"host": pa.string(), "marked": pa.bool_(), "page": pa.int64(), "string": pa.int64(), "wrapper": pa.string()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types.values())], list(types))


def _streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for the pages of a host in each slice; and of pages that
    don't mark their main text, a key of each different string and one null."""
    for batch in row_slices(batches, "html"):
        rows: list[tuple] = []
        wrappers: dict[tuple, Part] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            found, marked = free_blocks(page or "")
            if not found:
                continue
            wrapper = page_wrapper(found)
            if (host, marked) in wrappers:
                wrappers[host, marked].align(wrapper)
            else:
                wrappers[host, marked] = wrapper
            if not marked:
                keys = sorted(set(map(_string_key, found)))
                rows += [(host, marked, _key(*map(str, keys)), key, None) for key in (None, *keys)]
        yield _table(rows + [(*key, None, None, json.dumps(wrapper.plain())) for key, wrapper in wrappers.items()])


def _align_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the wrappers of each run of equal hosts, holding one at a time."""
    last, wrapper = None, None
    for batch in batches:
        done = []
        for host, marked, text in zip(*(batch.column(name).to_pylist() for name in ("host", "marked", "wrapper"))):
            part = Part(*json.loads(text))
            if wrapper is not None and last == (host, marked):
                wrapper.align(part)
                continue
            if wrapper is not None:
                done.append((*last, None, None, json.dumps(wrapper.plain())))
            last, wrapper = (host, marked), part
        yield _table(done)
    if wrapper is not None:
        yield _table([(*last, None, None, json.dumps(wrapper.plain()))])


def wrappers(pages: DataFrame) -> DataFrame:
    """host, marked, wrapper and template, for pages with and without marked main text.

    Token streams are aligned first within slices of the table, then in
    ``ALIGN_TASKS`` tasks a host, then across these, so no task reads all pages
    of a host.  ``template`` has keys of the strings that most of a host's
    different pages share, together with the names of their elements: a page
    without the menu doesn't make the menu main text.
    """
    checkpoint_root(pages.sparkSession)
    streams = pages.mapInArrow(_streams, STREAMS).checkpoint()
    aligned = streams.filter("wrapper is not null")
    for spread in ([F.pmod(F.xxhash64("wrapper"), F.lit(ALIGN_TASKS))], []):
        aligned = aligned.repartition("host", "marked", *spread).sortWithinPartitions("host", "marked", *spread, "wrapper").mapInArrow(_align_sorted, STREAMS)

    strings = streams.filter("wrapper is null").select("host", "page", "string").distinct()
    counts = strings.groupBy("host", "string").agg(F.count("*").alias("n")).filter("string is null or n > 1").checkpoint()
    totals = counts.filter("string is null").select("host", F.col("n").alias("n_pages"))
    equal = counts.filter("string is not null").join(totals, "host").filter("2 * n > n_pages")
    template = equal.groupBy("host").agg(F.collect_list("string").alias("template")).withColumn("marked", F.lit(False))
    return aligned.select("host", "marked", "wrapper").join(template, ["host", "marked"], "left")


@lru_cache(64)
def _read(wrapper: str) -> tuple[Part, list[list[Part]]]:
    part = Part(*json.loads(wrapper))
    return part, main_parts(part)


def _extract(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    texts = []
    for page, known in zip(pages.to_pylist(), wrappers.to_pylist()):
        found, marked = free_blocks(page or "")
        for wrapper in known or ():
            if found and wrapper["marked"] == marked:
                fixed = set(wrapper["template"] or ())
                found = _slots([block for block in found if not fixed or _string_key(block) not in fixed], *_read(wrapper["wrapper"]))
        texts.append(" ".join(line for _, line in found))
    return pa.array(texts, pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of each page, without what surrounds it.

    ``pages`` needs page_id, url and html.  The pages of a host are aligned into
    a wrapper, an expression of fixed elements, optional and repeated groups and
    text slots.  Main text is what a page has in the slots below article or
    main elements; where it has none of these, below the element that holds most
    of the host's text, without strings that stay equal from page to page.
    Returns page_id, url, text and n_chars (code points).  Blocks are joined by
    one space, in page order.

    A null or empty page has an empty text.  Pages without a host share one
    wrapper.  Repeated rows are kept, each with its text.
    """
    bound_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", url_parts("url")[0].alias("host"), F.col("html").cast("string"))
    known = wrappers(rows.select("host", "html")).groupBy("host").agg(F.collect_list(F.struct("marked", "wrapper", "template")).alias("wrappers"))
    found = rows.join(known, "host", "left")
    text = F.arrow_udf(_extract, "string")("html", "wrappers")
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
