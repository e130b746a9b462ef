"""Main text of web pages from wrappers inferred per host.

Pages of a host come from few templates. The elements of each page form a
tree, in which equal neighbours are one repeated element. The trees of a host
are aligned one after the other: elements found in both are merged, others
become optional. The result is a union-free expression of required, optional
and repeated elements with text slots, the host's wrapper.

A slot that holds the same text on several different pages belongs to the
template, one whose text varies to the pages. Of the slots that may belong to
an article, each page keeps those inside its <article>, else those inside its
<main>, else all that vary. The wrapper also decides on blocks whose names only
hint at a place outside the article, such as "entry-header" or "related-work".
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import read_table, shuffle_buckets

#: A comment, an element without readable text, a tag, a declaration or a text. Quotes count only after "=", and one that never closes is a plain character.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)|([^<]++|<)",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article, and names (class, id or role) that say the same.
OUTSIDE = frozenset("head title nav header footer aside form button select textarea dialog menu script style".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disclaimer footer "
    "header menu modal nav navbar navigation newsletter notice notices popup promo related replies share sharing sidebar social sponsored "
    "subscribe toolbar".split()
)
#: Blocks whose text differs from page to page although it is not the article's, so their names decide alone ("comment-list", "top-ad").
VARYING_NAMES = frozenset("ad ads advert adverts advertisement comment comments replies sponsored".split())
#: Names that begin so tell what else is on the page ("with-sidebar"), not what the block is.
STATES = frozenset("has is no with without".split())
ROOTS = {"main": 1, "article": 2}
#: Blocks that end when another block or a closing tag of their parent comes.
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
LIKE = frozenset("li dt dd tr td th option".split())
#: Different pages that must agree on a slot's text before it counts as the template's.
EVIDENCE = 3
#: Hosts whose wrappers a task gathers before it hands them on.
HELD_HOSTS = 10_000
#: Tasks over which the pages of one host are spread, at least.
SHARES = 32


class Place(NamedTuple):
    """An open element: ``key`` names its path from the page's top, ``serial`` the element itself.

    ``doubtful`` is the name that hints at a place outside the article.
    """

    key: int
    name: str
    parent: int
    serial: int
    above: int  # the parent's serial
    outside: bool = False
    doubtful: str = ""
    root: int = 0


TOP = Place(0, "", 0, 0, 0)


class Element(NamedTuple):
    """An element of a wrapper; ``text`` is its own text's hash, 0 if that varies, None if it has none."""

    parent: int
    name: str
    occurrence: str  # 1 once, + repeated, ? optional, * both
    doubtful: str
    text: int | None
    pages: list[int]  # hashes of up to EVIDENCE pages that have the text
    prose: bool  # some page has more text here outside links than in them


Wrapper = dict[int, Element]


def hashed(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1


@lru_cache(20_000)
def key_of(parent: int, name: str, outside: bool, doubtful: str) -> int:
    return hashed(f"{parent} {name} {outside:d} {doubtful}")


def named_outside(attributes: str) -> tuple[bool, str]:
    """Whether class, id or role put an element outside an article, and the name, without digits, that hints at it."""
    hint = ""
    for match in NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
            if not words or words[0] in STATES:
                continue
            if name in OUTSIDE_NAMES or words[0] in VARYING_NAMES or words[-1] in VARYING_NAMES:
                return True, ""
            if not OUTSIDE_NAMES.isdisjoint(words):
                hint = hint or re.sub(r"\d+", "", name)
    return False, hint


def texts(html: str) -> Iterator[tuple[Place, str | None, bool]]:
    """(place, text, inside a link) in page order; a text of None marks the border of a block."""
    path, open_names, serial, linked = [TOP], Counter(), 0, False

    def close() -> None:
        open_names[path.pop().name] -= 1

    for match in TOKEN.finditer(html):
        text, name = match[5], match[3]
        if text is not None:
            yield path[-1], text, linked
        elif name is None:
            continue
        elif (name := name.lower()) in VOID:
            if name in ("br", "hr"):
                yield path[-1], None, linked
        elif name in INLINE:
            if name == "a":
                linked = not match[2]
        elif match[2]:
            linked = False
            if open_names[name]:
                while path[-1].name != name:
                    close()
                close()
            yield path[-1], None, linked
        else:
            if path[-1].name in CLOSED_BY_BLOCK or name in LIKE and path[-1].name == name:
                close()
                yield path[-1], None, linked
            if not match[4].endswith("/"):
                top, serial = path[-1], serial + 1
                outside, doubtful = (False, "") if name in ROOTS or name in ("html", "body") else named_outside(match[4])
                outside, doubtful = top.outside or outside or name in OUTSIDE, doubtful or top.doubtful
                key = key_of(top.key, name, outside, doubtful)
                path.append(Place(key, name, top.key, serial, top.serial, outside, doubtful, max(top.root, ROOTS.get(name, 0))))
                open_names[name] += 1
            yield path[-1], None, linked


def tree(html: str) -> Wrapper:
    """The wrapper of one page: its elements that may belong to an article, by path."""
    places, parts, prose = {TOP.key: TOP}, {}, Counter()
    opened, holders, last, repeated = Counter([TOP.key]), Counter([TOP.key]), {}, set()
    newest = TOP.serial
    for place, text, linked in texts(html):
        if place.outside:
            continue
        key = place.key
        if place.serial > newest:
            newest = place.serial
            places.setdefault(key, place)
            opened[key] += 1
            if last.get(key) == place.above:
                repeated.add(key)
            else:
                holders[key] += 1
                last[key] = place.above
        if text and text.strip():
            parts.setdefault(key, []).append(text)
            prose[key] += -len(text) if linked else len(text)
    page = hashed(html)
    return {
        key: Element(
            place.parent,
            place.name,
            "1+?*"[(key in repeated) + 2 * (holders[key] < opened[place.parent])],
            place.doubtful,
            hashed(" ".join(" ".join(parts[key]).split())) if key in parts else None,
            [page] if key in parts else [],
            prose[key] > 0,
        )
        for key, place in places.items()
    }


def both(one: str, other: str) -> str:
    """The occurrence that allows what either allows."""
    optional, repeated = {one, other} & {"?", "*"}, {one, other} & {"+", "*"}
    return "*" if optional and repeated else "?" if optional else "+" if repeated else "1"


def merged(one: Element, other: Element) -> Element:
    """One element of two wrappers; the order and number of merges make no difference to its text slot."""
    text = one.text if other.text in (None, one.text) else other.text if one.text is None else 0
    return one._replace(
        occurrence=both(one.occurrence, other.occurrence),
        text=text,
        pages=sorted({*one.pages, *other.pages})[:EVIDENCE],
        prose=one.prose or other.prose,
    )


def aligned(one: Wrapper, other: Wrapper) -> Wrapper:
    """The wrapper of both: common elements are merged, the others become optional and keep their place after the one before them."""

    def alone(element: Element, wrapper: Wrapper) -> Element:
        return element._replace(occurrence=both(element.occurrence, "?")) if element.parent in wrapper else element

    new: dict[int, list[int]] = {}
    before = TOP.key
    for key in other:
        if key in one:
            before = key
        else:
            new.setdefault(before, []).append(key)
    result: Wrapper = {}
    for key, element in one.items():
        result[key] = merged(element, other[key]) if key in other else alone(element, other)
        for added in new.get(key, ()):
            result[added] = alone(other[added], one)
    return result


def template_slots(wrapper: Wrapper) -> list[int]:
    """Slots with one text on several pages, and doubtful blocks that hold little but links."""
    return [
        key
        for key, e in wrapper.items()
        if e.text is not None and (e.text and len(e.pages) == EVIDENCE or e.doubtful and not e.prose)
    ]


def article(html: str, template: Iterable[int] = ()) -> str:
    """The page's main text, without the slots that the host's wrapper gives to the template."""
    template = frozenset(template)
    page = [(p, t) for p, t, _ in texts(html) if t is None or not (p.outside or p.doubtful and p.key in template)]
    filled = {p for p, t in page if t and t.strip()}
    root = max((p.root for p in filled), default=0)
    # Without an <article> or <main>, what varies is the article; copies of one page vary nowhere and are kept.
    varies = not root and any(p.key not in template for p in filled)
    parts = []
    for place, text in page:
        if text is None:
            parts.append(" ")
        elif place.root == root and not (varies and place.key in template):
            parts.append(unescape(text))
    return " ".join("".join(parts).split())


def dumped(wrapper: Wrapper) -> str:
    return json.dumps([[key, *element] for key, element in wrapper.items()])


def loaded(wrapper: str) -> Wrapper:
    return {key: Element(*element) for key, *element in json.loads(wrapper)}


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Wrapper] = {}

    def rows() -> pa.RecordBatch:
        return pa.record_batch({"host": pa.array(list(held), pa.string()), "tree": pa.array(map(dumped, held.values()), pa.string())})

    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = tree(html or "")
            held[host] = aligned(held[host], page) if host in held else page
        if len(held) >= HELD_HOSTS:
            yield rows()
            held.clear()
    if held:
        yield rows()


def _aligned(table: pa.Table) -> Wrapper:
    return reduce(aligned, (loaded(t) for t in sorted(table["tree"].to_pylist(), key=lambda t: (len(t), t))))


def _merged(table: pa.Table) -> pa.Table:
    return pa.table({"host": table["host"][:1], "tree": pa.array([dumped(_aligned(table))], pa.string())})


def _wrapper(table: pa.Table) -> pa.Table:
    wrapper = _aligned(table)
    template = pa.array([template_slots(wrapper)], pa.list_(pa.int64()))
    return pa.table({"host": table["host"][:1], "wrapper": pa.array([dumped(wrapper)], pa.string()), "template": template})


def wrappers(pages: DataFrame) -> DataFrame:
    """host, wrapper (its elements as JSON) and template, the slots that are not the pages' own, from all pages (host, html).

    Every task merges the trees that it reads, then parts of each host's
    wrappers are merged, then the parts, so no task holds all trees of a host.
    """
    trees = pages.select("host", "html").mapInArrow(_trees, "host string, tree string")
    part = F.pmod(F.xxhash64("tree"), F.lit(shuffle_buckets(pages.sparkSession, 1)))
    parts = trees.groupBy("host", part.alias("part")).applyInArrow(lambda t: _merged(t.select(["host", "tree"])), "host string, tree string")
    return parts.groupBy("host").applyInArrow(_wrapper, "host string, wrapper string, template array<long>")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        found = [article(html or "", template or ()) for html, template in pages]
        yield pa.record_batch({"row": batch.column("row"), "text": pa.array(found, pa.string())})


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    White space inside a block is one space, and so are the borders between
    blocks. A null or empty page, or one without an article, has an empty text.
    Pages whose url has no host share one wrapper; repeated pages count once as
    evidence. A tag that the page's end cuts off is dropped.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]+)", 1), F.lit("")))
    rows = pages.select(F.struct("page_id", "url").alias("row"), "html", host.alias("host"))
    # A large host's pages meet copies of its few template slots in several tasks.
    spread = rows.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(SHARES)).cast("int"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    template = wrappers(rows).where("size(template) > 0").select("host", "template", shares)
    joined = spread.join(template, ["host", "share"], "left").select("row", "html", "template")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_texts, f"row {kind}, text string").select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract(read_table(spark, folder, "pages"))
