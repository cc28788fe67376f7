"""Main text of web pages, with each site's own template removed.

A first pass hashes the element subtrees of every page and counts, per host, on how
many different pages each occurs; a page stored several times counts once.  Subtrees
that recur on ``LEAST_PAGES`` pages of a host are its template, inside the article too.
A second pass drops them, along with elements that are never article text (menus,
forms, adverts, comments and the like), and joins the remaining blocks in page order.

A page's article is its article or main element with the most text, provided that it
holds at least half of what is left of the page.  The article itself, everything
around it, the part that holds most of its text and its paragraphs are never dropped, so
republished articles stay whole and a misleading label on an outer element does no harm.  Text
beside the article is left out.  A page without such an element keeps all text that is
neither template nor boilerplate.

Missing pages and pages without text give an empty text; a page without a URL belongs
to a host of its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.common import written
from sensorstats.llm.tokenizer_files import text_slices
from sensorstats.sources.tables import read_table

#: A subtree is template from this many different pages of a host on, however many pages the host has.
LEAST_PAGES = 5
#: Base of the polynomial that hashes subtrees: any large odd number.
_BASE = 0x100000001B3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_BOXES = frozenset(("div", "section"))
_NEVER_TEXT = frozenset(
    "head nav footer aside form button select option iframe object svg canvas audio video dialog menu".split()
)
#: Whole class names, ids and roles that mark boilerplate.
_LABELS = frozenset(
    "ad ads advert advertisement sponsored banner cookie cookies consent notice popup modal menu nav navbar navigation "
    "sidebar footer comment comments reply respond share social related newsletter subscribe breadcrumb breadcrumbs "
    "complementary contentinfo search login left-sidebar right-sidebar cookie-banner cookie-notice site-header "
    "site-footer related-posts comment-list share-buttons social-links".split()
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)


@dataclass(slots=True)
class Element:
    tag: str
    start: int
    parent: Element | None
    main: bool
    boilerplate: bool
    end: int = -1
    own: int = 0
    chars: int = 0


def _labelled(attributes: str) -> bool:
    values = (next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes))
    return any(not _LABELS.isdisjoint(v.lower().replace("_", "-").split()) for v in values)


def parse(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements and its pieces of text and block ends (None), each with the element around it.

    ``boilerplate`` is set on the elements that are so by themselves, not on those inside them.
    Unclosed elements end with their parent, and an open paragraph ends where a
    block begins, as browsers have it.
    """
    root = Element("", 0, None, False, False)
    elements, pieces, inside, at = [], [], root, 0

    def close(until: Element | None, end: int) -> None:
        nonlocal inside
        while inside is not until and inside.parent is not None:
            inside.end = end
            inside = inside.parent

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            pieces.append((inside, page[at : mark.start()]))
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            pieces.append((inside, None))
        elif tag == "br":
            pieces.append((inside, " "))
        if mark[2]:
            found = inside
            while found.parent is not None and found.tag != tag:
                found = found.parent
            if found.parent is not None:
                close(found.parent, at)
            continue
        if tag in _ENDS_PARAGRAPH or tag == "li":
            found, closes = inside, "li" if tag == "li" else "p"
            while found.parent is not None and found.tag != closes and (found.tag in _INLINE or closes == "li" == found.tag):
                found = found.parent
            if found.tag == closes and found.parent is not None:
                close(found.parent, mark.start())
        if tag in _VOID or mark[4].endswith("/"):
            continue
        plain_header = tag == "header" and not inside.main
        labelled = "=" in mark[4] and tag not in _INLINE and _labelled(mark[4])
        boilerplate = tag in _NEVER_TEXT or plain_header or labelled
        main = inside.main or tag in ("article", "main")
        inside = Element(tag, mark.start(), inside, main, boilerplate)
        elements.append(inside)
    if at < len(page):
        pieces.append((inside, page[at:]))
    close(None, len(page))
    return elements, pieces


def subtree_hashes(page: str, elements: list[Element]) -> list[int]:
    """A hash of each element's markup and text, white space aside.

    A subtree's hash is its part of one running polynomial over the page, moved to the
    origin by the inverse power, so nested elements cost no more than others.
    """
    points = np.frombuffer(page.encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = points > ord(" ")
    place = np.r_[0, np.cumsum(seen)]
    size = place[-1] + 1
    powers, back = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.cumsum((points[seen].astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    starts, ends = (place[np.array(at, np.int64)] for at in ([e.start for e in elements], [e.end for e in elements]))
    return ((sums[ends] - sums[starts]) * back[starts]).view(np.int64).tolist()


def outer(element: Element | None) -> Iterator[Element]:
    """The element and all around it, from the inside out."""
    while element is not None:
        yield element
        element = element.parent


def mark_article(elements: list[Element], pieces: list[tuple[Element, str | None]]) -> Element | None:
    """Find the page's article, and free it and all around it of boilerplate marks."""
    for element, text in pieces:
        element.own += len(text.strip()) if text else 0
    for e in elements:
        e.chars = e.own
    for e in reversed(elements):  # children come last
        e.parent.chars += e.chars
    best = max((e for e in elements if e.tag in ("article", "main")), key=lambda e: e.chars, default=None)
    if best is None:
        return None
    around, hidden, within = {id(e) for e in outer(best)}, set(), {id(best)}
    inside = best.own
    left = sum(e.own for e in outer(best))
    for e in elements:
        if id(e) in around:
            continue
        if e.boilerplate or id(e.parent) in hidden:
            hidden.add(id(e))
            continue
        left += e.own
        if id(e.parent) in within:
            within.add(id(e))
            inside += e.own
    if not inside or 2 * inside < left:
        return None
    for e in outer(best):
        e.boilerplate = False
    return best


def droppable(elements: list[Element], article: Element | None) -> Iterator[Element]:
    """Elements that may go as template: not dropped anyway, and neither the article, nor around it, nor most of its text.

    Inside the article only boxes can be template: its headings, paragraphs, lists and tables are its own.
    """
    spared, within, hidden = {id(e) for e in outer(article)}, {id(article)}, set()
    for e in elements:
        if e.boilerplate or id(e.parent) in hidden:
            hidden.add(id(e))
            continue
        inside = id(e.parent) in within
        if inside:
            within.add(id(e))
        if inside and id(e.parent) in spared and 2 * e.chars >= article.chars:
            spared.add(id(e))
        elif id(e) not in spared and e.tag not in _INLINE and e.tag not in ("html", "body"):
            if not inside or e.tag in _BOXES:
                yield e


def page_subtrees(page: str) -> set[int]:
    """Hashes of the page's subtrees that could be part of its site's template."""
    elements, pieces = parse(page)
    return set(subtree_hashes(page, list(droppable(elements, mark_article(elements, pieces)))))


def main_text(page: str, template: Collection[int] = ()) -> str:
    """The page's article text: one line per block, character references decoded, white space collapsed."""
    elements, pieces = parse(page)
    article = mark_article(elements, pieces)
    if template:
        own = list(droppable(elements, article))
        for e, subtree in zip(own, subtree_hashes(page, own), strict=True):
            e.boilerplate = subtree in template
    for e in elements:  # parents come first
        e.boilerplate |= e.parent.boilerplate
    blocks, block = [], []
    for element, text in [*pieces, (None, None)]:
        if text is None:
            line = " ".join("".join(block).split())
            if line:
                blocks.append(line)
            block = []
        elif not element.boilerplate and (element.main or article is None):
            block.append(html.unescape(text))
    return "\n".join(blocks)


def template_subtrees(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """For every different page (host, page) that has any, the hashes of its subtrees that recur across its host."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            found = pa.array([list(page_subtrees(t)) for t in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], found], ["host", "page", "subtrees"])

    rows = pages.select("host", "page", "html").mapInArrow(hashes, "host string, page long, subtrees array<long>")
    # a page stored several times counts once
    once = written(rows.groupBy("host", "page").agg(F.first("subtrees").alias("subtrees")), "page-subtrees")
    each = once.select("host", "page", F.explode("subtrees").alias("subtree"))
    common = each.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= least_pages)
    # as many as a page has elements at most
    return each.join(common, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_list("subtree").alias("template"))


def extracted_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    content = F.xxhash64(F.coalesce("html", F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"), content.alias("page"))
    known = pages.join(template_subtrees(pages), ["host", "page"], "left").select("page_id", "url", "html", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            templates = rows.column("template").to_pylist()
            text = pa.array([main_text(t, set(own or ())) for t, own in zip(texts, templates, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), text], ["page_id", "url", "text"])

    return known.mapInArrow(extract, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    texts = extracted_pages(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
