"""Main text of web pages, by deducing each host's template from its pages.

The tokens of a page are its containers (``body/div.wrap/article``) and its
blocks of text. Tokens that occur equally often on every page of a host form an
equivalence class: a piece of template. Classes nest by their paths. What a
class leaves open are its slots, and the one that holds the article is the
class's root. Blocks of text in a class are template too, such as a notice that
every page repeats. A page's text is what lies in the root of its class, without
template text and without menus, notices, adverts, forms and the like inside it.

Occurrence vectors are compared by sums of hashes, so a host's pages are never
gathered in one task. A host with one page is its own template.

A null or empty page has empty text. A page with a null or odd url shares a
template with others of its kind. Repeated rows have the same text each. Pages
of any length are read in one pass. Further columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

# Elements whose content is raw characters up to their own end tag, and no text of the page.
RAW = "script|style|textarea|title|iframe"
# Elements with markup inside that is no text of the page either.
HIDDEN = frozenset("noscript template svg select object".split())
# Elements that hold blocks and so make up the template.
CONTAINERS = frozenset("article aside body details dialog div fieldset footer form header main nav ol section table ul".split())
# Elements that are blocks themselves.
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 head hr html legend li option p pre summary tbody td tfoot th thead tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form nav".split())
# Words of class names, ids and roles that mark what does not belong to an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
ARTICLES = ("article", "main")

# A class of tokens counts as template from this share of a host's pages on.
LEAST_SHARE = 0.05
# Text counts as template if at least so many different articles have it.
LEAST_ARTICLES = 8
# Containers nested deeper than this share the path of the one around them.
DEEPEST = 64

# An attribute's quotes count only after "=". A tag that is never closed ends with the page.
_ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+"""
_PARTS = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<raw>{RAW})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+>?|(?P<text>[^<]++|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*["']?([a-zA-Z_-]{1,80})""", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    """A container, with what is known of the text inside it."""

    tag: str
    path: str
    parent: int
    marked: bool = False  # looks like a menu, an advert or the like
    kept: bool = True
    plain: int = 0  # characters outside links
    kept_plain: int = 0  # the same, without marked elements inside
    article: bool = False  # an article with text that no marked element holds


class Block(NamedTuple):
    path: str  # of the container it lies in
    kept: bool  # false inside menus, adverts and the like
    text: str


def _looks_like_boilerplate(tag: str, attributes: str) -> bool:
    if tag in ARTICLES or tag == "body":
        return False
    return tag in BOILERPLATE_TAGS or any(
        word in BOILERPLATE_NAMES for names in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", names.lower())
    )


def _settle(elements: list[Element]) -> None:
    """Decide which elements are kept.

    Marked elements go. One that holds nearly all text of a page stays, unless
    it is a menu, a footer or the like by its tag or an article lies outside
    it: a form may enclose a whole page, and ``comments-open`` may name an article.
    """
    for e in reversed(elements[1:]):
        e.article |= e.tag in ARTICLES and e.kept_plain > 0
        above = elements[e.parent]
        above.plain += e.plain
        if not e.marked:
            above.kept_plain += e.kept_plain
            above.article |= e.article
    # Elements with most of the text lie in each other; go inwards and add up what lies outside them.
    outer, outside, article_outside = 0, 0, False
    inner: dict[int, list[int]] = {}
    for at, e in enumerate(elements[1:], 1):
        inner.setdefault(e.parent, []).append(at)
    while True:
        parts = inner.get(outer, [])
        largest = next((i for i in parts if 2 * elements[i].plain > elements[0].plain), None)
        if largest is None:
            break
        others = [elements[i] for i in parts if i != largest]
        own = elements[outer].plain - elements[largest].plain - sum(e.plain for e in others)
        outside += own + sum(e.kept_plain for e in others if not e.marked)
        article_outside |= any(e.article for e in others if not e.marked)
        e = elements[largest]
        if e.marked:
            if article_outside or 4 * outside >= e.plain or e.tag in ("nav", "footer", "aside", "dialog"):
                break
            e.marked = False
        outer = largest
    for e in elements[1:]:
        e.kept = elements[e.parent].kept and not e.marked


def read_blocks(page: str) -> tuple[list[Block], Counter]:
    """The page's blocks of text in order, and how often each container path opens."""
    elements = [Element("", "", 0)]
    found: list[tuple[int, str]] = []
    stack = [0]
    open_tags: Counter = Counter()
    text: list[str] = []
    linked = False
    hidden, depth, inside = "", 0, Counter()  # the hidden element being passed over

    def finish() -> None:
        if text:
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if joined:
                found.append((stack[-1], joined))
            text.clear()

    for part in _PARTS.finditer(page):
        if part["text"]:
            if not hidden:
                text.append(part["text"])
                if not linked:
                    elements[stack[-1]].plain += len(part["text"].strip())
            continue
        tag, ends = (part["tag"] or "").lower(), bool(part["end"])
        if hidden:
            if tag == hidden:
                depth += -1 if ends else not part["attributes"].endswith("/")
                hidden = hidden if depth else ""
                continue
            if tag in CONTAINERS and not ends:
                inside[tag] += 1
            if tag not in CONTAINERS or not ends or inside[tag] or not open_tags[tag]:
                inside[tag] -= ends and inside[tag] > 0
                continue
            hidden = ""  # it was never closed: the element around it ends
        elif tag in HIDDEN:
            if not ends and not part["attributes"].endswith("/"):
                hidden, depth, inside = tag, 1, Counter()
            continue
        if tag == "a":
            linked = not ends
        elif tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        finish()
        if tag not in CONTAINERS:
            continue
        linked = False
        if ends:
            while open_tags[tag]:
                closed = elements[stack.pop()].tag
                open_tags[closed] -= 1
                if closed == tag:
                    break
            continue
        attributes = part["attributes"]
        named = _CLASS.search(attributes) if attributes else None
        path = elements[stack[-1]].path
        if path.count("/") < DEEPEST:
            path += f"/{tag}" + (f".{named[1]}" if named else "")
        elements.append(Element(tag, path, stack[-1], _looks_like_boilerplate(tag, attributes)))
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    finish()
    for e in elements:
        e.kept_plain = e.plain
    _settle(elements)
    return [Block(elements[at].path, elements[at].kept, joined) for at, joined in found], Counter(e.path for e in elements)


def within(path: str, root: str) -> bool:
    return path == root or path.startswith(root + "/")


def _number(text: str) -> int:
    """A text as a signed 64-bit number."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def main_text(page: str, roots: list[str], template: Collection[int] = ()) -> str:
    """The kept blocks in the first root that the page has, or all kept blocks, one to a line, without template text."""
    blocks, opened = read_blocks(page)
    root = next((r for r in roots if r in opened), "")
    return "\n".join(b.text for b in blocks if b.kept and within(b.path, root) and not (template and _number(b.text) in template))


def _tokens(page: str) -> Iterator[tuple[str | None, int | None, int, int, int]]:
    """A row for each container path and each text of a page.

    Its path or text, its part of the occurrence vector, whether it holds the
    page's text, and a bit that stands for the article (its longest block), so
    that copies of an article count once.
    """
    blocks, opened = read_blocks(page)
    kept = [b for b in blocks if b.kept]
    held: Counter = Counter()
    for path, size in _sizes(kept).items():
        while path:
            held[path] += size
            path = path.rpartition("/")[0]
    most = 0.6 * sum(len(b.text) for b in kept)
    page_hash = xxhash.xxh3_64_hexdigest(page)
    longest = max((b.text for b in kept), key=lambda t: (len(t), t), default="")
    article = 1 << (_number(longest) & 63)
    article -= (article >> 63) << 64
    part = {n: xxhash.xxh3_64_intdigest(f"{page_hash} {n}") & 0xFFFFFFFF for n in set(opened.values())}
    for path, n in opened.items():
        yield path, None, part[n], int(held[path] > 0 and held[path] >= most), article
    for text, n in Counter(_number(b.text) for b in kept).items():
        if n in part:  # no class of containers occurs as often otherwise
            yield None, text, part[n], 0, article


def _sizes(blocks: list[Block]) -> Counter:
    sizes: Counter = Counter()
    for block in blocks:
        sizes[block.path] += len(block.text)
    return sizes


def host_of(url: str = "url") -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


_TOKEN_FIELDS = pa.schema(
    [("host", pa.string()), ("path", pa.string()), ("text", pa.int64()), ("part", pa.int64()), ("holds", pa.int64()), ("article", pa.int64())]
)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``roots`` and ``texts``: the article slots of its template classes, the likeliest first, and their text.

    Texts are given by hash. All of a class's texts are on each of its pages,
    so there are no more of them than one page can hold for each class.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, page in zip(batch.column(0), batch.column(1)):
                columns = list(zip(*_tokens(page.as_py() or "")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip([[host.as_py()] * len(columns[0]), *columns], _TOKEN_FIELDS)], schema=_TOKEN_FIELDS
                )

    rows = pages.select(host_of().alias("host"), "html").mapInArrow(run, "host string, path string, text long, part long, holds long, article long")
    tokens = rows.groupBy("host", "path", "text").agg(
        F.sum("part").alias("vector"), F.count(F.lit(1)).alias("pages"), F.sum("holds").alias("holds"), F.bit_count(F.bit_or("article")).alias("articles")
    )
    # Read twice below; single texts, by far the most rows, are left out.
    tokens = stored(tokens.filter(F.col("path").isNotNull() | (F.col("articles") >= LEAST_ARTICLES)), "page-tokens")
    total = tokens.filter("path = ''").select("host", F.col("pages").alias("total"))
    frequent = tokens.join(total, "host").filter(F.col("pages") >= LEAST_SHARE * F.col("total"))
    tag = F.regexp_extract("path", r"([^/.]*)[^/]*$", 1)
    slot = F.when(
        (F.col("path") != "") & (2 * F.col("holds") > F.col("pages")),
        F.struct(tag.isin(*ARTICLES).alias("article"), F.size(F.split("path", "/")).alias("depth"), F.col("path").alias("path")),
    )
    classes = frequent.groupBy("host", "vector", "pages").agg(
        F.max(slot).alias("slot"), F.count("path").alias("containers"), F.collect_list("text").alias("texts")
    )
    root = F.when(F.col("slot").isNotNull(), F.struct("slot.article", "pages", "slot.depth", "slot.path"))
    template = classes.filter("containers > 0").groupBy("host").agg(
        F.sort_array(F.collect_list(root), asc=False).alias("ranked"), F.flatten(F.collect_list("texts")).alias("texts")
    )
    return template.select("host", F.col("ranked.path").alias("roots"), "texts")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    templates = stored(host_templates(pages), "page-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", roots.as_py() or [], frozenset(known.as_py() or ())) for page, roots, known in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    keyed = pages.select("page_id", "url", "html", host_of().alias("host"))
    return keyed.join(templates, "host", "left").select("page_id", "url", "html", "roots", "texts").mapInArrow(run, "page_id long, url string, text string")
