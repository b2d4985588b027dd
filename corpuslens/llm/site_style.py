"""Main text of web pages, told from site templates by a style tree per host.

The pages of a host are merged into one tree: elements that stand in the same
place and look the same are one node. Where every page shows the same contents
in the same form, the node is part of the template; where they differ, it holds
what the pages are about. Nodes of low importance are cut from each page, and so
are parts that are marked as menus, notices, adverts, forms or comments.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored
from corpuslens.llm.url_filter import url_host

#: A node is cut when its importance is below this value, on a scale from 0 to 1.
LEAST_IMPORTANCE = 0.2
#: Pages that a node is judged as if it had besides its own, each with other contents. Few pages are thus weak
#: evidence: outside a marked article, three pages that all show the same are enough, inside it takes eight.
UNSEEN_PAGES, UNSEEN_PAGES_IN_MAIN = 1, 6
#: Weight of contents, as against form, in a node's importance.
CONTENT_WEIGHT = 0.9

# Attributes are read as browsers do: a quote opens a value only right after the equals sign.
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s"'>][^\s>]*+))?+['"]?+)?+""", re.A)
_MARKUP = re.compile(
    r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)
     ((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s"'>][^\s>]*+)?+)?+)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)
    """,
    re.S | re.A | re.X,
)
_WORDS = re.compile(r"[a-z]+")
_HEADING = re.compile(r"/h[1-6][^/]*\Z")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript xmp iframe noembed noframes".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that never hold a page's main text.
_ASIDE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script search select style "
    "svg template textarea title video".split()
)
#: Words in class names, ids and roles that mark such parts.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr menu modal nav navbar navigation newsletter notice notices "
    "notification pagination pager popup promo promotion related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_NAMES = frozenset({"header", "masthead", "topbar"})
_COMMENT_NAMES = frozenset({"comment", "comments", "disqus", "replies", "reply", "respond"})
#: Words that may stand beside them in one name, as in "main-menu" or "related-posts". Any other word gives
#: the name another meaning, as in "related-work", "search-results" or "has-sidebar".
_PART_NAMES = frozenset(
    "area article articles bar block bottom box button buttons container content desktop fixed global group header icons info "
    "inner item items js left link links list main mobile outer page panel post posts primary right row secondary section "
    "site slot sticky thread top unit wrap wrapper".split()
)
# An opening tag ends open elements of these kinds, up to the nearest of the second kinds.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}


@dataclass
class _Part:
    """An element whose name marks it as beside the main text, though it may turn out to hold the page's contents."""

    length: int = 0
    has_title: bool = False


@dataclass
class _Element:
    tag: str
    path: str
    gone: bool = False
    main: bool = False
    wrapped: bool = False
    parts: tuple[_Part, ...] = ()
    form: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A piece of text without a break."""

    path: str
    text: str
    aside: bool  # marked as a menu, notice, form or the like
    main: bool  # inside an article or main part
    wrapped: bool  # that part stands inside an element marked as aside


@dataclass
class Page:
    """Text blocks in page order, and the form of each element."""

    blocks: list[Block]
    forms: list[tuple[str, str]]  # path, its children's labels without repeats


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(text):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return found


def _marks(attributes: dict[str, str]) -> set[str]:
    """The words of those class names, ids and roles that say nothing but which part of a page this is."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".lower()
    known = _ASIDE_NAMES | _HEADER_NAMES | _COMMENT_NAMES | _PART_NAMES
    return {w for words in map(_WORDS.findall, names.split()) if known.issuperset(words) for w in words}


def read_page(source: str | None) -> Page:
    """Split a page into text blocks; a null page has none."""
    source = source or ""
    page = Page([], [])
    found_blocks: list[tuple[Block, tuple[_Part, ...]]] = []
    stack = [_Element("", "")]
    pieces: list[str] = []

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            block, inside = next(e for e in reversed(stack) if e.tag in _BLOCKS or not e.tag), stack[-1]
            found_blocks.append((Block(block.path, text, inside.gone, inside.main, inside.wrapped), inside.parts))
            for part in inside.parts if not inside.gone else ():
                part.length += len(text)
                part.has_title |= block.tag == "h1"

    def close(to: int) -> None:
        while len(stack) > to:
            element = stack.pop()
            if element.tag in _BLOCKS:
                page.forms.append((element.path, " ".join(element.form)))

    def text_to(end: int, start: int) -> None:
        if start < end:
            text = source[start:end]
            pieces.append(html.unescape(text) if "&" in text else text)

    at, length = 0, len(source)
    while at < length:
        found = _MARKUP.search(source, at)
        if not found:
            text_to(length, at)
            break
        text_to(found.start(), at)
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    close(i)
                    break
            continue
        if tag in _RAW:
            ending = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = ending.end() if ending else length
            continue
        if tag in _VOID:
            continue
        ends, limits = _ENDS.get(tag, ({"p"}, {"table", "article", "div", "body"}) if tag in _BLOCKS else ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in limits:
                break
            if stack[i].tag in ends:
                close(i)
                break
        parent, attributes = stack[-1], _attributes(found[3])
        label = ".".join([tag, *re.sub(r"\d+", "0", attributes.get("class", "")).lower().split()])
        if not parent.form or parent.form[-1] != label:
            parent.form.append(label)
        marks = _marks(attributes) if tag not in ("html", "body") else set()
        comments = bool(marks & _COMMENT_NAMES)
        gone = (
            parent.gone or comments or tag in _ASIDE_TAGS or "hidden" in attributes or attributes.get("aria-hidden") == "true"
            or (tag == "header" and not parent.main)
        )
        element = _Element(tag, f"{parent.path}/{label}" if tag in _BLOCKS else parent.path, gone, parent.main, parent.wrapped, parent.parts)
        if tag in ("article", "main") or attributes.get("role") == "main":
            if not parent.main:
                element.main, element.wrapped, element.parts = True, bool(parent.parts), ()
        elif tag == "form" or marks & _ASIDE_NAMES or (not parent.main and marks & _HEADER_NAMES):
            element.parts = (*parent.parts, _Part())
        stack.append(element)
    flush()
    close(1)
    # A part with the page's title and most of its text is its contents, whatever its name.
    half = sum(len(block.text) for block, _ in found_blocks if not block.aside) / 2
    for block, parts in found_blocks:
        block.aside |= any(not part.has_title or part.length <= half for part in parts)
        page.blocks.append(block)
    return page


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def main_text(page: Page, template: set[int]) -> str:
    """The blocks that belong to the page itself, one per line. Headings of a marked article always do."""
    kept = [b for b in page.blocks if not b.aside and (b.main and _HEADING.search(b.path) or _number(b.path) not in template)]
    main = [b for b in kept if b.main]
    return "\n".join(b.text for b in [b for b in main if not b.wrapped] or main or kept)


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of each node of each host's tree: ``host, node, pages, importance``.

    ``pages`` has ``host`` and ``html``. Form counts by the entropy of the
    arrangements that a node's children take. Contents count by how unevenly each
    text is spread over the pages: 0 if all pages show it, 1 if only one does.
    Pages with the same main text count once, and a node on one page has importance 1.
    On few pages, equal contents may be chance and count less.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for host, source in zip(rows["host"], rows["html"]):
                page = read_page(source)
                own = _number(main_text(page, set()))
                main = {_number(b.path): b.main for b in page.blocks}
                marks = {(_number(b.path), b.main, True, _number(b.text)) for b in page.blocks}
                marks |= {(node, main[node], False, _number(form)) for path, form in page.forms if (node := _number(path)) in main}
                out += [(host, own, *mark) for mark in marks]
            yield pd.DataFrame(out, columns=["host", "page", "node", "main", "content", "feature"])

    marks = pages.select("host", "html").mapInPandas(read, "host string, page long, node long, main boolean, content boolean, feature long")
    marks = stored(marks.distinct(), "page-marks")
    counted = marks.groupBy("host", "node", "content", "feature").agg(F.count("*").alias("n"), F.max("main").alias("main"))
    shown = marks.select("host", "node", "page").distinct().groupBy("host", "node").agg(F.count("*").alias("pages"))
    totals = counted.groupBy("host", "node").agg(
        F.max("main").alias("main"),
        F.avg(F.when(F.col("content"), F.log("n"))).alias("spread"),
        F.sum(F.when(~F.col("content"), F.col("n"))).alias("forms"),
        F.sum(F.when(~F.col("content"), F.col("n") * F.log("n"))).alias("form_logs"),
    )
    unseen = F.when(F.col("main"), UNSEEN_PAGES_IN_MAIN).otherwise(UNSEEN_PAGES)
    content = 1 - F.coalesce("spread", F.lit(0.0)) / F.log(F.col("pages") + unseen)
    form = F.coalesce((F.log("forms") - F.col("form_logs") / F.col("forms")) / F.log("pages"), F.lit(0.0))
    importance = F.when(F.col("pages") > 1, CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * F.least(form, F.lit(1.0)))
    return totals.join(shown, ["host", "node"]).select("host", "node", "pages", F.coalesce(importance, F.lit(1.0)).alias("importance"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``_text``, the main text of each whole page, to ``pages`` (``url`` and ``html``).

    Blocks stand in page order, one per line, with character references decoded
    and white space inside a block turned into one space. If a page marks its
    article or main part, only that part is taken. A null or empty page has an
    empty text; pages without a host form one site.
    """
    templates = stored(
        style_tree(pages.select(url_host("url").alias("host"), "html"))
        .where(F.col("importance") < LEAST_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_set("node").alias("_template"))
        .withColumnRenamed("host", "_host"),
        "site-templates",
    )

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, nodes in batches:
            yield pd.Series([main_text(read_page(s), set() if n is None else set(n)) for s, n in zip(sources, nodes)], dtype="object")

    joined = pages.join(templates, url_host("url") == F.col("_host"), "left")
    return joined.select(*(pages[c] for c in pages.columns), text("html", "_template").alias("_text"))
