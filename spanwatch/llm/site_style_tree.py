"""Main text of web pages, with the help of a style tree for each site.

The pages of one host are merged into one tree: elements in the same place, with
the same tags and classes above them, are one node.  A node matters if its pages
differ there.  Its presentation is measured by the entropy of its layouts (the
child elements), its content by how rarely its texts recur on other pages.
Headings, paragraphs and lists are judged with the element that holds them.
Places that are low in both, such as a teaser on every page, are removed from
each page of the host, unless they are inside an article or main element or make
up most of the page, as in copies of one article.  All elements that are no article
text by their tag, role or class go as well: menus, page headers and footers,
sidebars, notices, adverts, forms, comments.
Wrappers are often named after the sidebar beside the text, so a class or id alone
doesn't remove what holds an article or main element, nor what holds most of the
page's text, unless the page has its article elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.common import map_rows, stored
from spanwatch.sources.tables import read_table

#: Places with less importance than this, from 0 to 1, are removed ...
IMPORTANCE = 0.5
#: ... if they are on so many pages of their host.
SEEN_PAGES = 8

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup "
    "hr html legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Stands for an article or main element among the elements around a text.
ARTICLE = -1
#: Elements without a class that are judged with the element around them.
TEXT_PARTS = re.compile(r"(?:/(?:h[1-6]|p|pre|blockquote|ul|ol|li|dl|dt|dd|table|tbody|thead|tfoot|tr|td|th|caption|figure|figcaption))+\Z")
#: Elements that end when one of these begins beside them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
OTHER_TAGS = set("head nav footer aside form button select option menu dialog search svg canvas object audio video".split())
OTHER_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination pager popup promo promotion recommended related respond share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)


def _attributes(source: str) -> dict[str, str]:
    return {name.lower(): unescape(value.strip("\"'")).lower() for name, value in ATTRIBUTE.findall(source)}


def _names(attributes: dict[str, str]) -> set[str]:
    return set(re.findall(r"[a-z]+", attributes.get("class", "") + " " + attributes.get("id", "")))


def _is_named_other(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether the class or id of an element speaks of something else than article text."""
    names = _names(attributes)
    return (bool(names & OTHER_NAMES) and tag not in ("html", "body", "article", "main")) or ("header" in names and not in_article and tag not in ("html", "body"))


def _is_other(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element holds something else than article text by its tag or role, or isn't shown."""
    return (
        tag in OTHER_TAGS
        or (tag == "header" and not in_article)
        or attributes.get("role") in OTHER_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )


def page_blocks(html: str) -> tuple[list[tuple[str, str]], dict[str, list[str]]]:
    """The blocks of text in page order with the place of each, and the child elements of each place.

    Elements that are no article text by their nature are left out.  White space
    in a block is one space.
    """
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, place, left out, elements named as other text around it, and ARTICLE
    blocks: list[tuple[str, str, tuple[int, ...]]] = []
    layout: list[tuple[str, str, tuple[int, ...]]] = []
    in_articles: list[bool] = []  # of each element named as other text
    with_article: set[int] = set()
    words: list[str] = []
    at, place, named = 0, "", ()

    def close_block() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append((place, text, named))
        words.clear()

    def leave(depth: int) -> None:
        if any(tag in BLOCKS or out or around != (stack[depth - 1][3] if depth else ()) for tag, _, out, around in stack[depth:]):
            close_block()
        del stack[depth:]

    while at < len(html) and (token := TOKEN.match(html, at)):
        at, tag = token.end(), (token[2] or "").lower()
        out = bool(stack) and stack[-1][2]
        if not tag:
            if not out and not re.match(r"<[a-zA-Z/!?]", token[0]):
                if not words:
                    place, named = (stack[-1][1], stack[-1][3]) if stack else ("", ())
                words.append(unescape(token[0]))
        elif token[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                leave(depth)
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in VOID:
            if tag in BLOCKS:
                close_block()
            elif tag == "br":
                words.append(" ")
        else:
            if tag in BLOCKS:
                if any(s[0] == "p" for s in stack):
                    leave(max(i for i, s in enumerate(stack) if s[0] == "p"))
                if stack and tag in CLOSED_BY.get(stack[-1][0], ()):
                    leave(len(stack) - 1)
                close_block()
            attributes = _attributes(token[3])
            _, above, left_out, around = stack[-1] if stack else ("", "", False, ())
            in_article = any(s[0] in ("article", "main") for s in stack)
            out = left_out or _is_other(tag, attributes, in_article)
            if not out and _is_named_other(tag, attributes, in_article):
                close_block()
                around = (*around, len(in_articles))
                in_articles.append(ARTICLE in around)
            if out and not left_out:
                close_block()
            if not out and tag in ("article", "main") and not _names(attributes) & OTHER_NAMES:
                with_article.update(around)
                around = (*around, ARTICLE)
            label = above if tag not in BLOCKS else f"{above}/{tag}" + "".join(f".{c}" for c in sorted(set(attributes.get("class", "").split())))
            if not out and label != above:
                layout.append((above, label, around))
            stack.append((tag, label, out, around))
    close_block()

    sizes = Counter()
    for _, text, around in blocks:
        for i in set(around):
            sizes[i] += len(text)
    most = sum(len(text) for _, text, _ in blocks) / 2
    other = {i for i, inside in enumerate(in_articles) if i not in with_article and (sizes[i] <= most or (sizes[ARTICLE] and not inside))}
    children: dict[str, list[str]] = {}
    for above, label, around in layout:
        if other.isdisjoint(around):
            children.setdefault(above, []).append(label)
    return [(place, text) for place, text, around in blocks if other.isdisjoint(around)], children


@lru_cache(maxsize=1 << 14)
def judged_place(place: str) -> str:
    """The place that a text is judged with; empty for texts in articles, which always stay."""
    for classes in re.findall(r"/(?:article|main)(\.[^/]*)?(?=/|\Z)", place):
        if not set(re.findall(r"[a-z]+", classes)) & OTHER_NAMES:
            return ""
    return TEXT_PARTS.sub("", place)


def _nodes(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    """(host, page, place, whether a layout, hash) once for each page and judged place."""
    for batch in batches:
        rows = []
        for host, page, html in batch:
            blocks, children = page_blocks(html)
            judged = {(place, text) for at, text in blocks if (place := judged_place(at))}
            rows += {(host, page, place, True, xxhash.xxh3_64_intdigest("\n".join(children.get(place, ()))) - 2**63) for place, _ in judged}
            rows += {(host, page, place, False, xxhash.xxh3_64_intdigest(text) - 2**63) for place, text in judged}
        yield rows


def unimportant_places(nodes: DataFrame) -> DataFrame:
    """(host, place) to remove; ``nodes`` has host, place, layout and hash."""
    counted = nodes.groupBy("host", "place", "layout", "hash").agg(F.count("*").alias("n"))
    own = F.when(F.col("layout"), F.col("n"))
    merged = counted.groupBy("host", "place").agg(
        F.sum(own).alias("pages"), F.sum(own * F.ln(own)).alias("alike"), F.avg(F.when(~F.col("layout"), F.ln("n"))).alias("recurring")
    )
    scale = F.ln("pages")
    presentation, content = 1 - F.col("alike") / F.col("pages") / scale, 1 - F.col("recurring") / scale
    return merged.filter(F.col("pages") >= SEEN_PAGES).filter((presentation < IMPORTANCE) & (content < IMPORTANCE)).select("host", "place")


def removed_places(pages: DataFrame) -> DataFrame:
    """(host, page, places) of the pages that have places to remove; ``pages`` has host, page and html."""
    nodes = stored(map_rows(pages.select("host", "page", "html"), _nodes, "host string, page string, place string, layout boolean, hash long"), "style-tree")
    unimportant = stored(unimportant_places(nodes), "unimportant-places")
    return nodes.filter("layout").join(unimportant, ["host", "place"]).groupBy("host", "page").agg(F.collect_set("place").alias("places"))


def _extract(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    for batch in batches:
        rows = []
        for page_id, url, html, places in batch:
            removed = set(places or ())
            blocks = page_blocks(html)[0]
            kept = [text for place, text in blocks if judged_place(place) not in removed]
            if 2 * sum(map(len, kept)) < sum(len(text) for _, text in blocks):
                kept = [text for _, text in blocks]
            text = "\n".join(kept)
            rows.append((page_id, url, text, len(text)))
        yield rows


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line ends in page order; character references are
    decoded.  A page without html, or without article text, has an empty text.
    Pages without a host in their url are read without a style tree.
    """
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", host.alias("host"), F.md5(html).alias("page"), html.alias("html"))
    removed = stored(removed_places(hosted.filter("host != ''")), "removed-places")
    return map_rows(hosted.join(removed, ["host", "page"], "left").select("page_id", "url", "html", "places"), _extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return extract_articles(read_table(spark, tables, "pages"))
