"""Main text of web pages, found by agreement among the pages of a host.

Each page votes for the tag-and-class path of the innermost container around
all its prose, so a title, a lead and every section count however deep the rest
is nested. Votes are summed per host in Spark. Every page is then read again:
its text is what stands under the host's winning path, or under the page's own
container if less than half of its prose stands there. Menus, headers, footers,
sidebars, notices, adverts, forms, reader comments, scripts and styles are left
out wherever they stand. An element that looks like one of these but holds the
article is no aside: a form around the whole page, or an article with a
misleading class. The header of an article is part of it.

A null or empty page, and one with no text besides these, gives an empty text. Pages
without a host vote together. Repeated rows and ids are read row by row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.urls import host

#: A comment, a tag with its attributes, or a declaration. Quotes count only right after an equals sign.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=>/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")

#: Elements whose content is not markup; it is skipped.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold the article's own text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object"}
#: Names that tell of something else than the element, as in ``has-sidebar`` and ``no-comments``.
LAYOUT = re.compile(r"(?:has|no|with|without)[_-]")
#: Words before ``header`` in the name of an article's own header.
ARTICLE_NAMES = {"article", "entry", "post", "story"}
#: Elements around the whole page: their class tells of its layout, as in ``has-sidebar``.
WHOLE = {"html", "body", "main"}
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
#: Elements that start a new block; those in HOLDERS can hold an article.
HOLDERS = {"html", "body", "main", "article", "section", "div", "td", "table", "tbody", "tr", "th", "blockquote", "ul", "ol", "dl", "center"}
BLOCKS = HOLDERS | ASIDE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "figure", "figcaption", "address",
                            "caption", "details", "summary", "fieldset", "hgroup", "thead", "tfoot", "option"}
#: The article element around a container, if there is one.
ARTICLE = re.compile(r"(?:/[^/]*)*?/article(?:\.[^/]*)?(?=/|\Z)")
#: An opening tag ends an open element of these kinds.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def attribute_values(attributes: str) -> dict[str, str]:
    """The first value of each attribute, by its name in lower case."""
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return found


def aside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element looks like something beside the article."""
    if tag in WHOLE or tag == "header" and in_article:
        return False
    names = " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower().split()
    parts = [set(re.split(r"[_-]+", name)) for name in names if not LAYOUT.match(name)]
    return tag in ASIDE or any(p & ASIDE_NAMES and not (p & ARTICLE_NAMES and p & ASIDE_NAMES == {"header"}) for p in parts)


def blocks(html: str) -> list[tuple[str, str, float]]:
    """(path of the containers around it, text, share of the text in links) of each block outside asides, in page order.

    The main heading often links to its own page; it counts as unlinked.
    """
    stack: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]  # tag, path, the asides around it
    found: list[tuple[tuple[int, ...], tuple[str, str, float]]] = []
    articles: set[tuple[int, ...]] = set()  # the asides around each article or main heading
    forms: set[tuple[int, ...]] = set()  # and around each paragraph that stands in a form
    text: list[str] = []
    linked, links, at, asides = 0, 0, 0, 0

    def finish() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        tag, path, around = stack[-1]
        if words:
            found.append((around, (path, words, 0 if tag == "h1" else linked / max(1, sum(map(len, text))))))
        linked = 0
        text.clear()

    while at < len(html):
        token = TOKEN.search(html, at)
        piece = unescape(html[at:token.start() if token else len(html)])
        if piece:
            text.append(piece)
            linked += len(piece) if links else 0
        if not token:
            break
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            text.append(" ")
        elif tag == "hr" or tag in BLOCKS:
            finish()
            if tag in EMPTY:
                continue
            if closing:
                place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                del stack[place or len(stack):]
            else:
                while stack[-1][0] in ENDS.get(tag, ()):
                    stack.pop()
                path, around = stack[-1][1:]
                attributes = attribute_values(token[3]) if "=" in token[3] else {}
                if tag in HOLDERS:
                    kind = re.sub(r"\d+", "0", ".".join(sorted(attributes.get("class", "").lower().split())))
                    path = f"{path}/{tag}.{kind}" if kind else f"{path}/{tag}"
                if aside(tag, attributes, tag == "header" and any(outer == "article" for outer, _, _ in stack)):
                    asides += 1
                    around = (*around, asides)
                stack.append((tag, path, around))
                if tag in ("article", "h1"):
                    articles.add(around)
                elif tag == "p" and any(outer == "form" for outer, _, _ in stack):
                    forms.add(around)
            links = 0
    finish()
    return outside_asides(found, articles or forms)


def outside_asides(found: list[tuple[tuple[int, ...], tuple[str, str, float]]], articles: set[tuple[int, ...]]) -> list[tuple[str, str, float]]:
    """The blocks outside asides; where all articles stand in asides, those around most of the prose are none."""
    size: dict[tuple[int, ...], float] = defaultdict(float)
    for around, block in found:
        size[around] += prose([block])
    released: set[int] = set()
    if articles and () not in articles:
        most = max(sorted(articles), key=lambda around: size[around])
        if size[most] > size[()]:
            released.update(most)
    return [block for around, block in found if released.issuperset(around)]


def prose(found: list[tuple[str, str, float]]) -> float:
    return sum(len(text) * (1 - linked) for _, text, linked in found)


def best_container(found: list[tuple[str, str, float]]) -> str:
    """The path of the innermost container around all blocks that are not mostly links, or of the article around it."""
    paths = [path.split("/") for path, _, linked in found if linked < 0.5] or [path.split("/") for path, _, _ in found]
    path = "/".join(commonprefix(paths))
    article = ARTICLE.match(path)
    return article[0] if article else path


def text_under(found: list[tuple[str, str, float]], path: str | None) -> str:
    def under(path: str) -> list[tuple[str, str, float]]:
        return [block for block in found if f"{block[0]}/".startswith(f"{path}/")]

    inside = under(path) if path else []
    if not inside or 2 * prose(inside) < prose(found):
        inside = under(best_container(found))
    return "\n".join(text for _, text, _ in inside)


def votes(pages: DataFrame) -> DataFrame:
    """(host, path, score): the best container of each page that has prose, and how much."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = (blocks(html.as_py() or "") for html in batch["html"])
            best = [(best_container(found), prose(found)) for found in pages]
            out = pa.record_batch([batch["host"], pa.array([p for p, _ in best], pa.string()),
                                   pa.array([s for _, s in best], pa.float64())], ["host", "path", "score"])
            yield out.filter(pa.array([s > 0 for _, s in best], pa.bool_()))
    return pages.select(host("url").alias("host"), "html").mapInArrow(vote, "host string, path string, score double")


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of a host agree on."""
    return (votes(pages).groupBy("host", "path").agg(F.count("*").alias("n"), F.round(F.sum("score")).alias("score"))
            .groupBy("host").agg(F.max(F.struct("n", "score", "path"))["path"].alias("path")))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_under(blocks(html.as_py() or ""), path.as_py()) for html, path in zip(batch["html"], batch["path"])]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])
    own = pages.select("page_id", "url", "html", host("url").alias("host"))
    paths = stored(host_paths(pages), "host-paths")  # of known size: while they are few, no page is shuffled
    return own.join(paths, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        read, "page_id long, url string, text string")
