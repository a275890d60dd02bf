"""The main text of web pages by scoring their element trees.

A page is read into a tree.  Menus, page headers and footers, sidebars,
notices, adverts, forms, scripts and reader comments are left out by element,
role and class name.  Every remaining block of text passes points for its
length and its commas to its container, half of them to the next one up, and so
on; a container's points are discounted by the share of its text that is links.
The best container is the article, together with all that stands beside it and
is not mostly links.  All blocks in it are kept, however short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.sources.tables import read_table


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID = _names("area base br col embed hr img input link meta param source track wbr")
#: Their content is not markup up to their own end tag.
RAW = _names("script style textarea title noscript iframe xmp noembed noframes")
DROPPED = RAW | _names(
    "head nav footer aside form button select option datalist template dialog svg math canvas object audio video map menu"
)
INLINE = _names(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var ruby rt rp wbr img html body"
) - _names("html body")
ARTICLE = _names("article main")
#: Start tags that end an open paragraph, and items that end an open item of their kind.
ENDS_PARAGRAPH = _names(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul"
)
SAME_KIND = {
    "li": _names("li"), "dt": _names("dt dd"), "dd": _names("dt dd"), "tr": _names("tr td th"), "td": _names("td th"),
    "th": _names("td th"), "option": _names("option"), "tbody": _names("thead tbody tr td th"),
    "tfoot": _names("thead tbody tr td th"), "body": _names("head"),
}
#: Elements that implied ends do not reach through.
SCOPES = _names("table ul ol dl article section div main td th blockquote body html")
ROLES = _names("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar")
#: Class names and ids that mark what is not the article: one of these words, alone or with words that only say where or what kind of box.
ASIDE = re.compile(
    r"(?:(?:site|page|global|top|bottom|left|right|main|primary|secondary|post|entry|article|user|reader|mobile|sticky|cookie|social|js)[_-]+)*"
    r"(?:ads?|advert|adverts|advertisements?|advertising|adsense|sponsor|sponsors|sponsored|promo|promos|promotions?|banner|side-?bar|"
    r"nav|navbar|navigation|menu|menubar|breadcrumbs?|footer|masthead|comments?|disqus|replies|respond|cookies?|consent|gdpr|notices?|"
    r"alerts?|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|recommendations|widgets?|"
    r"pagination|pager|skip-?link|toolbar)"
    r"(?:[_-]+(?:box|list|area|section|bar|block|wrap|wrapper|container|inner|content|items?|links?|buttons?|icons?|widget|banner|notice|"
    r"slot|unit|form|posts?|articles?|stories|thread|feed|menu|panel|top|bottom|left|right|\d+))*",
    re.I,
)
HEADING = re.compile("h[1-6]")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Share of links in its text up to which a neighbour of the best container belongs to the article.
MOST_LINKS = 0.5
#: Points of a neighbour, against those of the best container, from which it belongs to it with more links too.
SIBLING = 0.2


class Element:
    """A node of the page's tree; ``parts`` holds its texts and children in page order."""

    __slots__ = ("name", "parent", "parts", "points", "text", "links", "dropped")

    def __init__(self, name: str, parent: Element | None, dropped: bool = False):
        self.name, self.parent, self.dropped = name, parent, dropped
        self.parts: list[str | Element] = []
        self.points = 0.0
        self.text = self.links = 0


def _marked(found: dict[str, str], name: str) -> bool:
    """Whether role, class or id say that an element is not the article; ids of headings only repeat their words."""
    names = found.get("class", "").split() + ([] if HEADING.fullmatch(name) else found.get("id", "").split())
    return found.get("role", "").lower() in ROLES or any(map(ASIDE.fullmatch, names))


def _is_aside(name: str, attributes: str, parent: Element) -> tuple[bool, bool]:
    """Whether an element holds something other than the article, and whether only its marks say so."""
    if name in DROPPED:
        return True, False
    if name == "header":  # a page's header, but not that of an article
        return not _inside(parent, "article"), False
    if not attributes or name in ("html", "body", "main"):
        return False, False
    found = {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or HIDDEN.search(found.get("style", "")):
        return True, False
    marked = _marked(found, name)
    return marked, marked


def _inside(element: Element | None, *names: str) -> Element | None:
    """The element itself or the nearest one around it that has one of the names."""
    while element and element.name not in names:
        element = element.parent
    return element


def _keep_articles(articles: list[Element], marked: list[Element]) -> None:
    """If every article of the page is in an element dropped for its marks, such marks do not count there."""
    above = []
    for article in articles:
        around = [article]
        while around[-1].parent:
            around.append(around[-1].parent)
        if not any(e.dropped for e in around):
            return
        above += around
    for element in set(above) & set(marked):
        element.dropped = False


def parse(html: str) -> Element:
    """The tree of a page.  Missing and stray end tags are repaired as browsers do."""
    root = node = Element("", None)
    articles: list[Element] = []
    marked: list[Element] = []
    at = 0
    while tag := MARKUP.search(html, at):
        if tag.start() > at:
            node.parts.append(html[at : tag.start()])
        at = tag.end()
        end, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if end:
            open_ = node
            while open_ and open_.name != name:
                open_ = open_.parent
            if open_ and open_.parent:
                node = open_.parent
            elif name == "br":
                node.parts.append(" ")
            continue
        if name == "br":
            node.parts.append(" ")
            continue
        closes = SAME_KIND.get(name, frozenset())
        if name in ENDS_PARAGRAPH:
            closes |= {"p"}
        if closes:
            open_, last = node, None
            while open_.parent and (open_.name in closes or open_.name not in SCOPES):
                last = open_ if open_.name in closes else last
                open_ = open_.parent
            node = last.parent if last else node
        dropped, by_marks = _is_aside(name, attributes, node)
        child = Element(name, node, dropped)
        node.parts.append(child)
        if by_marks:
            marked.append(child)
        if name in ARTICLE:
            articles.append(child)
        if HEADING.fullmatch(name) and (header := _inside(node, "header")) and _inside(header, "main"):
            header.dropped = False  # it holds the article's title
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif name not in VOID:
            node = child
    node.parts.append(html[at:])
    _keep_articles(articles, marked)
    return root


def _blocks(top: Element) -> list[tuple[Element, str]]:
    """The blocks of text below an element, in page order, each with the element that holds it."""
    found: list[tuple[Element, str]] = []
    pieces: list[str] = []
    holder = top

    def close() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            found.append((holder, text))
        pieces.clear()

    stack: list[tuple[Element, Iterator]] = [(top, iter(top.parts))]
    while stack:
        element, parts = stack[-1]
        for part in parts:
            if isinstance(part, str):
                pieces.append(unescape(part))
            elif part.dropped:
                if part.name not in INLINE:
                    close()
            elif part.name in INLINE:
                stack.append((part, iter(part.parts)))
                break
            else:
                close()
                holder = part
                stack.append((part, iter(part.parts)))
                break
        else:
            stack.pop()
            if element.name not in INLINE:
                close()
                holder = next((e for e, _ in reversed(stack) if e.name not in INLINE), top)
    return found


def _link_text(element: Element) -> int:
    """Characters of links directly in a block."""
    total, stack = 0, [(part, False) for part in element.parts]
    while stack:
        part, linked = stack.pop()
        if isinstance(part, str):
            total += len(part) * linked
        elif part.name in INLINE and not part.dropped:
            stack += [(inner, linked or part.name == "a") for inner in part.parts]
    return total


def _link_share(element: Element) -> float:
    """The share of links in all text of an element."""
    total = links = 0
    stack = [(element, element.name == "a")]
    while stack:
        part, linked = stack.pop()
        if isinstance(part, str):
            size = len("".join(part.split()))
            total += size
            links += size * linked
        elif not part.dropped:
            stack += [(inner, linked or part.name == "a") for inner in part.parts]
    return links / max(1, total)


def _neighbours(parent: Element) -> list[Element]:
    """The blocks in an element; loose text and inline elements between two blocks form one."""
    found: list[Element] = []
    loose = None
    for part in parent.parts:
        if isinstance(part, str) or part.name in INLINE:
            if loose is None:
                loose = Element("", parent)
                found.append(loose)
            loose.parts.append(part)
        else:
            loose = None
            found.append(part)
    return found


def _score(container: Element) -> float:
    """A container's points, less the share of its text that is links."""
    return container.points * (1 - min(1.0, container.links / max(1, container.text)))


def main_text(html: str | None) -> str:
    """The article's text: white space in a block becomes one space, blocks are joined by one space."""
    root = parse(html or "")
    blocks = _blocks(root)
    if not blocks:
        return ""
    containers: dict[int, Element] = {}
    counted: set[int] = set()
    for holder, text in blocks:
        links = 0 if id(holder) in counted else _link_text(holder)
        counted.add(id(holder))
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up = holder.parent if holder.parent and holder.name not in ARTICLE else holder
        holder.text += len(text) if up is not holder else 0
        share = 1.0
        while up:
            containers[id(up)] = up
            up.points += points * share
            up.text += len(text)
            up.links += min(links, len(text))
            up, share = up.parent, share / 2
    best = max(containers.values(), key=_score)
    outer = best
    while outer:  # an element that the page itself names as its article is taken whole
        if outer.name in ARTICLE:
            best = outer
        outer = outer.parent
    while best.name not in ARTICLE and best.parent and best.parent.text == best.text:  # a wrapper without other text
        best = best.parent
    if best.name in ARTICLE or not best.parent:
        return " ".join(text for _, text in _blocks(best))
    least = SIBLING * _score(best)
    chosen = []
    for part in _neighbours(best.parent):
        if part.dropped:
            continue
        heading = HEADING.fullmatch(part.name)
        if part is best or heading or _link_share(part) <= MOST_LINKS or id(part) in containers and _score(part) >= least:
            chosen += [text for _, text in _blocks(part)]
    return " ".join(chosen)


def extract_text(html: Column) -> Column:
    """``main_text`` of each page; empty for null, empty and text-free pages."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extracted(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; repeated rows stay, other columns are ignored."""
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(read_table(spark, folder, "pages"))
