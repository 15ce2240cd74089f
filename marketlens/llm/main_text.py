"""Main text of web pages by scoring the containers of their paragraphs.

Each block of text passes points for its length and its commas to the element around it,
and half of them one level up. Containers lose points in proportion to the text that
stands in links. An article or main element is kept as it is. On other pages the best container is
kept with what stands beside it, except for furniture and collections of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

#: Elements that never hold article text.
SKIPPED = frozenset("head nav header footer aside script style noscript template iframe object svg annotation annotation-xml button select textarea dialog menu canvas audio video".split())
#: Words that make a class, id or role a name of page furniture or reader comments.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs header footer sidebar "
    "aside widget cookie cookies consent notice notices popup modal newsletter subscribe share sharing social related comment comments discussion disqus form".split()
)
#: Words that may stand beside those in a name: "site-footer" is furniture, "no-sidebar" isn't.
NEUTRAL = frozenset(
    "site page main global top bottom left right primary secondary mobile sticky box bar block area section container wrapper wrap inner outer content list item items "
    "link links button buttons icons post posts article articles text signup respond reply thread slot unit".split()
)
#: Furniture that has much text of its own, so its length doesn't make it the article.
WORDY = frozenset("ad ads advert adverts advertisement sponsor sponsored comment comments disqus".split())
#: Furniture by whatever else its name says before them, as in "reader-comments".
TELLING = WORDY | frozenset("cookie cookies consent notice notices newsletter popup promo breadcrumbs".split())
#: Words that make a name speak of something else: of a layout or of an article's subject.
OTHERWISE = frozenset("no has with without hide tag category topic".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dt dd figcaption".split())
BLOCKS = PARAGRAPHS | (SKIPPED - {"annotation", "annotation-xml"}) | frozenset("html form body article main section div ul ol dl table tbody thead tfoot tr figure fieldset details summary address hr center".split())
#: Elements that end by themselves when one of the given ones starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div body html blockquote".split())
WORDS = re.compile(r"[a-z]+")
DECLARATION = re.compile(r"<!\[[^>]*>?")


class Element:
    """An open or ended element, with what it takes over from those around it."""

    __slots__ = ("tag", "up", "skipped", "named", "in_link", "holder", "points", "length", "linked", "articles", "marked")

    def __init__(self, tag: str, up: Element | None, named: frozenset[str] = frozenset()):
        self.tag, self.up, self.named = tag, up, named
        self.skipped = tag in SKIPPED or (up is not None and up.skipped)
        self.in_link = tag == "a" or (up is not None and up.in_link)
        self.holder: Element = self if tag in BLOCKS or up is None else up.holder
        self.points, self.length, self.linked, self.articles, self.marked = 0.0, 0, 0, 0, False

    def path(self) -> Iterator[Element]:
        at: Element | None = self
        while at is not None:
            yield at
            at = at.up


def furniture_words(names: str) -> frozenset[str]:
    """The furniture words of those ``names`` that say nothing else, or end in a telling one."""
    found: set[str] = set()
    for name in names.lower().split():
        words = [word for word in WORDS.findall(name) if len(word) > 1]
        if FURNITURE.issuperset(word for word in words if word not in NEUTRAL):
            found |= FURNITURE.intersection(words)
        elif OTHERWISE.isdisjoint(words):
            found |= TELLING.intersection([word for word in words if word not in NEUTRAL][-1:])
    return frozenset(found)


class PageReader(HTMLParser):
    """Collects the page's text blocks, each with the element that holds it and its length in links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("html", None)
        self.elements = [self.at]  # each after the one around it
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.at.holder, text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_open({"p"})
        if tag in ENDS:
            self.end_open(ENDS[tag])
        if tag == "br":
            self.pieces.append(" ")
        if tag not in VOID:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
            named = furniture_words(names) if names and tag not in ("html", "body", "article", "main") else frozenset()
            self.at = Element(tag, self.at, named | {"form"} if tag == "form" else named)
            self.elements.append(self.at)
            self.open[tag] += 1

    def leave(self, element: Element) -> None:
        """End ``element`` and all that is open within it."""
        while self.at is not element.up and self.at.up:
            self.open[self.at.tag] -= 1
            self.at = self.at.up

    def end_open(self, tags: set[str]) -> None:
        """End the nearest open element of ``tags``, unless another container stands between."""
        if not any(self.open[tag] for tag in tags):
            return
        for element in self.at.path():
            if element.tag in tags and element.up:
                return self.leave(element)
            if element.tag in SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.open[tag]:
            self.leave(next(element for element in self.at.path() if element.tag == tag and element.up))

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.pieces.append(data)
            if self.at.in_link:
                self.linked += len(data.strip())


def measure(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Set the length of the text in each element, and of its part in links."""
    for element in elements:
        element.length = element.linked = 0
    for holder, text, linked in blocks:
        holder.length += len(text)
        holder.linked += linked
    for element in reversed(elements):
        if element.up:
            element.up.length += element.length
            element.up.linked += element.linked


def mark_within(elements: list[Element], chosen: set[int]) -> None:
    """Mark the elements of the ``chosen`` ids and all within them, and no others."""
    for element in elements:
        element.marked = id(element) in chosen or (element.up is not None and element.up.marked)


def without_furniture(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """``blocks`` without those in forms and in elements named as furniture.

    Neither is believed where the element holds most of the page's text outside links
    (all of it, for comments and adverts) and no article or main element has text elsewhere.
    """
    if not any(element.named for element in elements):
        return blocks
    measure(elements, blocks)
    plain = sum(len(text) - linked for _, text, linked in blocks)
    is_article = lambda e: e.tag in ("article", "main") and e.length > 0
    around: dict[int, int] = {}  # how many articles an element stands in
    for element in elements:
        element.articles = int(is_article(element))
        around[id(element)] = around[id(element.up)] + element.up.articles if element.up else 0
    for element in reversed(elements):
        if element.up:
            element.up.articles += element.articles

    def believed(element: Element) -> bool:
        own = element.length - element.linked
        if own < plain if element.named & WORDY else 2 * own <= plain:
            return True
        return not own or elements[0].articles > element.articles + around[id(element)]

    mark_within(elements, {id(e) for e in elements if e.named and e.length and believed(e)})
    return [block for block in blocks if not block[0].marked]


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if the page has no text."""
    if not html:
        return ""
    page = PageReader()
    page.feed(DECLARATION.sub("", html))
    page.close()
    page.end_block()
    blocks = without_furniture(page.elements, page.blocks)
    if not blocks:
        return ""

    measure(page.elements, blocks)
    scored: dict[int, Element] = {}
    for holder, text, _ in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        container = holder.up if holder.tag in PARAGRAPHS and holder.up else holder
        for element, part in zip(container.path(), (1, 0.5), strict=False):
            element.points += points * part
            scored[id(element)] = element
    worth = lambda e: e.points * (1 - e.linked / max(e.length, 1))
    best = max(scored.values(), key=worth)
    # an article element is one text, however many sections it is cut into
    article = next((e for e in reversed(list(best.path())) if e.tag in ("article", "main")), None)
    best = article or best
    enough = max(10.0, 0.2 * worth(best))
    kept = {id(best)} | {id(e) for e in scored.values() if e.up is best.up and worth(e) >= enough}
    if article is None:
        while best.up and best.up.length == best.length:  # nothing stands beside it
            best = best.up
        beside = [e for e in page.elements if best.up and e.up is best.up]
        kept |= {id(e) for e in beside if e.tag in HEADINGS or 2 * e.linked <= e.length}
    bare = best.up if article is None else None  # text of the parent itself
    mark_within(page.elements, kept)
    return "\n".join(text for holder, text, linked in blocks if holder.marked or (holder is bare and 2 * linked <= len(text)))


def extracted(html: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    A null or empty page gives an empty text. Each row is handled by itself, so repeated
    rows and null ids come back as they are.
    """
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extract_pages(read_table(spark, folder, "pages"))
