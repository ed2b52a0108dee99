"""Main text of web pages by tree scoring.

A page becomes a tree without the parts that never belong to an article. Every
paragraph left earns points for its length and its commas, less the share of
it that is links, and passes them to the containers around it: all of them to
the nearest, half to the next, fewer further up. The container with the most
points, again discounted by its share of links, holds the article. Parts beside
it that score well enough belong to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessel.llm.common import column
from tessel.sources.tables import load_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a new block of text and end an open paragraph.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody tfoot thead tr ul""".split())
#: Blocks that can hold an article; the others are text or lists inside one.
CONTAINERS = frozenset("article body center div fieldset form html main section".split())
#: Elements whose content never belongs to an article.
DROPPED = frozenset("""aside audio button canvas datalist dialog embed footer head iframe input map menu meter nav
    noscript object progress search select svg template textarea title video script style""".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
                          "toolbar".split())
#: Words in a class or id that mark menus, notices, adverts, comments and the like.
DROPPED_WORDS = frozenset("""ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments consent cookie cookies discussion disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice notices notification overlay pager pagination popup promo promotion recommended related replies
    respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
#: Words that keep an element although one of the words above stands beside them.
KEPT_WORDS = frozenset("article body content entry main page post story text".split())
#: Open elements that a start tag ends, within the nearest list or table.
ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
         "tr": ("td", "th", "tr"), "tbody": ("td", "th", "tr", "thead", "tbody"), "tfoot": ("td", "th", "tr", "thead", "tbody")}
LISTS = frozenset("ul ol dir dl table".split())

#: Containers above a paragraph that get some of its points.
LEVELS = 5
#: Share of the best container's points that a part beside it needs.
BESIDE = 0.2
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    __slots__ = ("tag", "parent", "dropped", "linked", "paragraph", "item", "form", "page", "points", "chars", "links", "kept")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent, self.page = tag, parent, False
        self.dropped = self.linked = self.kept = False
        self.paragraph = self.item = self.form = None
        self.points, self.chars, self.links = 0.0, 0, 0
        if parent:
            self.dropped, self.linked, self.form = parent.dropped, parent.linked or tag == "a", parent.form
            self.paragraph = None if tag in ("table", "td", "th", "button") else parent.paragraph
            self.item = None if tag in LISTS else parent.item
        if tag == "p":
            self.paragraph = self
        elif tag in ENDED:
            self.item = self
        elif tag == "form":
            self.form = self


def _unwanted(tag: str, attrs: dict[str, str | None], parent: Element, in_article: bool) -> bool:
    """Whether an element and all in it are left out for what it says of itself."""
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article") and not attrs.get("class"):
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in DROPPED_ROLES:
        return True
    if re.search(r"display\s*:\s*none", attrs.get("style") or ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    words = {w.lower() for w in _WORDS.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")}
    if tag == "article":
        return bool(words & {"comment", "comments", "reply"}) and not words & KEPT_WORDS
    return bool(words & DROPPED_WORDS) and not words & KEPT_WORDS


class PageTree(HTMLParser):
    """The elements of a page and its blocks of text: nearest block element,
    text and characters in links. Missing and misplaced end tags are mended
    roughly as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = Element("html", None)
        self.elements, self.stack, self.open = [self.top], [self.top], Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.home, self.text, self.links = self.top, [], 0
        self.feed(html)
        self.close()
        self._end_block(self.top)

    def _end_block(self, home: Element) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.home, text, min(self.links, len(text))))
        self.home, self.text, self.links = home, [], 0

    def _close(self, element: Element) -> None:
        """End ``element`` and all that is open inside it."""
        block = False
        while True:
            last = self.stack.pop()
            self.open[last.tag] -= 1
            block |= last.tag in BLOCKS
            if last is element:
                break
        if block:
            self._end_block(self._block())

    def _block(self) -> Element:
        return next(e for e in reversed(self.stack) if e.tag in BLOCKS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block(self._block())
            elif tag == "br":
                self.text.append(" ")
            return
        if tag in ("html", "body") and (tag == "html" or self.open["body"]):
            return
        if tag in BLOCKS and self.stack[-1].paragraph:
            self._close(self.stack[-1].paragraph)
        while tag in ENDED and (item := self.stack[-1].item) and item.tag in ENDED[tag]:
            self._close(item)
        if tag in ("td", "th"):
            self.text.append(" ")
        if tag == "body" and self.open["head"]:
            self._close(next(e for e in self.stack if e.tag == "head"))
        parent = self.stack[-1]
        element = Element(tag, parent)
        if not element.dropped:
            element.dropped = _unwanted(tag, dict(attrs), parent, self.open["article"] > 0)
        if tag in ("article", "main", "h1") and element.form:
            element.form.page = True
        self.elements.append(element)
        self.stack.append(element)
        self.open[tag] += 1
        if tag in BLOCKS:
            self._end_block(element)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag] or tag in ("html", "body"):
            return
        for element in reversed(self.stack):
            if element.tag == tag:
                self._close(element)
                return
            if tag not in BLOCKS and element.tag in BLOCKS:
                return  # an inline end tag doesn't end the blocks inside

    def handle_data(self, data: str) -> None:
        last = self.stack[-1]
        if not last.dropped:
            self.text.append(data)
            if last.linked:
                self.links += len(data)


def _in_form(element: Element) -> bool:
    """Whether an element belongs to a form for input; one around a whole page doesn't count."""
    return element.form is not None and not element.form.page


def _in_article_header(element: Element) -> bool:
    """Whether a block stands in an article's own header without being a heading."""
    if element.tag in ("h1", "h2", "h3"):
        return False
    while element and element.tag not in ("article", "body"):
        if element.tag == "header":
            return True
        element = element.parent
    return False


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, parted by an empty line.

    White space inside a block becomes one space. The heading belongs to the
    article. A null or empty page, and one with nothing but links, forms and
    the like, has no text.
    """
    if not html:
        return ""
    page = PageTree(html)
    blocks = [b for b in page.blocks if not _in_form(b[0]) and not _in_article_header(b[0])]
    for element, text, links in blocks:
        element.chars += len(text)
        element.links += links
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        level = 0
        while element and level < LEVELS:
            if element.tag in CONTAINERS:
                element.points += points / (1, 2, 6, 9, 12)[level]
                level += 1
            element = element.parent
    for element in reversed(page.elements):
        if element.parent:
            element.parent.chars += element.chars
            element.parent.links += element.links
    for element in page.elements:
        element.points *= 1 - element.links / max(element.chars, 1)
    best = max(page.elements, key=lambda e: e.points)
    if best.points <= 0:
        return ""
    around = best
    while around and around.tag != "article":
        around = around.parent
    best = around or best
    best.kept = True
    beside = best.parent
    for element in page.elements:
        if element.parent is beside is not None and element.tag in CONTAINERS and element.points >= BESIDE * best.points:
            element.kept = True
        # Loose text between the parts: any around a plain container, only the title around an article.
        elif element.parent is beside is not None and element.tag in BLOCKS - CONTAINERS and (
                element.tag == "h1" or not around and 2 * element.links < element.chars):
            element.kept = True
        elif element.parent and element.parent.kept:
            element.kept = True
    return "\n\n".join(text for element, text, _ in blocks if element.kept)


def extract_articles(pages: DataFrame, html: str = "html", carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``carry`` of every page, with ``text`` (``main_text`` of its
    column ``html``) and ``n_chars``, the code points of ``text``.

    One row for each row given, repeated ones too; null pages have empty texts,
    and an empty table gives no rows. Pages are read where they lie: nothing is
    shuffled.
    """
    kept = pages.select(*[column(c) for c in carry], column(html).cast("string").alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(carry))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*carry, "text", "n_chars"])

    schema = kept.select(*[column(c) for c in carry]).schema.add("text", "string").add("n_chars", "long")
    return kept.mapInArrow(apply, schema)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return extract_articles(load_table(spark, tables_dir, "pages"))
