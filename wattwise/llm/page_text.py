"""Extract the main text of HTML pages by scoring their trees.

Every paragraph gives points for its length and its commas to the elements
above it: all of them to its parent, half to the next, and less further up.
An element's points are discounted by its link density, the share of its text
that stands in links.  The best element is the main container; siblings that
score well or read like text are kept with it.

Elements that never hold an article are left out first: scripts, forms, menus,
headers and footers of the page, and elements whose class, id or role names
such a part, an advert, a notice or reader comments.  A form or a named element that
holds nearly all text of the page is a wrapper, whatever its name, and stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.texts import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "script style noscript template iframe object svg math canvas audio video head title nav aside footer form button select textarea dialog menu".split()
)
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open paragraph.
ENDS_P = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot"}
#: Start tags that end an open element of the given kinds, up to the nearest of the containers.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
#: Words that name a part other than the article as first or last word of a class, id or role.
PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup paywall "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar sidebar sidebars widget widgets footer masthead "
    "comment comments commentlist disqus replies contentinfo complementary".split()
)
#: Words that do so only as the first word, as in "share-buttons" but not in "market-share".
FIRST = frozenset(
    "sponsor sponsored promo promotion subscription rail foot discussion respond related recommended recommendations popular trending share sharing social search login toc skip dialog".split()
)
#: First words that say how a page looks, as in "has-sidebar".
LOOKS = frozenset("has no not with without is hide show".split())
#: Parts that never wrap the article, even if they hold most of a page's text.
NEVER_WRAP = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup "
    "comment comments commentlist discussion disqus replies respond".split()
)
#: Shares of a page's plain text that make an element a wrapper: with a heading or article inside, and without.
WRAPS, WRAPS_PLAIN = 0.75, 0.95
#: A list of at least this many links, with this share of its text in them, is a menu.
MENU_LINKS, MENU_DENSITY = 3, 0.8

_HEADER = re.compile(r"(?:site|page|top|main)[_-]?header")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class Element:
    """A node of the page.  ``chars``, ``linked``, ``links`` and ``heads`` count its text, the text in links, links and headings."""

    __slots__ = ("tag", "parent", "children", "dead", "skipped", "wraps", "in_link", "chars", "linked", "links", "heads", "score")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.children: list[Element | str] = []
        self.dead = parent.dead if parent else False
        self.in_link = tag == "a" or (parent.in_link if parent else False)
        self.skipped = self.wraps = False
        self.chars = self.linked = 0
        self.links, self.heads = int(tag == "a"), int(tag in {"h1", "article", "main"})
        self.score = 0.0


def named_part(name: str) -> str | None:
    """The word by which a class, id or role names a part other than the article."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words or words[0] in LOOKS:
        return None
    if words[0] in PARTS or words[0] in FIRST:
        return words[0]
    if words[-1] in PARTS:
        return words[-1]
    return "header" if _HEADER.search(name.lower()) else None


def _judge(element: Element, attrs: dict[str, str | None]) -> None:
    """Mark an element that holds no article, by its kind or its names."""
    tag = element.tag
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or _HIDDEN.search(attrs.get("style") or ""):
        element.skipped = True
    elif tag in SKIPPED:
        element.skipped, element.wraps = True, tag == "form"
    elif tag == "header":
        element.skipped = not _inside(element.parent, {"article", "main"})
    elif tag not in {"html", "body", "article", "main"}:
        names = " ".join(filter(None, (attrs.get("class"), attrs.get("id"), attrs.get("role")))).split()
        parts = {part for part in map(named_part, names) if part}
        element.skipped, element.wraps = bool(parts), bool(parts) and not parts & NEVER_WRAP
    element.dead |= element.skipped and not element.wraps


def _inside(element: Element | None, tags: set[str]) -> bool:
    while element is not None:
        if element.tag in tags:
            return True
        element = element.parent
    return False


class _Tree(HTMLParser):
    """Builds the tree of a page.  End tags may be missing, misplaced or left over."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()

    def _leave(self, element: Element) -> None:
        """Close an open element and all in it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: set[str], until: set[str]) -> None:
        """Leave the outermost open element of the given kinds below the nearest container."""
        if not any(self.open[tag] for tag in tags):
            return
        found, element = None, self.at
        while element.parent is not None and element.tag not in until:
            if element.tag in tags:
                found = element
            element = element.parent
        if found is not None:
            self._leave(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in ENDS_P:
            self._close({"p"}, {"td", "th", "button", "object", "article", "section", "main", "div", "li", "blockquote", "aside", "form", "footer", "nav", "header"})
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        element = Element(tag, self.at)
        _judge(element, dict(attrs))
        self.at.children.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.at = element
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        element = self.at
        while element.tag != tag:
            if tag not in BLOCKS and element.tag in BLOCKS:
                return
            element = element.parent
        self._leave(element)

    def handle_data(self, data: str) -> None:
        if not self.at.dead:
            self.at.children.append(data)

    def count(self) -> None:
        """Add up the texts from the leaves, and keep elements that wrap nearly all of the page."""
        for element in self.elements:
            element.chars = sum(len(c.strip()) for c in element.children if isinstance(c, str))
            element.linked = element.chars if element.in_link else 0
        totals = [(e.chars - e.linked, e.heads) for e in self.elements]
        place = {id(e): k for k, e in enumerate(self.elements)}
        for k in range(len(self.elements) - 1, 0, -1):
            up = place[id(self.elements[k].parent)]
            totals[up] = (totals[up][0] + totals[k][0], totals[up][1] + totals[k][1])
        for element, (plain, heads) in zip(self.elements, totals, strict=True):
            if element.wraps and plain > (WRAPS if heads else WRAPS_PLAIN) * totals[0][0]:
                element.skipped = False
        for element in reversed(self.elements[1:]):
            if not element.skipped:
                above = element.parent
                above.chars += element.chars
                above.linked += element.linked
                above.links += element.links
                above.heads += element.heads


def _is_menu(element: Element) -> bool:
    return element.tag in {"ul", "ol", "dl"} and element.links >= MENU_LINKS and _link_density(element) >= MENU_DENSITY


def _blocks(top: list[Element | str]) -> list[tuple[str, int, Element | None]]:
    """The text blocks below some nodes in page order, menus aside: their text, the characters in links, and the element they stand in."""
    found: list[tuple[str, int, Element | None]] = []
    run: list[str] = []
    linked = 0
    holder: Element | None = None

    def end() -> None:
        nonlocal linked, holder
        text = _SPACE.sub(" ", "".join(run)).strip()
        if text:
            found.append((text, linked, holder))
        run.clear()
        linked, holder = 0, None

    stack = [(node, None, False, False) for node in reversed(top)]
    while stack:
        node, block, in_link, leaving = stack.pop()
        if leaving:
            end()
        elif isinstance(node, str):
            run.append(node)
            linked += len(node.strip()) if in_link else 0
            holder = holder or block
        elif not node.skipped and not _is_menu(node):
            if node.tag == "br":
                run.append(" ")
                continue
            if node.tag in BLOCKS:
                end()
                stack.append((node, None, False, True))
                block = node
            stack += [(child, block, in_link or node.tag == "a", False) for child in reversed(node.children)]
    end()
    return found


def _link_density(element: Element) -> float:
    return element.linked / element.chars if element.chars else 0.0


def _main_nodes(root: Element) -> list[Element | str]:
    """The best container and its siblings that belong to the text."""
    scored: dict[int, Element] = {}
    for text, _, holder in _blocks([root]):
        element = holder or root
        container = element if element.tag in {"div", "section", "article", "main", "td", "body", "html"} else element.parent or element
        points = 1 + text.count(",") + min(len(text) // 100, 3) + len(text) / 1000
        share = 1.0
        for level in range(5):
            if container is None:
                break
            container.score += points * share
            scored[id(container)] = container
            container, share = container.parent, 1 / (2 * (level + 1))
    if not scored:
        return []
    best = max(scored.values(), key=lambda e: e.score * (1 - _link_density(e)))
    while best.parent is not None and best.tag in {"p", "li", "ul", "ol", "dl", "tr", "td", "tbody", "table", "blockquote", "b", "i", "span"}:
        best = best.parent
    named = best
    while named is not None and named.tag not in {"article", "main"}:
        named = named.parent
    best = named or best
    # what only wraps the best container stands in for it, so that parts in wrappers of their own are siblings
    while best.parent is not None and best.tag != "main" and best.parent.tag not in {"main", "body", "html"} and best.parent.chars == best.chars:
        best = best.parent
    if best.parent is None or best.tag in {"main", "body"}:
        return [best]
    return [node for node in best.parent.children if node is best or (isinstance(node, Element) and _belongs(node, 0.2 * best.score))]


def _belongs(node: Element, limit: float) -> bool:
    """Whether a sibling of the best container is text too: by its kind, or by points (10 at least, if it is no article)."""
    if node.skipped or not node.chars:
        return False
    if node.tag in {"p", "h1", "h2", "h3", "blockquote", "pre"}:
        return _link_density(node) < 0.25
    return node.score * (1 - _link_density(node)) >= (limit if node.heads else max(10.0, limit))


def main_text(html: str) -> str:
    """The text blocks of the main part, one line each; empty if the page has none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree.count()
    return "\n".join(text for text, _, _ in _blocks(_main_nodes(tree.root)))


def extract_pages(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the kept columns, ``text`` and ``n_chars`` (its code points).

    A null, empty or textless page has an empty text.  Repeated rows and null ids are kept as they are.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html or "") for html in part.column("html").to_pylist()]
                columns = [part.column(k) for k in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*(f"k{k}" for k in range(len(keep))), "text"])

    rows = pages.select(*(F.col(c).alias(f"k{k}") for k, c in enumerate(keep)), F.col(html_column).cast("string").alias("html"))
    kinds = ", ".join(f"k{k} {pages.schema[c].dataType.simpleString()}" for k, c in enumerate(keep))
    texts = rows.mapInArrow(extract, f"{kinds}, text string")
    return texts.select(*(F.col(f"k{k}").alias(c) for k, c in enumerate(keep)), "text", F.length("text").cast("long").alias("n_chars"))
