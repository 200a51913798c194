"""Main text of web pages, by a graphical model over the page's tree.

Every block element of a page is either main content or not.  An element's tag, class
words, text length and share of link text speak for one or the other, and an element
tends to be what its parent is.  Messages passed up the tree and down again give each
element's exact probability; the text of the likely ones is the page's main text.
The model is counted from labelled pages.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_function

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark math q s samp small span "
                   "strike strong sub sup time tt u var".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("annotation button datalist head iframe noscript object option script select style svg "
                   "template textarea title".split())
#: A paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form "
                           "h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: An open item ends where the next one begins, inside the list or table it belongs to.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
         "td": ("td", "th"), "th": ("td", "th")}
#: Lists and tables, which are what their parent is unless their names say otherwise.
LISTED = frozenset("dd dl dt li ol table tbody td th thead tr ul".split())
ARTICLE = frozenset(("article", "main"))
LABEL = "data-main-text"


@dataclass
class Element:
    parent: int
    tag: str
    words: tuple[str, ...]
    label: str | None
    text: int = 0
    linked: int = 0
    #: The page has an article, and this element is neither in it nor around it.
    outside: bool = False


@dataclass
class _Open:
    tag: str
    element: int
    hidden: bool
    link: bool
    inline: bool
    formula: bool


class PageTree(HTMLParser):
    """Block elements of a page, and its text in page order as blocks of (element, text) parts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "page", (), None)]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        self.open = [_Open("page", 0, False, False, False, False)]
        self.feed(html)
        self.close()
        self._find_outside()

    def _find_outside(self) -> None:
        holders, within = set(), set()
        for i, element in enumerate(self.elements):
            if element.parent in within:
                within.add(i)
            elif element.tag in ARTICLE:
                within.add(i)
                above = element.parent
                while above >= 0 and above not in holders:
                    holders.add(above)
                    above = self.elements[above].parent
        for i, element in enumerate(self.elements):
            element.outside = bool(within) and i not in within and i not in holders

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._end("p", within="table")
        for item in ITEMS.get(tag, ()):
            self._end(item, within="table" if tag in ("tr", "td", "th") else "list")
        if tag == "br":
            self._add(" ")
        if tag in VOID:
            return
        top, words, label = self.open[-1], (), None
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words += tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
            elif name == LABEL:
                label = value
        element = top.element
        formula = top.formula or tag == "math"
        inline = formula or tag in INLINE
        if not inline:
            element = len(self.elements)
            self.elements.append(Element(top.element, tag, words, label))
            if self.blocks[-1]:
                self.blocks.append([])
        self.open.append(_Open(tag, element, top.hidden or tag in HIDDEN, top.link or tag == "a", inline, formula))

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def _end(self, tag: str, within: str | None = None) -> None:
        """Close the innermost open ``tag`` and all in it; with ``within``, not beyond a list or table."""
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.open[depth].tag
            if found == tag:
                if any(not x.inline for x in self.open[depth:]) and self.blocks[-1]:
                    self.blocks.append([])
                del self.open[depth:]
                return
            if within and found in ("table", "ul", "ol", "dl")[0 if within == "table" else 1:]:
                return

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _add(self, data: str) -> None:
        top = self.open[-1]
        if top.hidden:
            return
        self.blocks[-1].append((top.element, data))
        size = len(data.strip())
        self.elements[top.element].text += size
        if top.link:
            self.elements[top.element].linked += size


def _signs(element: Element) -> tuple[str, ...]:
    length = "text:" + ("none" if not element.text else "short" if element.text < 40 else
                        "medium" if element.text < 160 else "long")
    links = ("links:most",) if element.linked * 2 > element.text else ()
    outside = ("outside",) if element.outside else ()
    if element.tag in LISTED:
        return (*outside, *element.words)
    return (f"tag:{element.tag}", length, *links, *outside, *element.words)


@dataclass
class PageModel:
    """Log odds of main content per sign, and how a parent's state decides its child's."""

    signs: dict[str, float] = field(default_factory=dict)
    #: Chance of main content if the parent is not, and if it is; lists and tables have their own.
    child: tuple[float, float] = (0.1, 0.9)
    listed: tuple[float, float] = (0.01, 0.99)
    root: float = 0.7

    def main_chances(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being main content, by sum-product over the tree."""
        n, chances = len(elements), [self.listed if e.tag in LISTED else self.child for e in elements]
        odds = [math.exp(max(-30.0, min(30.0, sum(self.signs.get(s, 0.0) for s in _signs(e)))))
                for e in elements]
        own = [(1 / (1 + o), o / (1 + o)) for o in odds]
        below = list(own)  # evidence in and below each element, for both of its states
        message = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            off, on = below[i]
            up = tuple((1 - c) * off + c * on for c in chances[i])
            total = up[0] + up[1]
            message[i] = up = (up[0] / total, up[1] / total)
            p = elements[i].parent
            both = (below[p][0] * up[0], below[p][1] * up[1])
            total = both[0] + both[1] or 1.0
            below[p] = (both[0] / total, both[1] / total)
        result = [0.0] * n
        off, on = below[0][0] * (1 - self.root), below[0][1] * self.root
        result[0] = on / (off + on)
        for i in range(1, n):
            above = result[elements[i].parent]
            # Take the child's own message out of its parent's belief before passing it down.
            off, on = (1 - above) / message[i][0], above / message[i][1]
            prior = (off * chances[i][0] + on * chances[i][1]) / (off + on)
            off, on = below[i][0] * (1 - prior), below[i][1] * prior
            result[i] = on / (off + on)
        return result


def train_page_model(pages: Iterable[str]) -> PageModel:
    """Count a model from pages whose elements say ``data-main-text="1"`` or ``"0"``.

    An element without the attribute has its parent's label.  Elements around all labelled
    ones may hold both kinds of text: they count as parents without main content only.
    """
    seen, totals = (Counter(), Counter()), [0, 0]
    children = {False: [[1, 1], [1, 1]], True: [[1, 1], [1, 1]]}
    for html in pages:
        elements, labels = PageTree(html).elements, []
        for e in elements:
            above = labels[e.parent] if e.parent >= 0 else None
            labels.append(int(e.label) if e.label is not None else above)
            if labels[-1] is None:
                continue
            children[e.tag in LISTED][above or 0][labels[-1]] += 1
            totals[labels[-1]] += 1
            seen[labels[-1]].update(set(_signs(e)))
    signs = {s: math.log((seen[1][s] + 0.5) / (totals[1] + 1)) - math.log((seen[0][s] + 0.5) / (totals[0] + 1))
             for s in set(seen[0]) | set(seen[1])}
    return PageModel(signs, *[tuple(on / (off + on) for off, on in children[listed]) for listed in (False, True)])


#: Class words that sites give to main content and to what surrounds it.
MAIN_NAMES = ("article", "article body", "content", "entry content", "main", "post", "post body", "story",
              "story text", "text")
OTHER_NAMES = {
    "nav": ("menu", "nav", "navbar", "breadcrumb", "links", "pagination"),
    "header": ("header", "masthead", "banner", "top"),
    "footer": ("footer", "copyright", "bottom", "legal"),
    "aside": ("sidebar", "side", "related", "widget", "recommended", "promo"),
    "div": ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "cookie", "notice", "consent",
            "popup", "modal", "alert", "share", "social", "newsletter", "subscribe", "tags"),
    "section": ("comments", "comment", "discussion", "replies", "responses", "respond", "thread", "disqus"),
    "form": ("search", "login", "signup", "form"),
}


def labelled_pages(count: int = 600, seed: int = 3) -> Iterable[str]:
    """Labelled training pages in common layouts, with invented text."""
    draw = random.Random(seed)

    def text(low: int, high: int) -> str:
        return " ".join("x" * draw.randint(2, 9) for _ in range(draw.randint(low, high))) + "."

    def other(inside: str) -> str:
        kind = draw.choice(tuple(OTHER_NAMES))
        name, tag = draw.choice(OTHER_NAMES[kind]), kind if draw.random() < 0.6 else "div"
        label = f' class="{name}"' if tag == "div" or draw.random() < 0.6 else ""
        if kind in ("nav", "header") or draw.random() < 0.2:
            body = "<ul>" + "".join(f'<li><a href="/">{text(1, 3)}</a></li>' for _ in range(5)) + "</ul>"
            if draw.random() < 0.5:
                return f'<ul class="{name}" {LABEL}="0">{body[4:]}'
        elif kind == "section":
            body = "".join(f'<div class="comment"><p>{text(5, 60)}</p></div>' for _ in range(3))
        else:
            body = draw.choice((f"<p>{text(2, 30)}</p>", text(2, 30), f"<h3>{text(1, 4)}</h3>{text(2, 20)}"))
        return f'<{tag}{label} {LABEL}="0">{body}</{tag}>' if draw.random() < 0.95 or inside else ""

    for _ in range(count):
        blocks = [f"<h1>{text(3, 12)}</h1>"]
        for _ in range(draw.randint(1, 9)):
            blocks.append(draw.choice((f"<p>{text(1, draw.choice((6, 30, 90)))}</p>",) * 8 + (
                f"<h2>{text(1, 8)}</h2>", f"<ul><li>{text(2, 20)}</li><li>{text(2, 20)}</li></ul>",
                f"<ul><li><a href='/'>{text(1, 5)}</a></li><li><a href='/'>{text(1, 5)}</a></li></ul>",
                f"<blockquote><p>{text(5, 40)}</p></blockquote>", f"<pre>{text(5, 40)}</pre>",
                f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 5)}</td></tr></table>")))
            if draw.random() < 0.35:
                blocks.append(other("article"))
        tag = draw.choice(("article", "article", "main", "div", "section"))
        name = f' class="{draw.choice(MAIN_NAMES)}"' if tag in ("div", "section") or draw.random() < 0.3 else ""
        main = f'<{tag}{name} {LABEL}="1">{"".join(blocks)}</{tag}>'
        if draw.random() < 0.4:
            main = f'<div class="{draw.choice(("wrapper", "container", "page", "row", "layout"))}">{main}</div>'
        around = [other("") for _ in range(draw.randint(2, 6))]
        cut = draw.randint(0, len(around))
        yield f'<html><body>{"".join(around[:cut])}{main}{"".join(around[cut:])}</body></html>'


def main_text(model: PageModel, html: str | None) -> str:
    """The main text: white space in a block becomes one space, blocks are two line ends apart."""
    if not html:
        return ""
    page = PageTree(html)
    chances = model.main_chances(page.elements)
    blocks = (" ".join("".join(text for element, text in block if chances[element] > 0.5).split())
              for block in page.blocks)
    return "\n\n".join(block for block in blocks if block)


def extract_text(html: Column, model: PageModel) -> Column:
    """``main_text`` as a column; a null or empty page, or one without content, gives an empty text."""
    @text_function("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(model, page.as_py()) for page in pages], pa.string())
    return extracted(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    model = train_page_model(labelled_pages())
    return (read_table(spark, data_dir, "pages")
            .select("page_id", "url", extract_text(F.col("html"), model).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
