"""Main text of web pages by minimum cut.

A page is read into blocks of text. A linear classifier over each block's
surroundings and text gives the cost of calling it content and that of calling
it boilerplate. These costs are the capacities of edges to the two terminals
of a flow network; further edges join neighbouring blocks and blocks of the
same section, so that it costs something to label them apart. The minimum cut
is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import Column

from cardwise.llm.columns import text_function

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-zA-Z][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MAIN_ROLE = re.compile(r"""\brole\s*=\s*["']?main\b""", re.IGNORECASE)
_TOKEN = re.compile(r"[a-z]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new one of the same kind ends.
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
                  "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
#: What an element's name, or a word in its class, id or role, says about the text in it.
ELEMENT_WEIGHTS = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0,
                   "button": -9.0, "dialog": -9.0, "header": -7.0}
NAME_WEIGHTS = {w: 3.0 for w in ("article", "content", "entry", "main", "post", "story")} | {w: -9.0 for w in (
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "promoted", "related", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget")} | {"header": -7.0}
#: Words beside which the names above keep their sense: ``share-buttons`` are for sharing, a ``share-price-report`` isn't.
PLAIN_NAMES = {"area", "article", "articles", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "card",
               "cards", "column", "container", "desktop", "fixed", "floating", "form", "global", "group", "icon", "icons",
               "inner", "item", "items", "label", "left", "link", "links", "list", "mobile", "more", "outer", "page",
               "panel", "posts", "primary", "right", "row", "secondary", "section", "signup", "site", "slot", "stories",
               "sticky", "text", "title", "top", "unit", "wrap", "wrapper"}
#: Names of what a list of other articles is; a wrapper with any other name may just tell what is beside its article.
OTHER_ARTICLES = {"comment", "comments", "disqus", "promo", "promoted", "related", "sponsor", "sponsored", "widget"}
SECTIONS = {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "section", "table", "ul", "ol"}
BIAS, PER_LOG_WORD, LINKS, SENTENCE = -1.0, 0.5, -4.0, 0.7
NEXT_TO, SAME_SECTION = 0.4, 0.6


@dataclass(slots=True)
class _Element:
    name: str
    rest: str
    above: _Element | None
    section: int
    main: bool = False
    articles: int = 0  #: in it, itself included
    holds_main: bool = False
    expected: int = 0  #: articles in the part of the page that holds the main text
    weight: float = 0.0


@dataclass
class Block:
    """A run of text without a block boundary inside."""

    element: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def score(self) -> float:
        """Log odds of being content."""
        words = self.text.count(" ") + 1
        linked = min(1.0, self.linked / max(1, len(self.text)))
        return (BIAS + self.element.weight + PER_LOG_WORD * log1p(words) + LINKS * linked
                + SENTENCE * (self.text[-1] in ".!?…。"))

    def close(self) -> Block:
        self.text = " ".join(unescape("".join(self.parts)).split())
        return self


def _told(name: list[str]) -> list[float]:
    """What the words of one class, id or role say; nothing bad if some of them give it another sense."""
    weights = [NAME_WEIGHTS.get(word, 0.0) for word in name]
    if all(word in NAME_WEIGHTS or word in PLAIN_NAMES or len(word) < 3 for word in name):
        return weights
    return [max(x, 0.0) for x in weights]


def _own_weight(element: _Element, inside_content: bool) -> float:
    name, rest = element.name, element.rest
    if name == "header" and inside_content:
        return 0.0  # an article's own header holds its title
    weight = ELEMENT_WEIGHTS.get(name, 0.0)
    if rest and "=" in rest:
        names = [_TOKEN.findall(n) for m in _NAMES.finditer(rest) for n in (m[1] or m[2] or m[3] or "").lower().split()]
        words = [w for name in names for w in name]
        told = [x for name in names for x in _told(name) if not (inside_content and x == NAME_WEIGHTS["header"])]
        least = min(told, default=0.0)
        # Wrappers are often named after what lies beside the main text, or is missing there.
        if least < 0 and name not in ELEMENT_WEIGHTS and (
                name in ("html", "body") or element.holds_main
                or 0 < element.articles == element.above.expected and OTHER_ARTICLES.isdisjoint(words)):
            least = 0.0
        weight += least if least < 0 else max(told, default=0.0)
    return weight


def _weigh(elements: list[_Element]) -> None:
    """Sets what each element and those around it say; ``elements`` are in page order, the root first."""
    for element in reversed(elements[1:]):
        element.above.holds_main |= element.main or element.holds_main
        element.above.articles += element.articles
    elements[0].expected = 0 if elements[0].holds_main else elements[0].articles
    for element in elements[1:]:
        above = element.above
        element.expected = element.articles if element.main else above.expected
        element.weight = above.weight + _own_weight(element, above.weight > 0)


def read_blocks(html: str) -> list[Block]:
    """The page's blocks with text, in page order. Titles, scripts, styles and comments hold none.

    That is all that a head holds, so it doesn't matter where one ends.
    """
    root = _Element("", "", None, 0)
    elements, stack, blocks, links, sections = [root], [root], [], 0, 0
    block = None

    def add(text: str) -> None:
        nonlocal block
        if block is None:
            if text.isspace():
                return
            block = Block(stack[-1])
        block.parts.append(text)
        if links:
            block.linked += len(text)

    def finish() -> None:
        nonlocal block
        if block is not None and block.close().text:
            blocks.append(block)
        block = None

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name or name == "head":
            continue
        if name == "br":
            add(" ")
        elif name not in INLINE:
            finish()
        if m["end"]:
            open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if open_at:
                links -= sum(e.name == "a" for e in stack[open_at:])
                del stack[open_at:]
            continue
        if name in VOID:
            continue
        ended = ENDED_BY_NEXT.get(name, {"p"} if name in ENDS_PARAGRAPH else ())
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].name in ended:
                links -= sum(e.name == "a" for e in stack[k:])
                del stack[k:]
                break
            if stack[k].name in SECTIONS:
                break
        above = stack[-1]
        sections += name in SECTIONS
        element = _Element(name, m["rest"], above, sections if name in SECTIONS else above.section,
                           name == "main" or _MAIN_ROLE.search(m["rest"]) is not None, int(name == "article"))
        elements.append(element)
        stack.append(element)
        links += name == "a"
    if at < len(html):
        add(html[at:])
    finish()
    _weigh(elements)
    return blocks


def minimum_cut(surplus: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``surplus`` is the capacity from the source less that to the sink (what
    both have in common flows at once); ``edges`` join two nodes both ways.
    Each surplus flows along shortest paths to where there is room for it. If
    some is left, no flow can ever leave the nodes that it reaches. They are on
    the source's side, and no later search enters them, so that searches stay
    short on long pages. Balanced nodes are on that side only if it reaches them.
    """
    left = list(surplus)
    near: list[dict[int, float]] = [{} for _ in left]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    closed = [False] * len(left)
    for source in range(len(left)):
        while left[source] > 1e-12 and not closed[source]:
            came, queue, goal = {source: -1}, deque([source]), -1
            while queue and goal < 0:
                node = queue.popleft()
                for other, room in near[node].items():
                    if room > 1e-12 and other not in came and not closed[other]:
                        came[other] = node
                        if left[other] < -1e-12:
                            goal = other
                            break
                        queue.append(other)
            if goal < 0:
                for node in came:
                    closed[node] = True
                break
            path = [goal]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(-left[goal], left[source], *(near[b][a] for a, b in zip(path, path[1:])))
            left[goal] += flow
            left[source] -= flow
            for a, b in zip(path, path[1:]):
                near[b][a] -= flow
                near[a][b] += flow
    return closed


def _cost(score: float) -> float:
    """Cost of going against a log odds: the negated log of the other label's probability."""
    return score if score > 30 else log1p(exp(score))


def main_text(html: str) -> str:
    """The blocks labelled as content, one line each."""
    blocks = read_blocks(html)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if block.element.section in last:
            edges.append((last[block.element.section], i, SAME_SECTION))
        last[block.element.section] = i
    scores = [b.score() for b in blocks]
    content = minimum_cut([_cost(s) - _cost(-s) for s in scores], edges)
    return "\n".join(b.text for b, kept in zip(blocks, content) if kept)


def extract_text(html: Column) -> Column:
    """The main text of a page; empty for NULL, empty and text-free pages."""
    def make():
        return lambda pages: pa.array([main_text(p.decode()) if p else "" for p in pages], pa.string())
    return text_function("string", make)(html.cast("string"))
