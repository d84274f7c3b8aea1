"""Extracting the main text of web pages by minimum-cut labelling.

A page's blocks of text are nodes of a small graph. How much a block looks like
content or boilerplate (enclosing elements, length, links) gives the capacity
of its edge to one of two terminals; blocks that follow each other or share a
parent element are tied by smoothness edges. The cheapest cut between the
terminals labels all blocks at once, so a short paragraph within an article
stays and a long notice within a menu goes.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Names like has-sidebar tell what else the page has, not what the element is.
NAME_PART = re.compile(r"\b(?<!-)(?:has|with|without|no)-[\w-]+|[a-z]+")

# Elements whose text is no text of the page.
HIDDEN = frozenset("script style title noscript template textarea iframe object svg math xmp select".split())
# Elements that leave a line of text unbroken.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the first kind ends where one of the second begins.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside header form button menu dialog fieldset".split())
# Words in class, id and role names.
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer form header masthead menu modal nav navbar navigation newsletter notice popup promo recommended related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the ones whose text is not the page's own, however much there is of it.
OTHERS_NAMES = frozenset("comment comments replies reply".split())
# And the ones that also occur on elements around a whole page or article.
WRAPPER_TAGS = frozenset("form fieldset".split())
WRAPPER_NAMES = frozenset("banner footer form header masthead menu nav navbar navigation sidebar toolbar widget".split())
BOILERPLATE = -5.0
WRAPPER = -4.9  # boilerplate unless an article or the main part begins within

FOLLOWS = 0.4  # smoothness between blocks that follow each other
SAME_PARENT = 0.8  # and between those with one parent element


@dataclass
class Element:
    tag: str
    attributes: str = ""
    around: int = 0  # number of the element around it
    number: int = 0
    size: int = 0  # characters of text within, without links
    place: float = 0.0  # evidence for the text within: above 0 for content


@dataclass
class Block:
    parent: int
    element: int
    paragraph: bool
    place: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _place(tag: str, attributes: str, around: float, most: bool = False) -> float:
    """Evidence for text in an element, given that of the element around it.

    `most` tells that the element holds most of the page's text. A form or an
    element with the name of a page part is no boilerplate then, unless it has
    readers' comments.
    """
    if around == WRAPPER and tag in CONTENT_TAGS:
        around = 0.0
    if around < 0 or tag in ("html", "body"):
        return around
    if tag in CONTENT_TAGS:
        return 4.0
    if tag in WRAPPER_TAGS:
        if not most:
            return WRAPPER
    elif tag in BOILERPLATE_TAGS and not (tag == "header" and around > 0):
        return BOILERPLATE
    if attributes and ("=" in attributes):
        for value in NAMES.findall(attributes):
            names = set(NAME_PART.findall(value.lower()))
            found = names & BOILERPLATE_NAMES
            if found & OTHERS_NAMES or (found - WRAPPER_NAMES and not most):
                return BOILERPLATE
            if found and not most:
                return WRAPPER
            if names & CONTENT_NAMES:
                return max(around, 2.5)
    return around


def blocks_of(page: str) -> list[Block]:
    """The page's blocks that hold text, in order."""
    elements, blocks, at = [Element("")], [], 0
    stack = elements[:]
    current: Block | None = None
    link = 0

    def add(text: str) -> None:
        nonlocal current
        if not text or (current is None and text.isspace()):
            return
        if current is None:
            top = stack[-1]
            current = Block(stack[-2].number if len(stack) > 1 else 0, top.number, top.tag in ("p", "pre", "blockquote"))
            blocks.append(current)
        current.parts.append(text)
        if link:
            current.linked += len(text)

    while at < len(page):
        found = MARKUP.search(page, at)
        if not found:
            add(page[at:])
            break
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            if tag not in INLINE:
                add(" ")
            continue
        if tag == "a":
            link = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                add(" ")
            continue
        current = None
        if tag in EMPTY:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        closers = CLOSED_BY.get(stack[-1].tag, ())
        if closers is None or tag in closers:
            stack.pop()
        elements.append(Element(tag, attributes, stack[-1].number, len(elements)))
        stack.append(elements[-1])
    blocks = [b for b in blocks if not all(p.isspace() for p in b.parts)]
    for block in blocks:
        elements[block.element].size += sum(map(len, block.parts)) - block.linked
    for element in reversed(elements[1:]):
        elements[element.around].size += element.size
    for element in elements[1:]:
        most = 2 * element.size > elements[0].size
        element.place = _place(element.tag, element.attributes, elements[element.around].place, most)
    for block in blocks:
        block.place = elements[block.element].place
    return blocks


def content_cost(block: Block, length: int) -> float:
    """What it costs to call a block boilerplate, less what it costs to call it content."""
    links = min(1.0, block.linked / max(1, length))
    return block.place + min(2.0, length / 100) - 0.8 + 0.5 * block.paragraph - 3.0 * links


def min_cut(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source side of the minimum cut.

    A node's cost is its capacity from the source if positive, to the sink if
    negative. A node that its ties could not turn even together is settled at
    once and passes them on as costs; flow is pushed through the others only.
    """
    costs = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in ties:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    label: list[bool | None] = [None] * len(costs)
    check = deque(range(len(costs)))
    while check:
        i = check.popleft()
        if label[i] is None and abs(costs[i]) > sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                del near[j][i]
                if label[j] is None:
                    costs[j] += weight if label[i] else -weight
                    check.append(j)
    open_nodes = [i for i, known in enumerate(label) if known is None]
    if not open_nodes:
        return [bool(x) for x in label]
    supply = {i: max(0.0, costs[i]) for i in open_nodes}
    demand = {i: max(0.0, -costs[i]) for i in open_nodes}
    room = {i: dict(near[i]) for i in open_nodes}
    while True:
        # Breadth first from every node the source can still feed to one that the sink still takes from.
        came: dict[int, int | None] = {i: None for i in open_nodes if supply[i] > 1e-9}
        queue, last = deque(came), None
        while queue:
            i = queue.popleft()
            if demand[i] > 1e-9:
                last = i
                break
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if last is None:
            return [i in came if known is None else known for i, known in enumerate(label)]
        path = [last]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min([supply[path[-1]], demand[last], *(room[a][b] for a, b in steps)])
        supply[path[-1]] -= flow
        demand[last] -= flow
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The main text of a page: content blocks in order, an empty line between them."""
    blocks = blocks_of(page or "")
    texts = [b.text() for b in blocks]
    costs = [content_cost(b, len(t)) for b, t in zip(blocks, texts)]
    ties, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, FOLLOWS))
        if block.parent in latest:
            ties.append((latest[block.parent], i, SAME_PARENT))
        latest[block.parent] = i
    keep = min_cut(costs, ties)
    if not any(keep):  # a page of a few short lines: all but menus and notices
        keep = [b.place >= 0 and 2 * b.linked < len(t) for b, t in zip(blocks, texts)]
    return "\n\n".join(t for t, kept in zip(texts, keep) if kept and t)


def extract_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The `keep` columns of every row of `pages` with `text`, the page's main text.

    Character references are decoded, white space within a block becomes one
    space, blocks are joined by an empty line. Null, empty and text-free pages
    give an empty text. Repeated rows keep a row each.
    """

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return pages.select(*keep, run(html_column).alias("text"))
