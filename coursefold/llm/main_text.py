"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as text blocks. Each block pays a cost for either label, from
where it stands in the page and what it looks like; two neighbours pay for
having different labels, more so under one parent. The cheapest labelling is
a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from coursefold.llm.rows import add_columns

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)"
    r"|<(script|style|noscript|template|svg|iframe|object|canvas|textarea|select|button|title|math)"
    r"\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*(?:>|$)|</?[a-zA-Z][^<>]*>", re.DOTALL | re.IGNORECASE)
_HINTS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))",
                    re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open one of the same list.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = set("nav footer aside header menu dialog head".split())
CONTENT_TAGS = {"article", "main"}
#: Words in a class, id or role that mark boilerplate, and those that mark content.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus "
    "footer gdpr login masthead menu modal nav navbar navigation navigational newsletter notice "
    "pager pagination popup promo promotion recommended related reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget".split())
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
#: Words for parts of a layout: "share-buttons" is named for boilerplate, "share-prices" may be a topic.
LAYOUT_WORDS = set(
    "area articles bar block body bottom box button buttons container form group header icons inner "
    "item items left link links list outer panel posts right section text title top wrap wrapper".split())
#: A name of boilerplate has such a word and no others than these.
PLAIN_WORDS = BOILERPLATE_WORDS | CONTENT_WORDS | LAYOUT_WORDS
#: A name that begins so tells what a page has, not what the element is.
STATE_WORDS = {"has", "no", "with", "without"}
#: A tag that can't end, as no ">" follows, is text.
_OPEN_END = re.compile("<(?=[a-zA-Z/])")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Costs in log odds, and the price of different labels for neighbours.
BOILERPLATE_COST, CONTENT_COST, FORM_COST, HINT_COST = -9.0, 5.0, -3.0, 2.5
#: What a name of boilerplate takes off, and one that only holds such a word. Long text
#: among content makes up for it, and so does an article inside.
NAMED_COST, MENTION_COST = 4.0, 2.5
NEXT_BLOCK, SAME_PARENT = 0.5, 1.0


@dataclass(frozen=True)
class Place:
    """What the elements around a text say about it."""

    cost: float = 0.0
    doubt: float = 0.0    # taken off for names of boilerplate
    lost: bool = False    # boilerplate for good


@dataclass
class Block:
    """Text of one paragraph, heading, list item or the like."""

    parent: int
    place_cost: float
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


def read_blocks(page: str) -> list[Block]:
    """The page's text blocks in order; comments, scripts, styles and controls are left out."""
    last = page.rfind(">") + 1
    page = page[:last] + _OPEN_END.sub("&lt;", page[last:])
    blocks: list[Block] = []
    # open elements: name, number, place
    stack = [("", 0, Place())]
    number, links, at, current = 0, 0, 0, None
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            current = _add_text(blocks, current, stack[-1], page[at:m.start()], links)
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br" and current:
            current.parts.append(" ")
        if not name or name in VOID:
            if name == "hr":
                current = None
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if m[2] else 1
            continue
        current, links = None, 0
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY.get(name, ()):
            stack.pop()
        number += 1
        stack.append((name, number, place_of(name, m[4], stack[-1][2])))
    if at < len(page):
        _add_text(blocks, current, stack[-1], page[at:], links)
    return blocks


def _add_text(blocks, current, element, text, links):
    if current is None:
        if text.isspace():
            return None
        current = Block(element[1], element[2].cost - element[2].doubt)
        blocks.append(current)
    current.parts.append(text)
    current.link_chars += links and len(text)
    return current


def read_names(attributes: str) -> tuple[set[str], set[str], bool, bool]:
    """What class, id and role say.

    Returns all their words, which of the three name boilerplate, whether a
    name only mentions it, and whether another one names content.
    """
    words: set[str] = set()
    naming: set[str] = set()
    mentioned = content = False
    for kind, *values in _HINTS.findall(attributes):
        for name in "".join(values).split():
            parts = [w.lower() for w in _WORD.findall(name)]
            if not parts or parts[0] in STATE_WORDS:
                continue
            words.update(parts)
            if BOILERPLATE_WORDS.isdisjoint(parts):
                content = content or not CONTENT_WORDS.isdisjoint(parts)
            elif PLAIN_WORDS.issuperset(parts):
                naming.add(kind.lower())
            else:
                mentioned = True
    return words, naming, mentioned, content


def place_of(name: str, attributes: str, parent: Place) -> Place:
    """An element's place; inside a tag for boilerplate nothing is content again.

    The header of an article holds its title, so it is no boilerplate.
    """
    if parent.lost:
        return parent
    if name in BOILERPLATE_TAGS and not (name == "header" and parent.cost >= CONTENT_COST):
        return Place(BOILERPLATE_COST, 0.0, True)
    words, naming, mentioned, content = set(), set(), False, False
    # the id of a heading is made of its text
    if attributes and name not in ("html", "body") and name not in HEADINGS:
        words, naming, mentioned, content = read_names(attributes)
    cost, doubt = parent.cost, parent.doubt
    if name in CONTENT_TAGS and not words & {"comment", "comments", "ad", "related"}:
        return Place(CONTENT_COST, doubt)
    if naming and not content:
        # the id of a section is often made of its heading, so what is around it still counts
        return Place(cost if name == "section" and naming == {"id"} else 0.0, NAMED_COST)
    if naming or mentioned:
        doubt = max(doubt, MENTION_COST)
    if name in CONTENT_TAGS:
        cost = CONTENT_COST
    elif name == "form":
        cost += FORM_COST
    elif content:
        cost = max(cost, HINT_COST)
    return Place(cost, doubt)


def block_cost(block: Block, text: str) -> float:
    """Log odds that the block is content: long plain text is, short text of links isn't."""
    words = text.count(" ") + 1
    return (block.place_cost - 1.0 + 0.1 * min(words, 40) + (0.5 if text[-1] in ".!?…\"”" else 0)
            - 3.0 * min(1.0, block.link_chars / len(text)))


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels that minimise the costs: true where content is at least as cheap.

    A true label costs ``-cost`` where the cost is negative, a false one
    ``cost`` where it is positive, and an edge between different labels its
    weight.
    """
    costs = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    label: list = [None] * len(costs)
    # a cost above all its edges together settles a block, which then pulls its neighbours
    queue = deque(range(len(costs)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(costs[i]) > sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if label[i] else -weight
                del near[j][i]
                queue.append(j)
            near[i] = {}
    if None in label:
        _augment(costs, near, label)
    return label


def _augment(costs: list[float], near: list[dict[int, float]], label: list) -> None:
    """Label the open blocks by maximum flow from the positive to the negative costs."""
    open_blocks = [i for i, x in enumerate(label) if x is None]
    while True:
        # shortest path with room from any block with cost left to one that can take it
        came: dict[int, int | None] = {i: None for i in open_blocks if costs[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in near[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    if costs[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        flow = min(costs[path[0]], -costs[end], *(near[a][b] for a, b in zip(path, path[1:])))
        costs[path[0]] -= flow
        costs[end] += flow
        for a, b in zip(path, path[1:]):
            near[a][b] -= flow
            near[b][a] += flow
    # what can still reach a negative cost is boilerplate; all else is content
    lost = {i for i in open_blocks if costs[i] < -1e-9}
    queue = deque(lost)
    while queue:
        i = queue.popleft()
        for j in near[i]:
            if near[j][i] > 1e-9 and j not in lost:
                lost.add(j)
                queue.append(j)
    for i in open_blocks:
        label[i] = i not in lost


def main_blocks(page: str | None) -> list[str]:
    """The blocks of the main text, decoded, with single spaces."""
    blocks, texts = [], []
    for block in read_blocks(page or ""):
        text = " ".join(html.unescape("".join(block.parts)).split())
        if text:
            blocks.append(block)
            texts.append(text)
    edges: dict[tuple[int, int], float] = {}
    last_child: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_BLOCK
        before = last_child.get(block.parent)
        if before is not None:
            edges[before, i] = edges.get((before, i), 0.0) + SAME_PARENT
        last_child[block.parent] = i
    kept = minimum_cut([block_cost(b, t) for b, t in zip(blocks, texts)], edges)
    return [t for t, keep in zip(texts, kept) if keep]


def extract_main_text(pages: DataFrame, source: str = "html", target: str = "main_text") -> DataFrame:
    """Add the main text of every page, its blocks joined by an empty line.

    A null or empty page, or one without any main text, has an empty text.
    Nothing is cut short. A column named ``target`` is replaced; all other
    columns and all rows stay.
    """
    def compute(html_texts: pa.Array) -> dict:
        return {target: ["\n\n".join(main_blocks(t)) for t in html_texts.to_pylist()]}

    return add_columns(pages, source, compute, f"`{target}` string")
