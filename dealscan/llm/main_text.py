"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is a sequence of text blocks. Simple evidence (enclosing elements, class names, share of linked
text, length, punctuation) gives each block a cost for being called content and one for being called
boilerplate. Blocks that follow each other, and blocks that share an element, cost extra if they are
labelled differently. The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from dealscan.llm import text

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|select|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BOILERPLATE = frozenset("nav footer header aside form menu button dialog head figure".split())
CONTENT = frozenset("article main".split())
#: Elements whose articles are teasers or notes, not the page's own text.
ASIDE = frozenset("nav footer aside menu dialog".split())
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Words that only say how an element is laid out, so that ``ad-slot`` or ``related-posts`` names nothing but boilerplate.
LAYOUT_WORDS = frozenset("area articles bar block body bottom box button buttons container content form group inner item items left link links list main "
                         "news page posts right row section signup site slot stories text thread top unit wrapper".split())
#: Parts of an article that are boilerplate elsewhere: its own header, and figures with their captions.
OWN_PARTS = frozenset("header figure".split())
CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)
NEXT, SIBLING = 0.4, 0.6


@dataclass
class Block:
    parent: int
    element: int
    bias: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def evidence(self) -> float:
        """How much cheaper it is to call the block content than boilerplate."""
        share = min(self.linked / max(len(self.text), 1), 1)
        prose = min(len(self.text) / 100, 1) + min(len(re.findall(r"[.,;:!?]", self.text)) / 4, 1)
        return self.bias + prose - 2.5 * share - 0.3


def _bias(name: str, attributes: str, layout: bool, inherited: float) -> float:
    """Evidence of an element itself; names on ``layout`` elements tell what the page has, not what they hold.

    Inside an article, a name that holds other words too (``related-work``) only weighs against the evidence of the text.
    """
    inside = inherited > 0
    named = " ".join("".join(m) for m in ATTRIBUTE.findall(attributes))
    if name in BOILERPLATE and not (layout and name == "form" or inside and name in OWN_PARTS):
        return -8.0
    suspects = [] if layout else [set(re.split("[_-]+", n.lower())) for n in named.split() if BOILERPLATE_NAME.search(n)]
    if inside:
        suspects = [words for words in suspects if "header" not in words]
    if suspects:
        plain = any(all(w in LAYOUT_WORDS or BOILERPLATE_NAME.search(w) for w in words if w) for words in suspects)
        return inherited - 4 if inside and not plain else -8.0
    return 3.0 if name in CONTENT or CONTENT_NAME.search(named) else 0.0


def _biases(elements: list[tuple[str, str, int]]) -> list[float]:
    """Evidence of each element (name, attributes, number of its parent) with what it inherits."""
    holds = [name in CONTENT for name, _, _ in elements]
    for i in range(len(elements) - 1, 0, -1):
        if holds[i]:
            holds[elements[i][2]] = True
        # An article's own name counts, as single comments are articles too.
        holds[i] = holds[i] and elements[i][0] != "article" or elements[i][0] in ("html", "body")
    out, aside = [0.0], [False]
    for (name, attributes, parent), layout in zip(elements[1:], holds[1:]):
        inherited = out[parent]
        own = _bias(name, attributes, layout, inherited)
        aside.append(name != "main" and (aside[parent] or name in ASIDE))
        lifts = name in CONTENT and not aside[-1] or name == "body"
        out.append(own if own < 0 or lifts or inherited >= 0 and own else inherited)
    return out


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; markup may be unclosed or cut off."""
    # Open block elements: name and number. Boilerplate inside an article stays boilerplate.
    stack, elements, links = [("", 0)], [("", "", 0)], 0
    found, current, end = [], None, 0

    def add(string: str) -> None:
        nonlocal current
        if string and (current or not string.isspace()):
            if current is None:
                _, parent = stack[-2] if stack[-1][0] in ("p", "li") and len(stack) > 1 else stack[-1]
                current = Block(parent, stack[-1][1])
                found.append(current)
            string = unescape(string)
            current.parts.append(string)
            current.linked += len(string.strip()) if links else 0

    for m in TOKEN.finditer(html):
        add(html[end:m.start()])
        end = m.end()
        if not m[3]:
            continue
        name, closing = m[3].lower(), bool(m[2])
        if name in INLINE:
            links = links if name != "a" else 0 if closing else 1
            if name == "br" and current:
                current.parts.append(" ")
            continue
        current = None
        if stack[-1][0] == "p" and not (closing and name == "p"):
            stack.pop()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
            if depth:
                del stack[depth:]
        elif name not in VOID:
            elements.append((name, m[4], stack[-1][1]))
            stack.append((name, len(elements) - 1))
            links = 0
    add(html[end:])
    biases = _biases(elements)
    for block in found:
        block.bias = min(biases[block.parent], biases[block.element]) if biases[block.element] < 0 else biases[block.parent]
        block.text = " ".join("".join(block.parts).split())
    return [b for b in found if b.text]


def source_side(supply: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The side of each node in a minimum cut.

    A node's positive ``supply`` is its capacity from the source, a negative one that to the sink; ``edges``
    are undirected. Each round finds how far nodes are from those with supply left, and then sends all the flow
    that shortest paths to nodes with demand can take, so there are few rounds however many nodes there are.
    """
    left, near = list(supply), [{} for _ in supply]
    for (a, b), capacity in edges.items():
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    while True:
        sources = [i for i, s in enumerate(left) if s > 1e-9]
        distance, queue, reached = dict.fromkeys(sources, 0), deque(sources), False
        while queue:
            a = queue.popleft()
            for b, capacity in near[a].items():
                if capacity > 1e-9 and b not in distance:
                    distance[b] = distance[a] + 1
                    reached |= left[b] < -1e-9
                    queue.append(b)
        if not reached:
            return [i in distance for i in range(len(left))]
        # The neighbours of each node still to be tried in this round, the next one last.
        untried = {i: list(near[i]) for i in distance}
        for source in sources:
            path = [source]
            while path and left[source] > 1e-9:
                a = path[-1]
                if left[a] < -1e-9:
                    flow = min(left[source], -left[a], *(near[x][y] for x, y in zip(path, path[1:])))
                    for x, y in zip(path, path[1:]):
                        near[x][y] -= flow
                        near[y][x] += flow
                    left[source] -= flow
                    left[a] += flow
                    path = [source]
                elif not untried[a]:
                    path.pop()
                    if path:
                        untried[path[-1]].pop()
                elif near[a][untried[a][-1]] > 1e-9 and distance.get(untried[a][-1]) == distance[a] + 1:
                    path.append(untried[a][-1])
                else:
                    untried[a].pop()


def extract(html: str) -> str:
    """The blocks of ``html`` that are content, one per line."""
    found = blocks(html)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT
        if block.parent in last:
            edges[last[block.parent], i] = edges.get((last[block.parent], i), 0) + SIBLING
        last[block.parent] = i
    content = source_side([b.evidence() for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, content) if keep)


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` as the struct ``row``, with ``text``: the article without menus, adverts, forms, comments and markup.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by a
    line feed. Null and empty pages, and pages without content, give an empty text. Pages are read whole.
    """
    return text.annotated(pages, "html", lambda pages: [pa.array([extract(p) if p else "" for p in pages.to_pylist()], pa.string())], "text string")
