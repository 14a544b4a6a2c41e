"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  What surrounds a block and how it reads says
what it would cost to call it content or boilerplate; these costs tie it to the
two ends of a flow network.  Neighbouring blocks, and more so siblings in the
document tree, are tied to each other, since labels seldom change between them.
An element whose class, id or role names page furniture costs a fixed sum if any
of its text is content, so a short notice stays out and a long article comes
through.  The minimum cut of the network is the cheapest labelling of the page.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as prose; they end at their own end tag.
RAW = "script|style|template|noscript|textarea|select|iframe|svg|object|title|button"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE)
CLOSED = re.compile(r"(?:--|</\w+\s*)>\Z")
CUT_TAG = re.compile(r"<(?:[a-z/!?].*)?\Z", re.DOTALL | re.IGNORECASE)   # a page that ends in a tag
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                       re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
                    re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strong sub sup time u var wbr".split())
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset("aside dialog footer head menu nav".split())
# Words in class, id and role that name page furniture.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promotion "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar widget".split())
# What readers write and what ends a page is never its main text, however long.
NEVER_CONTENT_NAMES = frozenset("comment comments disqus footer replies reply respond".split())
# These name the head of a page, but inside an article that of the article.
HEAD_NAMES = frozenset(("header", "masthead"))

# A form or an element with such a name may be wrapped around a whole page, so an
# article in it still counts.  One in a named part of an article (REMARK) does not.
NEUTRAL, CONTENT, BOILERPLATE, FORM, NAMED, REMARK = range(6)
SURROUNDING_COST = {NEUTRAL: 0, CONTENT: 60, BOILERPLATE: -400, FORM: -400, NAMED: 0, REMARK: 0}
NEIGHBOUR_COST, SIBLING_COST = 8, 12
NAME_COST, NEVER = 60, 1 << 40
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")       # words of "siteFooter" and "site-footer"


class Block(NamedTuple):
    text: str
    place: int         # one of the six above, by what surrounds it
    parent: int        # number of the enclosing element
    linked: int        # characters inside links
    named: tuple[int, ...] = ()    # enclosing elements with a furniture name; negative ones
                                   # have a name that is never content


class Element(NamedTuple):
    """An open element; what it says about its text depends on what surrounds it."""
    tag: str
    place: int
    number: int
    named: tuple[int, ...]

    def same_place(self, other: Element) -> bool:
        return (self.place, self.named) == (other.place, other.named)


def _names(attributes: str) -> set[str]:
    return {word.lower() for m in ATTRIBUTE.finditer(attributes)
            for word in NAME.findall(m[2] or m[3] or m[4] or "")}


def _place(tag: str, attributes: str, names: set[str], outer: int) -> tuple[int, bool]:
    """The place of an element inside `outer`, and whether its name counts."""
    if HIDDEN.search(attributes):
        return BOILERPLATE, False
    if tag in ("html", "body"):
        return outer, False
    if tag in BOILERPLATE_TAGS or (tag == "header" and outer in (NEUTRAL, NAMED)):
        return BOILERPLATE, False
    if tag == "main" and outer in (NEUTRAL, FORM, NAMED):
        return CONTENT, False
    if names & BOILERPLATE_NAMES or (outer in (NEUTRAL, NAMED) and names & HEAD_NAMES):
        place = {NEUTRAL: NAMED, CONTENT: REMARK}.get(outer, outer)
        return place, place in (NAMED, REMARK)
    if tag in CONTENT_TAGS and outer in (NEUTRAL, FORM, NAMED):
        return CONTENT, False
    if tag == "form":
        return FORM if outer in (NEUTRAL, NAMED) else BOILERPLATE, False
    return outer, False


def _open(tag: str, attributes: str, outer: Element, number: int) -> Element:
    names = _names(attributes)
    place, is_named = _place(tag, attributes, names, outer.place)
    named = outer.named if place in (NAMED, REMARK) else ()
    if is_named and names & NEVER_CONTENT_NAMES:
        named = (-number,)             # decides for all around it
    elif is_named and not (named and named[0] < 0):
        named = (*named, number)
    return Element(tag, place, number, named)


def page_blocks(html: str) -> list[Block]:
    """Text blocks in page order, references decoded and white space joined."""
    blocks: list[Block] = []
    stack = [Element("", NEUTRAL, 0, ())]
    pieces: list[str] = []
    linked = numbered = at = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            inside = stack[-1]
            blocks.append(Block(text, inside.place, inside.number, min(linked, len(text)),
                                inside.named))
        pieces.clear()
        linked = 0

    # No tag ends behind the last ">", so none is looked for there.
    last = html.rfind(">") + 1
    for token in TOKEN.finditer(html, 0, last):
        if token.start() > at:
            pieces.append(html[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        if token[3] is None:
            if at == last and (token[1] or token[0].startswith("<!--")) and not CLOSED.search(token[0]):
                at = len(html)         # it goes on to the end of the page
            continue
        tag, attributes = token[3].lower(), token[4]
        if tag == "br":
            pieces.append(" ")
            continue
        plain = tag in INLINE
        if tag == "a":
            in_link = not token[2]
        if token[2]:
            if not plain:
                in_link = False
                close_block()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    if plain and not stack[i].same_place(stack[i - 1]):
                        close_block()
                    del stack[i:]
                    break
                if plain and stack[i].tag not in INLINE:
                    break       # an inline end tag does not close a block
            continue
        element = _open(tag, attributes, stack[-1], numbered + 1)
        if not plain or not element.same_place(stack[-1]):
            close_block()
        if tag == "p" and stack[-1].tag == "p":
            stack.pop()
            element = _open(tag, attributes, stack[-1], numbered + 1)
        # Plain paragraphs and inline marks are often left open, and say nothing.
        if tag not in VOID and (attributes.strip() or not (plain or tag == "p")):
            numbered += 1
            stack.append(element)
    pieces.append(CUT_TAG.sub("", html[at:]))
    close_block()
    return blocks


def usual_length(blocks: list[Block]) -> int:
    """Words below which a block looks like boilerplate: 8, or fewer on a page whose
    longest block outside of links and marked boilerplate is shorter."""
    return min(8, max((b.text.count(" ") for b in blocks
                       if SURROUNDING_COST[b.place] >= 0 and 2 * b.linked < len(b.text)), default=8))


def block_cost(block: Block, usual: int = 8) -> int:
    """Evidence for content (positive) or boilerplate (negative)."""
    words = block.text.count(" ") + 1
    prose = min(words, 40) - usual + 4 * (block.text[-1] in ".!?\"'")
    links = 40 * block.linked // max(len(block.text), 1)
    return SURROUNDING_COST[block.place] + prose - links


class Network:
    """Flow network between a source 0 and a sink 1."""

    def __init__(self, nodes: int):
        self.room: list[dict[int, int]] = [{} for _ in range(nodes + 2)]

    def connect(self, a: int, b: int, there: int, back: int = 0) -> None:
        self.room[a][b] = self.room[a].get(b, 0) + there
        self.room[b][a] = self.room[b].get(a, 0) + back

    def reachable(self) -> dict[int, int]:
        """Each node that the source still reaches, with its distance."""
        distance, waiting = {0: 0}, deque([0])
        while waiting:
            a = waiting.popleft()
            for b, room in self.room[a].items():
                if room and b not in distance:
                    distance[b] = distance[a] + 1
                    waiting.append(b)
        return distance

    def source_side(self) -> dict[int, int]:
        """Fill the network, all shortest paths at a time; what stays reachable is
        the source's side of the minimum cut."""
        ends = [list(room) for room in self.room]
        while 1 in (distance := self.reachable()):
            tried, path = [0] * len(ends), [0]
            while path:
                a = path[-1]
                if a == 1:
                    steps = list(zip(path, path[1:]))
                    flow = min(self.room[x][y] for x, y in steps)
                    for x, y in steps:
                        self.room[x][y] -= flow
                        self.room[y][x] += flow
                    path = path[:1 + next(i for i, (x, y) in enumerate(steps) if not self.room[x][y])]
                    continue
                while tried[a] < len(ends[a]) and not (
                        self.room[a][ends[a][tried[a]]]
                        and distance.get(ends[a][tried[a]]) == distance[a] + 1):
                    tried[a] += 1
                if tried[a] < len(ends[a]):
                    path.append(ends[a][tried[a]])
                else:
                    distance[a] = -1             # a dead end
                    path.pop()
        return distance


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that the minimum cut leaves on the side of content."""
    usual = usual_length(blocks)
    costs = [block_cost(b, usual) for b in blocks]
    inside: dict[int, list[int]] = {}
    for i, block in enumerate(blocks, start=2):
        for number in block.named:
            inside.setdefault(number, []).append(i)
    # Elements around the same blocks are one wrapper and cost once.
    # A name around the whole page says nothing.
    wrappers = {tuple(members): NAME_COST for members in inside.values()
                if len(members) < len(blocks)}
    # Comments and footers are out, unless the page has no content beside them.
    if any(c > 0 and not (b.named and b.named[0] < 0) for b, c in zip(blocks, costs)):
        wrappers |= {tuple(members): NEVER for number, members in inside.items() if number < 0}
    if all(c <= 0 for c in costs) or (all(c > 0 for c in costs) and not wrappers):
        return blocks if costs and costs[0] > 0 else []
    network = Network(len(blocks) + len(wrappers))
    for wrapper, members in enumerate(sorted(wrappers), start=len(blocks) + 2):
        network.connect(wrapper, 1, wrappers[members])
        for i in members:
            # More than a name costs, so no cut goes through here.
            network.connect(i, wrapper, NEVER + 1)
    last_child: dict[int, int] = {}
    for i, (block, cost) in enumerate(zip(blocks, costs), start=2):
        if cost > 0:
            network.connect(0, i, cost)
        elif cost < 0:
            network.connect(i, 1, -cost)
        if i > 2:
            network.connect(i - 1, i, NEIGHBOUR_COST, NEIGHBOUR_COST)
        if block.parent in last_child:
            network.connect(last_child[block.parent], i, SIBLING_COST, SIBLING_COST)
        last_child[block.parent] = i
    side = network.source_side()
    return [block for i, block in enumerate(blocks, start=2) if i in side]


def main_text(html: str) -> str:
    return " ".join(block.text for block in content_blocks(page_blocks(html)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page, one row per input row.

    A null or empty page, and one without any content, has an empty text.
    Broken markup is read as far as it goes.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["id", "url", "text", "n_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, url string, text string, n_chars long")
            .withColumnRenamed("id", id_col).withColumnRenamed("url", url_col))
