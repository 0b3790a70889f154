"""Extract the main text of HTML pages by a minimum cut between content and boilerplate.

A page is read as a row of text blocks.  A classifier gives each block evidence for
being content or boilerplate: what its containers are called, and how its length,
links and punctuation compare with blocks whose containers leave no doubt.  The
evidence becomes the capacity of an edge to one of two terminals.  Blocks that follow
each other, and siblings in the document tree, are tied by smoothness edges, which are
stronger the closer they are in the tree.  The minimum cut is the cheapest labelling.

The shape statistics are counted over a sample of the pages, ``train_rows`` on average.

Odd input: a null or empty page has an empty text; broken markup is read as far as it
goes; null ids, urls and repeated rows are passed through.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is no text of the page.
UNREAD = "script|style|noscript|template|textarea|title|svg|iframe|object|canvas"
BOILERPLATE_TAGS = frozenset("aside button fieldset footer form head label menu nav option search select".split())
CONTENT_TAGS = frozenset("article main".split())
#: Words in the class, id or role of containers that hold no article text.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert announcement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus footer form gdpr header hidden login "
    "masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall "
    "popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar widget widgets".split())
CONTENT_WORDS = frozenset("article articlebody body content entry main post story text".split())
#: An opening tag ends these if one of them is the innermost element.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"tr", "td", "th"}, "option": {"option"}}

_MARKUP = re.compile(
    rf"(?is)<!--.*?(?:-->|\Z)|<({UNREAD})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>")
_NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNSEEN = re.compile(r"(?is)(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none")


class Block(NamedTuple):
    """A stretch of text between two block elements."""

    text: str
    tag: str
    link_share: float
    hint: int  # 1 in a container of content, -1 if its name speaks of boilerplate, -2 if it surely is, 0 unknown
    path: tuple[int, ...]  # numbers of the enclosing elements
    depth: int = 0  # how many enclosing elements are named like boilerplate


_hints: dict[tuple[str, str], int] = {}  # of the elements met so far; a plain dictionary travels to the workers


def known_hint(tag: str, attributes: str) -> int:
    """:func:`container_hint`, worked out once per different element."""
    if (tag, attributes) not in _hints:
        if len(_hints) >= 50_000:
            _hints.clear()
        _hints[tag, attributes] = container_hint(tag, attributes)
    return _hints[tag, attributes]


def container_hint(tag: str, attributes: str) -> int:
    """What an element's name and attributes say about the text in it."""
    if tag in BOILERPLATE_TAGS or _UNSEEN.search(attributes):
        return -2
    if tag in CONTENT_TAGS:
        return 1
    if tag in ("html", "body"):
        return 0
    words = {w.lower() for m in _NAMES.finditer(attributes) for w in _WORDS.findall(m[1] or m[2] or m[3] or "")}
    bad, good = words & BOILERPLATE_WORDS, words & CONTENT_WORDS
    if bad and not (good and bad <= {"header"}):
        return -1
    return 1 if good else 0


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]  # element, hint, number, depth
    pieces: list[str] = []
    linked = at = number = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block(text, stack[-1][0], min(1.0, linked / len(text)), stack[-1][1], tuple(s[2] for s in stack),
                                stack[-1][3]))
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            piece = page[at:m.start()]
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not m[2]
        elif tag in BLOCK_TAGS:
            close_block()
            if m[2]:
                open_ = [s[0] for s in stack]
                if tag in open_:
                    del stack[len(open_) - 1 - open_[::-1].index(tag):]
            elif tag != "hr":
                if stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
                    stack.pop()
                number += 1
                hint, outer, depth = known_hint(tag, m[4] or ""), stack[-1][1], stack[-1][3]
                # The head of a page is boilerplate, that of an article belongs to it.
                if tag == "header":
                    hint = 1 if outer > 0 else -2
                depth += hint == -1
                # Nothing inside boilerplate is content, unless only a name speaks for boilerplate: it may be the whole page's.
                if outer < 0 and not (outer == -1 and tag in CONTENT_TAGS):
                    hint = min(outer, hint)
                stack.append((tag, hint or outer, number, depth))
    pieces.append(page[at:])
    close_block()
    return blocks


def shape(block: Block) -> tuple[str, ...]:
    """What a block looks like, whatever its containers are called."""
    return (f"length {min(10, len(block.text).bit_length())}", f"links {math.ceil(block.link_share * 3)}",
            f"sentence {block.text[-1] in '.!?:;…。»”\"'}", f"heading {block.tag[:1] == 'h' and block.tag[1:].isdigit()}")


def min_cut(evidence: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """The labels (True: content) with the least cost: evidence against each label, and each tie that is cut.

    Blocks whose evidence outweighs all their ties are settled first, and hand the
    ties on as evidence; the rest is a maximum flow along shortest paths.
    """
    near: list[dict[int, float]] = [{} for _ in evidence]
    for (a, b), w in ties.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + w
    evidence, label = list(evidence), [False] * len(evidence)
    todo, open_ = deque(range(len(evidence))), set(range(len(evidence)))
    while todo:
        i = todo.popleft()
        if i in open_ and abs(evidence[i]) >= sum(near[i].values()):
            open_.discard(i)
            label[i] = evidence[i] > 0
            for j, w in near[i].items():
                evidence[j] += w if label[i] else -w
                del near[j][i]
                todo.append(j)
    if not open_:
        return label
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in open_} | {source: {}, sink: {}}
    for i in open_:
        room[source][i], room[i][source] = max(0.0, evidence[i]), 0.0
        room[i][sink], room[sink][i] = max(0.0, -evidence[i]), 0.0
    while True:
        came, line = {source: source}, deque([source])
        while line and sink not in came:
            i = line.popleft()
            for j, w in room[i].items():
                if w > 1e-9 and j not in came:
                    came[j] = i
                    line.append(j)
        if sink not in came:
            for i in open_:
                label[i] = i in came
            return label
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None, weights: dict[str, float], hint_weight: float = 6.0, name_weight: float = 1.0,
              tie: float = 1.5) -> str:
    """The blocks labelled as content, one per line; ``weights`` come from :func:`train_shapes`.

    A name that speaks of boilerplate has the lower ``name_weight``, so that shape and neighbours can outvote it.
    """
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    marked = any(b.hint > 0 for b in blocks)
    # Articles deeper in such containers than others are teasers or comments.
    depth = min((b.depth for b in blocks if b.hint > 0), default=0)
    looks = [max(-2.0, min(2.0, sum(weights.get(x, 0.0) for x in shape(b)))) for b in blocks]
    # Names are trusted if a fair part of what looks like content lies outside of the containers they mark.
    inside, outside = (sum(len(b.text) for b, x in zip(blocks, looks) if b.hint == hint and x > 0) for hint in (-1, 0))
    trusted = marked or 4 * outside > inside
    evidence, ties, last = [], {}, {}
    for i, b in enumerate(blocks):
        # On a page that marks its content, text outside of it is probably none.
        hint = -1 if b.hint > 0 and b.depth > depth else b.hint
        if hint > 0 or hint == -2:
            named = hint_weight if hint > 0 else -hint_weight
        else:
            named = name_weight * hint - (hint_weight / 2 if (trusted if hint else marked) else 0)
        evidence.append(looks[i] + named)
        if i:
            before = blocks[i - 1].path
            common = sum(x == y for x, y in zip(before, b.path))
            ties[i - 1, i] = tie / (1 + len(before) + len(b.path) - 2 * common)
        sibling = last.get(b.path[:-1])
        if sibling is not None:
            ties[sibling, i] = ties.get((sibling, i), 0.0) + tie / 2
        last[b.path[:-1]] = i
    return "\n".join(b.text for b, content in zip(blocks, min_cut(evidence, ties)) if content)


def train_shapes(pages: DataFrame, train_rows: int = 2000, html_column: str = "html") -> dict[str, float]:
    """For each trait of a block's shape, the log ratio of its frequency in content and boilerplate.

    Blocks count as either if their containers say so.
    """
    share = min(1.0, train_rows / max(1, pages.count()))
    sample = pages.select(F.col(html_column).alias("html")).filter(
        F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], int] = {}
        for batch in batches:
            for page in batch.column("html"):
                for b in page_blocks(page.as_py() or ""):
                    hint = max(-1, b.hint)
                    for x in (*shape(b), "all") if hint else ():
                        held[x, hint] = held.get((x, hint), 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in held], pa.string()), pa.array([h for _, h in held], pa.int32()),
                                          pa.array(list(held.values()), pa.int64())], names=["trait", "hint", "n"])

    counts = {(r["trait"], r["hint"]): r["n"] for r in sample.mapInArrow(count, "trait string, hint int, n long")
              .groupBy("trait", "hint").agg(F.sum("n").alias("n")).collect()}
    share_of = lambda x, h: (counts.get((x, h), 0) + 1) / (counts.get(("all", h), 0) + 10)
    return {x: math.log(share_of(x, 1) / share_of(x, -1)) for x in {x for x, _ in counts} - {"all"}}


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_column: str = "html") -> DataFrame:
    """``pages`` with the HTML column replaced by ``main_text`` at the end of the row."""
    @F.pandas_udf("string")
    def extract(column):
        return column.map(lambda page: main_text(page, weights), na_action=None)

    others = [F.col(f"`{c}`") for c in pages.columns if c != html_column]
    return pages.select(*others, extract(F.col(html_column)).alias("main_text"))
