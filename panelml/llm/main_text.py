"""Main text of web pages, by wrapper induction.

Pages of one host are parsed to trees and aligned by simple tree matching: two nodes match if their
tag and class do, and their children match in order, as many as possible. Nodes whose text is the
same on nearly all pages are the host's template; the others are slots. The main text is what the
slots hold, without those that markup names as menus, notices, forms and the like. Where a page has
an article element, only slots in it count. Text that nearly all pages repeat somewhere below the
same node is template too, as it moves when paragraphs before it come and go.

Pages that share nearly all of their text are copies of one article. Only one of them counts when the
template is learnt, since what copies have in common says nothing about the host.

Large hosts are cut into parts of bounded size, each of which induces its own wrapper from all of
its pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Generator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import staged

PART_PAGES = 200
FEWEST_PAGES = 5
SHARE_CONSTANT = 0.9
SHARE_COPIED = 0.8

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object option script select style svg template textarea title".split()
)
#: Words in class, id and role that mark parts around the main text.
AROUND = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Of these, the ones that may hold more text than the main text does.
COMMENTS = frozenset("comment comments disqus replies".split())
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "td": {"tr"}, "th": {"tr"}, "tr": {"table", "tbody"}, "dd": {"dl"}, "dt": {"dl"}, "option": {"select"}}


class Node:
    """An element that holds blocks of text. ``key`` is what has to agree for two nodes to match."""

    __slots__ = ("tag", "key", "children", "texts", "around", "article", "named", "slot", "above")

    def __init__(self, tag: str, name: str, around: bool = False, named: frozenset[str] = frozenset()):
        """``around`` says that the element never holds main text, ``named`` that its name hints at that."""
        self.tag, self.key, self.around, self.named, self.article = tag, f"{tag}.{name}", around, named, False
        self.children: list[Node] = []
        self.texts: list[str] = []
        self.slot = self.above = -1  # slots of the node and of the one that holds it


class Page(HTMLParser):
    """A page as a tree of its block elements, and its blocks of text in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", "")
        self.open: list[tuple[str, Node]] = [("html", self.root)]
        self.held = Counter(["html"])  # tags of ``open``
        self.parts: list[str] = []
        self.blocks: list[tuple[Node, str]] = []
        self.feed(html)
        self.close()
        self._end_block()
        self._place_parts()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            node = self.open[-1][1]
            node.texts.append(text)
            self.blocks.append((node, text))
        self.parts.clear()

    def _place_parts(self) -> None:
        """Decides which nodes lie around the main text, and which in an article.

        A name such as ``with-sidebar`` says nothing about an element that holds an article element or
        most of the page's text.
        """
        order = [self.root]
        for node in order:
            order += node.children
        size: dict[Node, int] = {}
        whole: set[Node] = set()
        for node in reversed(order):
            size[node] = sum(map(len, node.texts)) + sum(size[c] for c in node.children if c.tag not in UNREAD)
            if node.tag in ("article", "main") or any(c in whole for c in node.children):
                whole.add(node)
        most = size[self.root] / 2
        for node in order:
            wraps = node in whole or size[node] > most and not node.named & COMMENTS
            node.around |= bool(node.named) and not wraps or node.tag == "header" and not node.article
            node.article |= (node.tag in ("article", "main") or "main" in node.key.partition(".")[2].split()) and not node.around
            for child in node.children:
                child.around |= node.around
                child.article |= node.article

    def main_blocks(self) -> list[tuple[Node, str]]:
        """Blocks that can be main text: where articles are marked, only what is in them."""
        whole = any(node.article for node, _ in self.blocks)
        return [(node, text) for node, text in self.blocks if not node.around and (node.article or not whole)]

    def _push(self, tag: str, node: Node) -> None:
        self.open.append((tag, node))
        self.held[tag] += 1

    def _pop_to(self, at: int) -> None:
        self.held.subtract(tag for tag, _ in self.open[at:])
        del self.open[at:]

    def _last(self, tag: str) -> int:
        """Where the innermost open ``tag`` is; it has to be there."""
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            at -= 1
        return at

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID and tag != "hr":
            return
        given = dict(attrs)
        names = " ".join(given.get(a) or "" for a in ("class", "id", "role")).lower()
        hidden = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "").lower()
        named = AROUND.intersection(re.split(r"[^a-z]+", names)) if tag not in ("body", "html", "article", "main") else frozenset()
        if tag not in BLOCKS and tag not in UNREAD:
            if hidden or named:
                self._end_block()
                node = Node(tag, names, hidden, named)
                self.open[-1][1].children.append(node)
                self._push(tag, node)
            else:
                self._push(tag, self.open[-1][1])
            return
        self._end_block()
        if tag in BLOCKS and self.held["p"]:
            at = self._last("p")
            if not any(t in BLOCKS for t, _ in self.open[at + 1 :]):
                self._pop_to(at)
        if tag in CLOSED_BY_SAME and self.held[tag]:
            at = self._last(tag)
            if not any(t in CLOSED_BY_SAME[tag] for t, _ in self.open[at + 1 :]):
                self._pop_to(at)
        if tag == "hr":
            return
        node = Node(tag, names, hidden or tag in UNREAD, named)
        self.open[-1][1].children.append(node)
        self._push(tag, node)

    def handle_endtag(self, tag: str) -> None:
        if self.held[tag] and (at := self._last(tag)) > 0:
            inline = tag not in BLOCKS and tag not in UNREAD
            if inline and any(t in BLOCKS for t, _ in self.open[at + 1 :]):
                return
            if not (inline and self.open[at][1] is self.open[at - 1][1]):
                self._end_block()
            self._pop_to(at)
        elif tag in BLOCKS:
            self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections are comments in HTML, whatever they begin with."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """The largest set of node pairs that keeps ancestors and order, from the roots down.

    Nested calls wait on a list, so that pages may nest their elements as deeply as they like.
    """
    calls, result = [_match(a, b)], None
    while calls:
        try:
            calls.append(calls[-1].send(result))
            result = None
        except StopIteration as done:
            calls.pop()
            result = done.value
    return result


def _match(a: Node, b: Node) -> Generator[Generator, list[tuple[Node, Node]], list[tuple[Node, Node]]]:
    """Equal children at both ends match at once; only the middle needs dynamic programming."""
    pairs: list[tuple[Node, Node]] = []
    todo = [(a, b)] if a.key == b.key else []
    while todo:
        a, b = todo.pop()
        pairs.append((a, b))
        x, y = a.children, b.children
        low = end = 0
        while low < min(len(x), len(y)) and x[low].key == y[low].key:
            todo.append((x[low], y[low]))
            low += 1
        while end < min(len(x), len(y)) - low and x[-1 - end].key == y[-1 - end].key:
            todo.append((x[-1 - end], y[-1 - end]))
            end += 1
        x, y = x[low : len(x) - end], y[low : len(y) - end]
        if not {c.key for c in x} & {c.key for c in y}:
            continue
        best: list[list[tuple[Node, Node]]] = [[] for _ in range(len(y) + 1)]
        for left in x:
            now: list[list[tuple[Node, Node]]] = [[]]
            for k, right in enumerate(y):
                both = best[k] + (yield _match(left, right)) if left.key == right.key else []
                now.append(max(best[k + 1], now[k], both, key=len))
            best = now
        pairs += best[-1]
    return pairs


def without_copies(pages: list[Page]) -> list[Page]:
    """``pages`` without those that share nearly all of their text with an earlier one."""
    kept: list[Page] = []
    holders: dict[str, list[int]] = defaultdict(list)
    texts: list[set[str]] = []
    for page in pages:
        own = {text for _, text in page.main_blocks()}
        size = sum(map(len, own))
        # A copy has at least one of the longest blocks in common with its original.
        longest = sorted(own, key=len, reverse=True)[:3]
        near = {k for text in longest for k in holders[text]}
        if size and any(sum(len(t) for t in own & texts[k]) >= SHARE_COPIED * max(size, sum(map(len, texts[k]))) for k in near):
            continue
        for text in longest:
            holders[text].append(len(kept))
        kept.append(page)
        texts.append(own)
    return kept


class Wrapper:
    """The aligned nodes of several pages, and the texts that each of them holds."""

    def __init__(self, pages: list[Page]):
        self.texts: dict[int, Counter] = defaultdict(Counter)
        self.below: dict[int, Counter] = defaultdict(Counter)
        self.pages: Counter = Counter()
        if not pages:
            return
        frame, slots = max(pages, key=lambda p: len(p.blocks)).root, 0
        nodes = [frame]
        while nodes:
            node = nodes.pop()
            node.slot, slots = slots, slots + 1
            nodes += node.children
        voters = set(map(id, without_copies(pages)))
        for page in pages:
            for ours, theirs in match_trees(frame, page.root):
                theirs.slot = ours.slot
                for child in theirs.children:
                    child.above = ours.slot
                if id(page) not in voters:
                    continue
                if theirs.texts:
                    self.texts[ours.slot]["\n".join(theirs.texts)] += 1
                if held := {(c.key, "\n".join(c.texts)) for c in theirs.children if c.texts}:
                    self.below[ours.slot].update(held)
                    self.pages[ours.slot] += 1
        self.constant = self._template()
        self.repeated = {
            (slot, *held) for slot, n in self.pages.items() if n >= FEWEST_PAGES for held, k in self.below[slot].items() if k >= SHARE_CONSTANT * n
        }

    def _template(self) -> set[int]:
        """Slots whose text is the same on nearly all pages that have it."""
        sums = {slot: (sum(c.values()), max(c.values())) for slot, c in self.texts.items()}
        return {slot for slot, (n, most) in sums.items() if n >= FEWEST_PAGES and most >= SHARE_CONSTANT * n}

    def is_template(self, node: Node) -> bool:
        return node.slot in self.constant or (node.above, node.key, "\n".join(node.texts)) in self.repeated


def main_texts(htmls: list[str]) -> list[str]:
    """The main text of each page of one host."""
    # Copies of a page say nothing about what different pages share.
    pages = {html: Page(html) for html in dict.fromkeys(htmls)}
    wrapper = Wrapper(list(pages.values()))
    out = {}
    for html, page in pages.items():
        out[html] = "\n\n".join(text for node, text in page.main_blocks() if not wrapper.is_template(node))
    return [out[html] for html in htmls]


def _extract(table: pa.Table) -> pa.Table:
    texts = main_texts([h or "" for h in table.column("html").to_pylist()])
    return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space in a block becomes one space, and blocks are joined
    by an empty line. A null or empty page, and one without any main text, gives an empty text. Pages
    whose url is null or names no host are aligned with each other. On hosts with few pages no text
    counts as template. Repeated rows give equal texts, and near copies of a page keep their text. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html").withColumn("host", host)
    large = pages.groupBy("host").agg(F.ceil(F.count("*") / PART_PAGES).alias("parts")).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("page_id"), F.col("parts")), F.lit(0))
    kind = dict(pages.dtypes)["page_id"]
    return (
        # Once written, the table of large hosts has a known size, by which Spark picks the join.
        pages.join(staged(large, "large-hosts"), "host", "left")
        # One key of both, so that the parts of a host go to different tasks even after a join by host.
        .select("page_id", "url", "html", F.struct("host", part.alias("part")).alias("group"))
        .groupBy("group")
        .applyInArrow(_extract, f"page_id {kind}, url string, text string")
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
