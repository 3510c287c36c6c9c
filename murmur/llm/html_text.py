"""Main text of web pages by boosted trees over the nodes of a page.

A page is read into a tree of block elements.  Gradient-boosted trees judge each
node by its tag, the words in its attributes, its depth, how dense its text is,
how much of it are links, and how it compares with its siblings.  A node is
taken only with all of its ancestors: whether a branch is worth taking is the sum
of its nodes' odds, counted from the leaves up, so choices never contradict.

Pages aren't labelled.  The trees learn from pages that mark their parts
themselves, by elements such as ``article`` and ``nav`` or by telling names.  Each of
these is learned twice, the second time without its names, so that structure
and density decide on pages that name nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An unclosed tag, comment or quoted value ends with the page, so each character is read once.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)""", re.DOTALL
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Elements whose text is never shown as part of the page.
UNSEEN = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
#: Kinds of block elements; the place in this list is a feature.
KINDS = [
    ["html", "body"], ["article", "main"], ["section", "div", "details", "dialog", "hgroup"], ["p", "blockquote", "pre", "figure", "figcaption", "address"],
    HEADINGS, ["ul", "ol", "dl", "menu"], ["li", "dt", "dd"], ["table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"],
    ["nav"], ["header"], ["footer"], ["aside"], ["form", "fieldset", "select", "option", "button", "label", "legend"], ["head"],
]
_KIND = {tag: k for k, tags in enumerate(KINDS) for tag in tags}
#: Kinds that tell what part of a page a node is.
_TELLING = [_KIND[tag] for tag in ("article", "nav", "header", "footer", "aside", "form")]
#: An opening tag of a group ends an open element of the same group.
_ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option", "p": "p"}
_ENDS_P = set(_KIND) - {"option", "select", "button", "label", "legend", "td", "th", "tr", "caption", "thead", "tbody", "tfoot"}
#: Words in class, id and role that name parts around an article, and the article itself.
AROUND = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs captcha comment comments complementary consent contentinfo cookie cookies disclaimer "
    "footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo related respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
INSIDE = set("article body content entry main post story text".split())
_AROUND_TAGS = {"nav", "footer", "aside", "form", "head", "select", "button"}
_ARTICLE_TAGS = {"article", "main"}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    around: bool
    inside: bool
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    children: list[int] = field(default_factory=list)


def read_page(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements of a page and its blocks of text, each with the node that holds it."""
    nodes = [Node("html", -1, 0, False, False)]
    open_tags: list[tuple[str, int]] = [("html", 0)]  # every open element, with its nearest block element
    places = defaultdict(list, {"html": [0]})  # where each kind of element is open
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    links = at = 0

    def flush() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                node = nodes[open_tags[-1][1]]
                node.chars += len(words)
                node.stops += sum(map(words.count, ".,;:!?"))
                blocks.append((open_tags[-1][1], words))

    def open_element(tag: str, node: int) -> None:
        places[tag].append(len(open_tags))
        open_tags.append((tag, node))

    def close(tags: str, until: set[str]) -> None:
        """Close the nearest open element of these, unless one of `until` lies between."""
        nearest = max((places[tag][-1] for tag in tags.split() if places[tag]), default=0)
        if nearest and nearest > max((places[tag][-1] for tag in until if places[tag]), default=0):
            flush()
            for tag, _ in open_tags[nearest:]:
                places[tag].pop()
            del open_tags[nearest:]

    while at < len(page):
        found = _TAG.search(page, at)
        piece = page[at : found.start()] if found else page[at:]
        if piece:
            text.append(piece)
            if links:
                nodes[open_tags[-1][1]].link_chars += len(piece)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            links -= tag == "a" and links > 0
            close(tag, {"table"} if tag in _ENDS else set())
            continue
        if tag in UNSEEN:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            text.append(" ")
            continue
        if tag in _ENDS_P:
            close("p", {"table", "button"})
        if tag in _ENDS:
            close(_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        links += tag == "a"
        if tag in _KIND:
            flush()
            words = {w for name in _NAMES.findall(found[3]) for w in _WORD.findall(name.lower())} if found[3] else ()
            parent = open_tags[-1][1]
            nodes[parent].children.append(len(nodes))
            nodes.append(Node(tag, parent, nodes[parent].depth + 1, not AROUND.isdisjoint(words), not INSIDE.isdisjoint(words)))
            open_element(tag, len(nodes) - 1)
        else:
            open_element(tag, open_tags[-1][1])
    flush()
    return nodes, blocks


def node_features(nodes: list[Node], named: bool = True) -> np.ndarray:
    """One row of features for each node; unless `named`, as if the page named none of its parts."""
    n = len(nodes)
    chars, links, stops, size = (np.array(x, float) for x in zip(*((d.chars, d.link_chars, d.stops, 1) for d in nodes), strict=True))
    own = chars.copy()
    for k in range(n - 1, 0, -1):  # children come after their parents
        up = nodes[k].parent
        for column in (chars, links, stops, size):
            column[up] += column[k]
    parent = np.array([max(d.parent, 0) for d in nodes])
    siblings = np.array([len(nodes[p].children) for p in parent], float)
    tags = Counter((d.parent, d.tag) for d in nodes)
    alike = np.array([tags[d.parent, d.tag] for d in nodes], float)
    # What holds a node says as much about it as its own name.
    held = np.zeros((n, 2))
    for k, node in enumerate(nodes[1:], 1):
        up = nodes[node.parent]
        held[k] = max(held[node.parent, 0], up.around or up.tag in _AROUND_TAGS), max(held[node.parent, 1], up.inside or up.tag in _ARTICLE_TAGS)
    kind = np.array([_KIND[d.tag] for d in nodes], float)
    named_around, named_inside = np.array([(d.around, d.inside) for d in nodes], float).T
    if not named:
        held, named_around, named_inside = held * 0, named_around * 0, named_inside * 0
        kind[np.isin(kind, _TELLING)] = _KIND["div"]
    return np.stack(
        [
            held[:, 0], held[:, 1], kind, named_around, named_inside,
            np.array([d.depth for d in nodes], float), np.log1p(chars), np.log1p(chars / size), np.log1p(own), links / np.maximum(chars, 1),
            stops / np.maximum(chars, 1), chars / max(chars[0], 1), chars / np.maximum(chars[parent], 1), siblings, alike / np.maximum(siblings, 1), np.arange(n) / n,
        ],
        axis=1,
    )


def marked_parts(nodes: list[Node]) -> np.ndarray:
    """What a page says of its own parts: 1 for nodes of the article, 0 for those of parts around it, else -1."""
    marks = np.full(len(nodes), -1)
    state = [0] * len(nodes)  # 1: inside an article, 2: inside something around it
    for k, node in enumerate(nodes):
        up = state[node.parent] if k else 0
        if up == 2:
            state[k], marks[k] = 2, 0
        elif node.tag in _AROUND_TAGS or (node.around and node.tag != "body") or (node.tag == "header" and up == 0):
            state[k], marks[k] = 2, 0
        elif up == 1 or node.tag in _ARTICLE_TAGS:
            state[k], marks[k] = 1, 1
    return marks


@dataclass
class BoostedTrees:
    """Trees of equal depth: features and thresholds of their inner nodes in breadth-first order, and leaf values."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(leaves)))):
                at = 2 * at + 1 + (rows[every, features[at]] > thresholds[at])
            total += leaves[at - len(features)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit boosted trees to labels 0 and 1 by logistic loss, splitting at quantiles."""
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    total = np.full(len(rows), np.log(share / (1 - share)))
    model = BoostedTrees(float(total[0]), *(np.zeros((trees, k), t) for k, t in ((2**depth - 1, np.int64), (2**depth - 1, float), (2**depth, float))))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        at = np.zeros(len(rows), np.int64)
        for inner in range(2**depth - 1):
            here = np.flatnonzero(at == inner)
            best = (0.0, 0, np.inf)
            all_g, all_h = slope[here].sum(), curve[here].sum()
            for f, c in enumerate(cuts):
                if not len(c) or not len(here):
                    continue
                g = np.cumsum(np.bincount(binned[here, f], slope[here], len(c) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[here, f], curve[here], len(c) + 1))[:-1]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                top = int(gain.argmax())
                if gain[top] > best[0] + 1e-9:
                    best = (float(gain[top]), f, float(c[top]))
            model.features[t, inner], model.thresholds[t, inner] = best[1:]
            at[here] = 2 * inner + 1 + (rows[here, best[1]] > best[2])
        leaf = at - (2**depth - 1)
        model.leaves[t] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + 1)
        total += model.leaves[t][leaf]
    return model


def choose_nodes(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """Nodes to take: a branch is taken if its own odds and those of its worthwhile branches add up to more than nothing."""
    worth = log_odds * (1 + np.log1p([d.chars for d in nodes]))
    for k in range(len(nodes) - 1, 0, -1):
        if worth[k] > 0:
            worth[nodes[k].parent] += worth[k]
    taken = [True] * len(nodes)
    for k in range(1, len(nodes)):
        taken[k] = taken[nodes[k].parent] and bool(worth[k] > 0)
    return taken


def learn_main_text(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", sample_pages: int = 2_000) -> BoostedTrees:
    """Fit the trees to pages that mark their parts; at most about `sample_pages` are read, chosen by a hash of the id."""
    rows = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).cast("string").alias("html"), F.xxhash64(id_col).alias("draw"))
    n = rows.count()
    chosen = rows.where(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * sample_pages / max(n, 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0):
                nodes, _ = read_page(page.as_py())
                marks = marked_parts(nodes)
                known = marks >= 0
                for named in (True, False):
                    features = pa.array(list(node_features(nodes, named)[known]), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([pa.array(marks[known], pa.int32()), features], ["label", "features"])

    found = chosen.mapInArrow(read, "label int, features array<double>").toArrow()
    width = node_features([Node("html", -1, 0, False, False)]).shape[1]
    if not found.num_rows:  # nothing to learn from: every node is as likely as not, slightly in favour
        return BoostedTrees(0.1, np.zeros((0, 7), np.int64), np.zeros((0, 7)), np.zeros((0, 8)))
    rows_ = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return fit_trees(rows_, found["label"].to_numpy().astype(float))


def extract_text(pages: DataFrame, model: BoostedTrees, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Page id and main `text` of every row: blocks in page order, parted by an empty line.

    White space within a block is one space and character references are
    decoded.  Null and empty pages, and pages without an article, give an empty text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                part = batch.slice(lo, 200)
                read = [read_page(page.as_py() or "") for page in part.column(1)]
                odds = model.log_odds(np.concatenate([node_features(nodes) for nodes, _ in read]))
                texts, at = [], 0
                for nodes, blocks in read:
                    taken = choose_nodes(nodes, odds[at : at + len(nodes)])
                    at += len(nodes)
                    texts.append("\n\n".join(text for node, text in blocks if taken[node]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, text string").withColumnRenamed("id", id_col)
