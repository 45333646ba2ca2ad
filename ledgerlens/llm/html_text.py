"""Extract the main text of web pages: boosted trees judge DOM nodes, and a decoder makes their choices agree.

A node is described by its own and its ancestors' tag and attribute words, by
the text, links and tags in its subtree, and by its depth and siblings. The
trees give each node a probability of being part of the article. The decoder
then finds the likeliest reading of the whole page in which an article may
start inside other content and boilerplate inside an article, but nothing
below boilerplate is article text again.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import work_dir

# Words in tag names, classes, ids and roles, by what they say about a node.
ATTRIBUTE_WORDS = {
    "article": "article main content post entry story body text prose",
    "navigation": "nav navigation menu navbar breadcrumb breadcrumbs pagination pager tabs toc",
    "footer": "footer foot copyright legal bottom colophon",
    "header": "header masthead banner topbar logo branding",
    "sidebar": "aside sidebar side widget related recommended trending popular rail complementary",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "notice": "notice cookie cookies consent gdpr alert popup modal newsletter subscribe dialog",
    "form": "form input button select textarea label fieldset search login signup option",
    "comments": "comment comments discussion replies reply respond disqus",
    "share": "share social sharing follow",
}
_KINDS = {word: i for i, words in enumerate(ATTRIBUTE_WORDS.values()) for word in words.split()}
_BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Formulas are text, but the source that an annotation repeats is not shown.
_HIDDEN = frozenset(
    "annotation annotation-xml button head iframe label legend noscript object script select style svg template title canvas audio"
    " video textarea".split()
)
# Anything else, and text, ends an open head and begins the body, whose tags may be left out.
_IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag closes an open element of these kinds, unless one of the outer kinds lies between.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Any block does so with a paragraph.
_PARAGRAPH = ({"p"}, set("article aside div form li main section table td th blockquote button".split()))
# What it costs, in log-odds, to begin or to leave an article, and the most that one node can say.
_TURN, _MOST = 2.0, 4.0
_PAGES_AT_ONCE = 64
# The texts of each training page are laid out so often.
_LAYOUTS_EACH = 4


@dataclass(eq=False)
class Node:
    """A DOM element. ``texts`` are the places in the page's list of text blocks that it holds directly."""

    tag: str
    kinds: int  # a bit for each kind of ``ATTRIBUTE_WORDS``
    parent: Node | None
    place: int  # in page order
    hidden: bool = False
    kept: bool | None = None  # given in training pages only
    children: list[Node] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)


@lru_cache(maxsize=1 << 14)
def _kinds(names: str) -> int:
    """The kinds that the words of a tag and its attributes name."""
    kinds = {_KINDS[word] for word in re.split(r"[^a-z]+", names.lower()) if word in _KINDS}
    return sum(1 << kind for kind in kinds)


class _Page(HTMLParser):
    """All elements in page order, and the text of each block with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", 0, None, 0)
        self.nodes = [self.root]
        self.open = [self.root]
        self.blocks: list[list[str]] = []
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("html", "body") and len(self.open) == 1 and tag == "html":
            return
        if tag not in _IN_HEAD:
            self._end_head(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCKS:
            self.fresh = True
            self._close(*_PARAGRAPH)
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        values = {name: value or "" for name, value in attributes}
        names = " ".join([tag, *(values.get(x, "") for x in ("class", "id", "role"))])
        parent = self.open[-1]
        node = Node(tag, _kinds(names), parent, len(self.nodes), parent.hidden or tag in _HIDDEN)
        if "data-kept" in values:
            node.kept = values["data-kept"] == "1"
        parent.children.append(node)
        self.nodes.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.fresh = True
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if (len(self.open) == 1 or self.open[-1].tag == "head") and data.strip():
            self._end_head()
        if self.open[-1].hidden:
            return
        if self.fresh:
            if not data.strip():
                return
            self.open[-1].texts.append(len(self.blocks))
            self.blocks.append([])
            self.fresh = False
        self.blocks[-1].append(data)

    def _end_head(self, tag: str = "") -> None:
        if self.open[-1].tag == "head":
            self.open.pop()
        if len(self.open) == 1 and tag != "body":
            self.handle_starttag("body", [])

    def _close(self, kinds: set[str], outer: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in kinds:
                del self.open[i:]
                return
            if self.open[i].tag in outer:
                return


def _features(page: _Page) -> np.ndarray:
    """One row of numbers for each node."""
    n = len(page.nodes)
    above = [0] * n
    rest = []  # depth, place among siblings, siblings, text, linked text, tags, paragraphs, place in page
    for i, node in enumerate(page.nodes):
        text = sum(len(piece) for b in node.texts for piece in page.blocks[b])
        up = node.parent
        linked = text if node.tag == "a" or up and up.tag == "a" else 0
        if up:
            above[i] = above[up.place] | up.kinds
        rest.append([rest[up.place][0] + 1 if up else 0, 0, len(up.children) if up else 0, text, linked, node.tag in _BLOCKS, node.tag == "p", i / n])
    for node in page.nodes:
        for place, child in enumerate(node.children):
            rest[child.place][1] = place
    for node in reversed(page.nodes[1:]):
        own, total = rest[node.place], rest[node.parent.place]
        for column in range(3, 7):
            total[column] += own[column]
    bits = np.arange(len(ATTRIBUTE_WORDS))
    own, above = ((np.array(kinds)[:, None] >> bits & 1).astype(float) for kinds in ([node.kinds for node in page.nodes], above))
    rest = np.array(rest, float)
    text = np.maximum(rest[:, 3], 1)
    shares = np.stack([rest[:, 4] / text, np.log1p(rest[:, 3] / np.maximum(rest[:, 5], 1))], axis=1)
    rest[:, 3:7] = np.log1p(rest[:, 3:7])
    return np.hstack([own, above, rest, shares])


def _is_block(page: _Page) -> np.ndarray:
    """Inline elements go with the block around them, so only blocks are judged."""
    return np.array([node.tag in _BLOCKS for node in page.nodes])


@dataclass(frozen=True)
class NodeModel:
    """Boosted regression trees as arrays: for each tree the feature, limit, children and value of its nodes."""

    trees: list[tuple[np.ndarray, ...]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, limit, left, right, value in self.trees:
            at = np.zeros(len(features), int)
            while (inner := feature[at] >= 0).any():
                below = features[rows, feature[at]] <= limit[at]
                at = np.where(inner, np.where(below, left[at], right[at]), at)
            total += value[at]
        return 2 * total


def train_node_model(
    pages: DataFrame, html_column: str = "html", max_pages: int = 400, seed: int = 1, documents: DataFrame | None = None
) -> NodeModel:
    """Fit boosted trees on pages whose article is marked up as such.

    Up to ``max_pages`` pages with an ``<article>`` or ``<main>`` element give
    the texts. Each is laid out anew with varied tags, classes and
    boilerplate around and inside the article, so the model does not depend on the layout of one site.
    If no page has text in such an element, the column ``text`` of ``documents`` gives the texts, a
    paragraph a line. An empty table of pages needs no model and gets one without trees.
    """
    if pages.isEmpty():
        return NodeModel([])
    marked = pages.where(F.col(html_column).rlike("(?i)<(article|main)[ >]")).select(F.col(html_column).alias("html"))
    spark = pages.sparkSession

    def described(texts: DataFrame, read: Callable[[str], list[str]]) -> DataFrame:
        sample = texts.toDF("source").orderBy(F.xxhash64("source"), "source").limit(max_pages)
        nodes = sample.coalesce(1).mapInArrow(_training_nodes(seed, read), "label double, features array<double>")
        return nodes.select("label", array_to_vector("features").alias("features")).persist()

    rows = described(marked, lambda html: _article_texts(_Page(html)))
    try:
        if rows.isEmpty() and documents is not None:
            rows.unpersist()
            rows = described(documents.select(F.col("text").cast("string")).where(r"text RLIKE '\\S'"), _paragraphs)
        if rows.isEmpty():
            raise ValueError("neither pages with <article> or <main> nor documents have text to learn from")
        model = GBTClassifier(maxIter=30, maxDepth=6, stepSize=0.3, seed=seed).fit(rows)
    finally:
        rows.unpersist()
    # A saved model is the public form of its trees.
    path = work_dir(spark, "node-model")
    model.save(path)
    saved = spark.read.parquet(f"{path}/data")
    if "nodeData" in saved.columns:
        saved = saved.select("treeID", "nodeData.*")
    found = saved.select("treeID", "id", "prediction", "leftChild", "rightChild", "split").collect()
    trees = []
    for tree, weight in enumerate(model.treeWeights):
        own = sorted((x for x in found if x.treeID == tree), key=lambda x: x.id)
        limits = [x.split.leftCategoriesOrThreshold[0] if x.leftChild >= 0 else 0.0 for x in own]
        columns = (
            np.array([x.split.featureIndex if x.leftChild >= 0 else -1 for x in own]),
            np.array(limits),
            np.array([x.leftChild for x in own]),
            np.array([x.rightChild for x in own]),
            np.array([x.prediction * weight for x in own]),
        )
        trees.append(columns)
    return NodeModel(trees)


def _training_nodes(seed: int, read: Callable[[str], list[str]]):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = random.Random(seed)
        spare = ["All rights reserved", "Read more", "Sign in to continue"]
        for batch in batches:
            for source in batch.column("source").to_pylist():
                texts = read(source)
                if not any(texts):
                    continue
                for _ in range(_LAYOUTS_EACH):
                    page = _Page(_laid_out(texts, spare, draw))
                    labels = []
                    for node in page.nodes:
                        while node.kept is None and node.parent:
                            node = node.parent
                        labels.append(float(bool(node.kept)))
                    blocks = _is_block(page)
                    columns = [pa.array(np.array(labels)[blocks]), pa.array(list(_features(page)[blocks]), pa.list_(pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["label", "features"])
                spare = (spare + [t[:200] for t in texts])[-50:]

    return describe


def _paragraphs(text: str) -> list[str]:
    return [" ".join(line.split()) for line in text.split("\n") if line.strip()]


def _article_texts(page: _Page) -> list[str]:
    out = []
    for node in page.nodes:
        up = node
        while up and up.tag not in ("article", "main"):
            up = up.parent
        out += [" ".join("".join(page.blocks[b]).split()) for b in node.texts] if up else []
    return out


def _laid_out(texts: list[str], spare: list[str], draw: random.Random) -> str:
    """A page with these article texts, in a layout drawn at random; ``data-kept`` marks article and boilerplate."""
    escape = lambda text: text.replace("&", "&amp;").replace("<", "&lt;")
    some = lambda: escape(draw.choice(spare))
    words = {kind: value.split() for kind, value in ATTRIBUTE_WORDS.items()}

    def boilerplate(kind: str) -> str:
        tags = {"navigation": "nav", "footer": "footer", "header": "header", "sidebar": "aside", "form": "form"}
        plain = draw.random() < 0.5 or kind not in tags
        mark = f'class="{draw.choice(words[kind])}-{draw.choice(["box", "list", "inner", "x"])}"' if plain or draw.random() < 0.5 else ""
        tag = draw.choice(["div", "section"]) if plain else tags[kind]
        links = [f'<a href="/">{some()[:30]}</a>' for _ in range(draw.randint(1, 6))]
        inner = {
            "navigation": "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>",
            "form": f"<label>{some()[:20]}</label><input><button>{some()[:12]}</button>",
            "comments": "".join(f"<div><b>{some()[:12]}</b><p>{some()}</p></div>" for _ in range(draw.randint(1, 5))),
        }.get(kind, draw.choice([f"<p>{some()}</p>", some(), f"<h3>{some()[:30]}</h3><ul><li>{links[0]}</li></ul>"]))
        return f'<{tag} {mark} data-kept="0">{inner}</{tag}>'

    def several(kinds: list[str], most: int) -> str:
        return "".join(boilerplate(draw.choice(kinds)) for _ in range(draw.randint(0, most)))

    body = []
    if draw.random() < 0.35:
        texts = texts[: draw.randint(1, 3)]  # a short article is no boilerplate
    for i, text in enumerate(texts):
        tag = draw.choice(["h1", "h2", "p"]) if i == 0 else draw.choice(["p"] * 12 + ["h2", "blockquote", "li", "div", "pre"])
        part = draw.randint(0, len(text)) if draw.random() < 0.3 else 0
        inline = draw.choice(["b", "a", "i", "em"])
        marked = f"<{inline}>{escape(text[:part])}</{inline}>" if part else ""
        block = f"<{tag}>{marked}{escape(text[part:])}</{tag}>"
        body.append(_arranged(text, block, escape, draw) if draw.random() < 0.15 else block)
        if draw.random() < 0.08:
            body.append(boilerplate(draw.choice(["advert", "share", "sidebar", "notice", "form"])))
    inside = several(["comments", "share", "form"], 1) if draw.random() < 0.4 else ""
    told = [f'<{t} class="{w}"' for t in ("div", "section") for w in words["article"]]
    holder = draw.choice(draw.choice([["<article", "<main"], told]))
    article = f'{holder} data-kept="1">{"".join(body)}{inside}</{holder.split()[0][1:]}>'
    wrap = draw.choice(["%s", '<div class="page">%s</div>', '<div id="wrapper"><div>%s</div></div>', "<main>%s</main>"])
    before = several(["navigation", "header", "advert", "notice", "sidebar"], 4)
    after = several(["sidebar", "comments", "advert", "form", "notice", "share"], 4) + several(["footer"], 1)
    near = draw.random() < 0.5
    middle = wrap % (before + article + after) if near else before + wrap % article + after
    return f'<html><head><title>x</title></head><body data-kept="0">{middle}</body></html>'


def _unknown_word(draw: random.Random) -> str:
    """A name that says nothing about its element."""
    return "".join(draw.choice("bcdfgklmnrstvz") + draw.choice("aeiou") for _ in range(draw.randint(2, 4)))


def _arranged(text: str, block: str, escape: Callable[[str], str], draw: random.Random) -> str:
    """A part of an article as a list, a table, a figure, or a block inside a section or header."""
    words = text.split(" ")
    size = draw.randint(1, 12)
    cells = [escape(" ".join(words[i : i + size])) for i in range(0, min(len(words), 12 * size), size)]
    name = draw.choice(["", "", f' class="{_unknown_word(draw)}"'])
    level = draw.choice("123")
    heading = f"<h{level}>{cells[0]}</h{level}>"
    columns = draw.randint(1, 4)
    rows = ["".join(f"<td>{x}</td>" for x in cells[i : i + columns]) for i in range(0, len(cells), columns)]
    items = "".join(f"<li>{draw.choice(['%s', '%s', '<a href=/>%s</a>', '<p>%s</p>']) % x}</li>" for x in cells)
    return draw.choice(
        [
            f"<ul{name}>{items}</ul>",
            f"<ol{name}>{items}</ol>",
            f"<table{name}><tr>{'</tr><tr>'.join(rows)}</tr></table>",
            f"<figure{name}><img><figcaption>{cells[0]}</figcaption></figure>",
            f"<section{name}>{heading}{block}</section>",
            f"<div{name}>{block}</div>",
            f"<header{name}>{heading}</header>{block}",
        ]
    )


def main_text(html: str, model: NodeModel) -> str:
    """The article text of one page: its blocks, each on a line of its own."""
    return _main_texts([html], model)[0]


def _main_texts(pages: list[str], model: NodeModel) -> list[str]:
    """The trees judge the nodes of all these pages at once."""
    read = [_Page(html) for html in pages]
    odds = model.log_odds(np.concatenate([_features(page) for page in read]))
    cuts = np.cumsum([len(page.nodes) for page in read])[:-1]
    return [_decoded(page, own) for page, own in zip(read, np.split(odds, cuts))]


def _decoded(page: _Page, odds: np.ndarray) -> str:
    """The text of the nodes that belong to the article in the likeliest reading of the page."""
    odds = (np.clip(odds, -_MOST, _MOST) * _is_block(page)).tolist()
    # Best score of each subtree when its root lies before (0), in (1) or behind (2) an article.
    best = [[0.0, own, 0.0] for own in odds]
    chosen = [None] * len(odds)  # the state that a child takes under each state of its parent
    for node in reversed(page.nodes):
        before, inside, behind = best[node.place]
        first = max((before, 0), (inside - _TURN, -1), (behind - _TURN, -2))
        second = max((inside, -1), (behind - _TURN, -2))
        chosen[node.place] = (-first[1], -second[1], 2)
        if node.parent:
            total = best[node.parent.place]
            total[0] += first[0]
            total[1] += second[0]
            total[2] += behind
    states, kept = [], []
    for node in page.nodes:
        states.append(chosen[node.place][states[node.parent.place] if node.parent else 0])
        kept += node.texts if states[-1] == 1 else []
    return "\n".join(" ".join("".join(page.blocks[b]).split()) for b in sorted(kept))


def extract_text(
    pages: DataFrame, model: NodeModel, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Replace each page's html by ``text``, its article's text.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by a line feed. Null or empty html, and pages
    without an article, give an empty text. All other columns and rows stay as they are.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_column)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, _PAGES_AT_ONCE):
                part = batch.slice(begin, _PAGES_AT_ONCE)
                texts = _main_texts([html or "" for html in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column("others"), pa.array(texts, pa.string())], names=["others", "text"])

    rows = pages.select(F.struct(*kept, F.lit(0).alias("_")).alias("others"), F.col(html_column).cast("string").alias("html"))
    schema = T.StructType([rows.schema["others"], T.StructField("text", T.StringType())])
    read = rows.mapInArrow(extract, schema)
    return read.select(*[F.col(f"others.{c}").alias(c) for c in kept], F.col("text").alias(text_column))
