"""Main text of web pages by a tree-structured graphical model.

Every block of a page is a node with a hidden state: it frames the page, holds
main text, or holds something else.  A block's state depends on that of the
block around it and shows in its tag, the words of its class, id and role if it
has any, and whether most of its text is links.  Both dependencies are counted on
labelled pages; blocks that look alike within the same block share one state.  Sum-product messages up and down the tree give each block's
exact probability of holding main text, from all evidence on the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from relaywatch.llm.page_examples import PAGES

FRAME, MAIN, OTHER = range(3)
_STATES = {None: FRAME, "main": MAIN, "other": OTHER}
#: Pages whose trees are solved together.
PART = 512

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?/][^>]*+>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LABEL = re.compile(r'\blabel="(\w+)"')
_PAGE = re.compile(r"<(?:html|body)\b", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_NO_TEXT = set("script style noscript template svg iframe".split())
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that end when one of their kind starts, unless the second element is in between.
_ENDS_BEFORE = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select")}
_ENDS_BEFORE |= {"tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}


@dataclass
class Tree:
    """Blocks of one page in page order, and its texts with the block and the line they stand in."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    signs: list[list[str]] = field(default_factory=lambda: [[]])
    labels: list[int] = field(default_factory=lambda: [FRAME])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse(html: str) -> Tree:
    """The block tree of a page with alike blocks merged."""
    return _merged(parse_all(html))


def parse_all(html: str) -> Tree:
    """The block tree of a page; missing, unclosed and stray tags are put right as browsers roughly do."""
    if not _PAGE.search(html):
        html = f"<body>{html}"
    tree = Tree()
    open_tags: list[tuple[str, int]] = [("", 0)]  # and the block each belongs to
    opened = Counter()
    size, linked = [0], [0]
    line = at = 0

    def close(names: str, inside: str = "") -> None:
        """End the innermost open element of ``names``, unless one of ``inside`` is open within it."""
        wanted, stops = names.split(), inside.split()
        if any(opened[name] for name in wanted):
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k][0] in stops:
                    return
                if open_tags[k][0] in wanted:
                    opened.subtract(name for name, _ in open_tags[k:])
                    del open_tags[k:]
                    return

    def read(text: str) -> None:
        if text:
            block = open_tags[-1][1]
            tree.texts.append((block, line, unescape(text) if "&" in text else text))
            size[block] += len(text)
            linked[block] += len(text) if opened["a"] > 0 else 0
            if not text.isspace() and "own text" not in tree.signs[block]:
                tree.signs[block].append("own text")  # which a frame does not have

    while found := _MARKUP.search(html, at):
        read(html[at : found.start()])
        at = found.end()
        end, tag, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            line += 1
        if tag == "br":
            read(" ")
        elif end:
            close(tag)
        elif tag in _NO_TEXT:
            ending = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = ending.end() if ending else len(html)
        elif tag not in _VOID:
            if tag not in _INLINE:
                close("p", "button table")
            if tag in _ENDS_BEFORE:
                close(*_ENDS_BEFORE[tag])
            block = open_tags[-1][1]
            names = " ".join(_NAMES.findall(rest)).lower() if "=" in rest else ""
            if tag not in _INLINE or names:
                label = _LABEL.search(rest)
                tree.parents.append(block)
                tree.depths.append(tree.depths[block] + 1)
                tree.labels.append(_STATES[label[1]] if label and label[1] in _STATES else tree.labels[block])
                words = set(re.findall(r"[^\W\d_]+", names))
                tree.signs.append([f"<{tag} named>" if words else f"<{tag}>", *words])
                size.append(0)
                linked.append(0)
                block = len(tree.parents) - 1
            open_tags.append((tag, block))
            opened[tag] += 1
    read(html[at:])
    for block in range(len(size) - 1, 0, -1):
        if size[block]:
            tree.signs[block].append(tree.signs[block][0] + (" links" if 2 * linked[block] > size[block] else " text"))
        size[tree.parents[block]] += size[block]
        linked[tree.parents[block]] += linked[block]
    return tree


def _merged(tree: Tree) -> Tree:
    """The tree with blocks that look alike, insides included, as one under the same outer block.

    The paragraphs of an article are one piece of evidence, however many there are.
    """
    looks: dict[tuple, int] = {}
    inside: list[set[int]] = [set() for _ in tree.parents]
    look = [0] * len(tree.parents)
    for block in range(len(tree.parents) - 1, -1, -1):
        seen = (tree.labels[block], frozenset(tree.signs[block]), frozenset(inside[block]))
        look[block] = looks.setdefault(seen, len(looks))
        if block:
            inside[tree.parents[block]].add(look[block])
    merged, places, new = Tree(), {}, [0] * len(tree.parents)
    for block in range(1, len(tree.parents)):
        outer = new[tree.parents[block]]
        new[block] = places.setdefault((outer, look[block]), len(merged.parents))
        if new[block] == len(merged.parents):
            merged.parents.append(outer)
            merged.depths.append(tree.depths[block])
            merged.labels.append(tree.labels[block])
            merged.signs.append(tree.signs[block])
    merged.texts = [(new[block], line, text) for block, line, text in tree.texts]
    return merged


@dataclass(frozen=True)
class PageModel:
    """Log-probabilities: ``within[outer, inner]`` of states, ``shown[sign][state]`` of signs."""

    within: np.ndarray
    shown: dict[str, np.ndarray]

    def main_chances(self, trees: list[Tree]) -> np.ndarray:
        """Probability of holding main text for all blocks of all trees, one after another."""
        starts = np.cumsum([0, *(len(tree.parents) for tree in trees)])
        parents = np.concatenate([np.array(tree.parents) + start for tree, start in zip(trees, starts)])
        depths = np.concatenate([tree.depths for tree in trees])
        belief = np.zeros((len(parents), 3))
        nothing = np.zeros(3)
        for at, signs in enumerate(signs for tree in trees for signs in tree.signs):
            for sign in signs:
                belief[at] += self.shown.get(sign, nothing)
        belief[starts[:-1]] = [0, -np.inf, -np.inf]  # the page itself is a frame
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])
        upward = np.zeros_like(belief)
        for level in reversed(levels[1:]):
            upward[level] = np.logaddexp.reduce(self.within + belief[level][:, None, :], axis=2)
            np.add.at(belief, parents[level], upward[level])
        for level in levels[1:]:
            outer = belief[parents[level]] - upward[level]
            belief[level] += np.logaddexp.reduce(self.within + outer[:, :, None], axis=1)
            belief[level] -= np.logaddexp.reduce(belief[level], axis=1, keepdims=True)
        return np.exp(belief[:, MAIN])


def train(pages: list[str] | None = None) -> PageModel:
    """Count states and signs on labelled pages, by default those of ``page_examples``."""
    within, shown, total = np.full((3, 3), 0.02), {}, np.full(3, 1.0)
    for tree in map(parse_all, pages or PAGES):
        for label, signs in list(zip(tree.labels, tree.signs))[1:]:
            total[label] += 1
            for sign in signs:
                shown.setdefault(sign, np.full(3, 0.03))[label] += 1
        tree = _merged(tree)  # as messages pass between merged blocks
        for parent, label in list(zip(tree.parents, tree.labels))[1:]:
            within[tree.labels[parent], label] += 1
    within = np.log(within / within.sum(axis=1, keepdims=True))
    return PageModel(within, {sign: np.log(counts / total) for sign, counts in shown.items()})


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """Main text of each page: a line for each block, white space within it as one blank."""
    trees = [parse(html or "") for html in pages]
    chosen = iter(np.split(model.main_chances(trees) >= 0.5, np.cumsum([len(tree.parents) for tree in trees])[:-1])) if trees else ()
    texts = []
    for tree, main in zip(trees, chosen):
        lines: dict[int, list[str]] = {}
        for block, line, text in tree.texts:
            if main[block]:
                lines.setdefault(line, []).append(text)
        joined = (" ".join("".join(parts).split()) for parts in lines.values())
        texts.append("\n".join(line for line in joined if line))
    return texts


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``text`` instead of ``html``.

    A null or empty page and one without an article have an empty text.  An
    existing column ``text`` is replaced.
    """
    model = model or train()
    pages = pages.drop(text)
    at = pages.columns.index(html)
    kept = [name for name in pages.columns if name != html]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start in range(0, batch.num_rows, PART):
                part = batch.slice(start, PART)
                made = pa.array(main_texts(part.column(at).to_pylist(), model), pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), made], [*kept, text])

    return pages.mapInArrow(batches, StructType([*(pages.schema[name] for name in kept), StructField(text, StringType())]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
