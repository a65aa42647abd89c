"""Main text of web pages: a conditional random field labels each block of a page in turn.

A block is the text between two tags that break a line. What surrounds it (the
tags, classes, ids and roles of all elements around) and what it looks like speak
for or against it, and so does the label of the block before. The weights are
learnt from labelled pages, and the best sequence of labels is found by Viterbi.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: The attribute of labelled pages that says whether an element's text is main text ("true") or not.
LABEL = "data-main"

#: Tags that do not break a line.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content a reader does not see as text.
UNSEEN = frozenset("button noscript script select style template textarea title".split())

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKED_SECTION = re.compile(r"<!\[[^>]*>?")


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    label: str | None


class _Element(NamedTuple):
    tag: str
    around: frozenset[str]
    line: str  # the nearest tag that breaks a line
    seen: bool
    label: str | None


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack = [_Element("", frozenset(), "", True, None)]
        self.open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.first = self.stack[0]  # the element in which the block's text begins
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            top = self.first
            links = min(3 * self.linked // len(text), 2)
            own = (f"line {top.line}", f"size {len(text).bit_length()}", f"links {links}", f"stop {text[-1] in '.!?:;…。'}", "any")
            self.blocks.append(Block(text, (*top.around, *own), top.label))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        top = self.stack[-1]
        around, label = {f"tag {tag}"} if tag not in INLINE else set(), top.label
        for name, value in attrs:
            if name in ("class", "id", "role"):
                around.update(f"name {part.lower()}" for part in _NAME_PARTS.findall(value or ""))
            elif name == LABEL:
                label = value
        around = top.around if around <= top.around else top.around | around
        self.stack.append(_Element(tag, around, top.line if tag in INLINE else tag, top.seen and tag not in UNSEEN, label))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.open[tag]:
            within_line = tag in INLINE or tag == "p"
            at = len(self.stack) - 1
            while self.stack[at].tag != tag:
                if within_line and self.stack[at].tag not in INLINE:
                    return
                at -= 1
            self.open.subtract(x.tag for x in self.stack[at:])
            del self.stack[at:]

    def handle_data(self, data: str) -> None:
        if self.stack[-1].seen:
            if not any(map(str.strip, self.pieces)):
                self.first = self.stack[-1]
            self.pieces.append(data)
            if self.open["a"]:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page with text, in order; white space within each is one space."""
    reader = _Reader()
    reader.feed(_MARKED_SECTION.sub("", html or ""))
    reader.close()
    reader.end_block()
    return reader.blocks


class Model(NamedTuple):
    """Weights for main text: of features, and of a block's label after the one before (other, main)."""

    features: dict[str, float]
    steps: list[list[float]]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks together."""
        (other_other, other_main), (main_other, main_main) = self.steps
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            weight = sum(self.features.get(f, 0.0) for f in block.features)
            if i:
                from_main = main + main_other > other + other_other, main + main_main > other + other_main
                other, main = max(other + other_other, main + main_other), max(other + other_main, main + main_main)
                back.append(from_main)
            main += weight
        out = [main > other] if blocks else []
        for from_main in reversed(back):
            out.append(from_main[out[-1]])
        return out[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return " ".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def _marginals(scores: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text for every block of padded pages, and the expected number of each pair of labels."""
    n, length = scores.shape
    emit = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, length):
        ahead[:, t] = emit[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
    for t in range(length - 2, -1, -1):
        after = emit[:, t + 1] + behind[:, t + 1]
        behind[:, t] = np.where((t + 1 < sizes)[:, None], np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1]), 0)
    total = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)
    pairs = ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :] - total[:, None, None, None]
    inside = np.arange(1, length) < sizes[:, None]
    return np.exp((ahead + behind)[:, :, 1] - total[:, None]), np.exp(pairs[inside]).sum(axis=0)


def fit_blocks(pages: list[list[Block]], rounds: int = 250, rate: float = 0.1, penalty: float = 0.0003) -> Model:
    """Maximise the likelihood of the pages' labels, less a penalty on large weights, by gradient steps (Adam)."""
    pages = [[b for b in page if b.label is not None] for page in pages]
    pages = [page for page in pages if page]
    if not pages:
        return Model({}, [[0.0, 0.0], [0.0, 0.0]])
    names = sorted({f for page in pages for b in page for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    sizes = np.array([len(page) for page in pages])
    blocks = [(i, t, b) for i, page in enumerate(pages) for t, b in enumerate(page)]
    at = np.array([(i, t) for i, t, b in blocks for _ in b.features]).T
    feature = np.array([number[f] for _, _, b in blocks for f in b.features])
    truth = np.zeros((len(pages), sizes.max()))
    for i, t, b in blocks:
        truth[i, t] = b.label == "true"
    seen = np.zeros((2, 2))
    inside = np.arange(1, truth.shape[1]) < sizes[:, None]
    np.add.at(seen, (truth[:, :-1][inside].astype(int), truth[:, 1:][inside].astype(int)), 1)
    flat = at[0] * truth.shape[1] + at[1]
    weights, mean, spread = (np.zeros(len(names) + 4) for _ in range(3))
    for k in range(1, rounds + 1):
        scores = np.bincount(flat, weights[feature], truth.size).reshape(truth.shape)
        main, pairs = _marginals(scores, sizes, weights[-4:].reshape(2, 2))
        slope = np.append(np.bincount(feature, (truth - main).ravel()[flat], len(names)), (seen - pairs).ravel()) / len(pages) - penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights += rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.999**k)) + 1e-8)
    return Model(dict(zip(names, weights.tolist())), weights[-4:].reshape(2, 2).tolist())


def fit(pages: DataFrame, max_pages: int = 600) -> Model:
    """Learn from pages(html) whose elements say by the attribute `data-main` whether their text is main text.

    The nearest element with the attribute decides; text outside any is not
    used. At most `max_pages` pages are used, chosen by a hash of their html.
    Without labelled text, nothing counts as main text.
    """
    sample = pages.select("html").dropna().orderBy(F.xxhash64("html")).limit(max_pages)
    return fit_blocks([page_blocks(row.html) for row in sample.collect()])


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """pages(html, ...) with the main `text` of each page in place of its html.

    Character references are decoded, white space within a block is one space,
    and so is the gap between blocks. A null or empty page, or one without main
    text, has an empty text. Repeated rows each give a row; an input column
    named `text` is replaced.
    """
    own = [f for f in pages.schema.fields if f.name not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in own), texts], [*(f.name for f in own), "text"])

    return pages.select(*(f.name for f in own), "html").mapInArrow(run, StructType([*own, StructField("text", StringType())]))
