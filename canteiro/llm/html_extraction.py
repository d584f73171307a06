"""Main-text extraction with a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks: stretches of text that no
block element divides. Ancestor tags, the words in their class, id and role,
and traits of the text describe a block. The field weighs these features and
the step from one block to the next, and Viterbi decoding picks the most likely
labelling of the whole page into main text and the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteiro.llm.html_examples import LABELLED_PAGES

# Elements that flow inside a line of text, elements without content, and
# elements whose content is never shown as text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg math iframe object select textarea".split())
# Elements that can stand in a head; any other, or text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that end an open element of the same kind when they start.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = frozenset("article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "nav ol p pre section table ul".split())


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    names: frozenset[str]
    marks: frozenset[str]
    linked: float


@dataclass
class Element:
    tag: str
    names: frozenset[str] = frozenset()
    marks: frozenset[str] = frozenset()


@dataclass
class BlockParser(HTMLParser):
    """Collects a page's leaf blocks in page order."""

    blocks: list[Block] = field(default_factory=list)
    open: list[Element] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: int = 0

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            elements = [e for e in self.open if e.tag not in INLINE]
            self.blocks.append(Block(text, tuple(e.tag for e in elements),
                                     frozenset().union(*(e.names for e in elements)),
                                     frozenset().union(*(e.marks for e in elements)), self.linked / len(text)))
        self.text.clear()
        self.linked = 0

    def close_until(self, tags: Iterable[str], barrier: frozenset[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in barrier:
                return

    def end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.close_until({"head"}, frozenset({"template"}))
        elif tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE and tag != "br":
            self.end_block()
            if tag in ENDS_PARAGRAPH:
                self.close_until({"p"}, frozenset({"table", "div", "article", "section", "main"}))
            if tag in SIBLINGS and tag != "p":
                self.close_until(SIBLINGS[tag], frozenset({"table", "ul", "ol", "dl"}))
        elif tag == "br":
            self.text.append(" ")
        if tag not in EMPTY:
            values = dict(attrs)
            # names on these describe the page ("comments-open"), not the blocks in it
            named = "" if tag in ("html", "body") else " ".join(values.get(a) or "" for a in ("class", "id", "role")).lower()
            self.open.append(Element(tag, frozenset(re.findall(r"[a-z]+", named)),
                                     frozenset(values.keys() & {"data-main", "data-other"})))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(e.tag == tag for e in self.open):
            self.close_until({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not any(e.tag in HIDDEN for e in self.open):
            self.text.append(data)
            if any(e.tag == "a" for e in self.open):
                self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page; a tag or comment cut off at its end is dropped."""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"<[a-zA-Z/!]", html[cut:]):
        html = html[:cut]
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def features(blocks: list[Block]) -> list[list[str]]:
    """Names of the features each block has."""
    described = []
    for at, block in enumerate(blocks):
        words = block.text.count(" ") + 1
        described.append([
            "always", *{f"in {tag}" for tag in block.path}, f"leaf {block.path[-1] if block.path else ''}",
            *(f"named {name}" for name in block.names), f"words {min(words.bit_length(), 7)}",
            f"linked {round(min(block.linked, 1) * 4)}", f"sentence {block.text[-1] in '.!?:;'}",
            f"commas {min(block.text.count(','), 2)}", f"first {at == 0}", f"last {at == len(blocks) - 1}"])
    return described


@dataclass(frozen=True)
class ChainField:
    """Weights per feature and label (rest 0, main text 1), and per step from
    one label to the next. Features not seen in training weigh nothing."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def emissions(self, described: list[list[str]]) -> np.ndarray:
        return np.array([sum((self.weights[f] for f in names if f in self.weights), np.zeros(2))
                         for names in described])

    def decode(self, described: list[list[str]]) -> list[int]:
        """The most likely labels (Viterbi); a tie goes to the rest."""
        if not described:
            return []
        scores, back = self.emissions(described), []
        best = scores[0]
        for score in scores[1:]:
            reached = best[:, None] + self.steps
            back.append(reached.argmax(0))
            best = reached.max(0) + score
        labels = [int(best.argmax())]
        for previous in reversed(back):
            labels.append(int(previous[labels[-1]]))
        return labels[::-1]

    def marginals(self, described: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities per block and summed step probabilities."""
        scores = self.emissions(described)
        forward, backward = [scores[0]], [np.zeros(2)]
        for score in scores[1:]:
            forward.append(np.logaddexp.reduce(forward[-1][:, None] + self.steps, 0) + score)
        for score in scores[:0:-1]:
            backward.append(np.logaddexp.reduce(self.steps + score + backward[-1], 1))
        backward = backward[::-1]
        total = np.logaddexp.reduce(forward[-1])
        steps = sum((np.exp(f[:, None] + self.steps + s + b - total)
                     for f, s, b in zip(forward, scores[1:], backward[1:])), np.zeros((2, 2)))
        return np.exp(np.array(forward) + np.array(backward) - total), steps


def fit_field(pages: Iterable[tuple[list[list[str]], list[int]]], passes: int = 30, rate: float = 0.3,
              decay: float = 1e-3) -> ChainField:
    """Maximize the likelihood of the pages' labels by adaptive gradient steps."""
    pages = [(described, labels) for described, labels in pages if labels]
    model = ChainField({f: np.zeros(2) for described, _ in pages for names in described for f in names},
                       np.zeros((2, 2)))
    squares: dict[str, np.ndarray] = Counter()
    for _ in range(passes):
        for described, labels in pages:
            likely, likely_steps = model.marginals(described)
            wanted = np.eye(2)[labels]
            gradients: dict[str, np.ndarray] = {}
            for names, change in zip(described, wanted - likely):
                for name in names:
                    gradients[name] = gradients.get(name, 0) + change
            steps = -likely_steps
            np.add.at(steps, (labels[:-1], labels[1:]), 1)
            for name, value, gradient in [*((n, model.weights[n], g) for n, g in gradients.items()),
                                          ("", model.steps, steps)]:
                gradient = gradient - decay * value
                squares[name] = squares[name] + gradient**2
                value += rate * gradient / np.sqrt(squares[name] + 1e-6)
    return model


def labelled_blocks(html: str) -> tuple[list[list[str]], list[int]]:
    """Features and labels of a page marked with ``data-main`` and ``data-other``."""
    blocks = leaf_blocks(html)
    return features(blocks), [int(b.marks == {"data-main"}) for b in blocks]


def fit_extractor(pages: Iterable[str] = LABELLED_PAGES) -> ChainField:
    """Train on pages whose main text is marked (see ``html_examples``)."""
    return fit_field(map(labelled_blocks, pages))


def main_text(html: str, model: ChainField) -> str:
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, model.decode(features(blocks))) if label)


def extract_main_text(pages: DataFrame, model: ChainField, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed in page order. A null or empty
    page, or one without main text, gives an empty text. Pages cut off inside a
    tag keep what comes before it. Repeated rows are kept; a column named
    ``text`` is replaced.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(html.as_py() or "", model) for html in batch], pa.string())

    return pages.drop("text").withColumn("text", F.arrow_udf(extract, "string")(F.col(html_col)))
