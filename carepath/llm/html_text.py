"""Main text of web pages by a linear-chain conditional random field over their blocks of text.

A page becomes a sequence of leaf blocks, each described by its ancestors' tags,
the words of their class, id and role, and by its text. The model learns from
labelled pages how far each of these speaks for article text and how blocks
follow each other; Viterbi decoding finds the likeliest labelling of a page as
a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "select", "textarea", "button"}
# Elements that stand within a line of text and don't end its block.
INLINE = {"a", "abbr", "audio", "b", "bdi", "bdo", "big", "button", "canvas", "cite", "code", "data", "del", "dfn", "em", "font", "i", "iframe",
          "ins", "kbd", "label", "mark", "noscript", "object", "picture", "q", "s", "samp", "script", "select", "small", "span", "strike",
          "strong", "style", "sub", "sup", "svg", "template", "textarea", "time", "tt", "u", "var", "video"}
NAME = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Collects a page's blocks: text, share of it inside links, and the ancestors' tags and names.

    Each open element keeps the names on its path, so a deeply nested page takes
    time in proportion to its length. With ``known``, other names are left out.
    """

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.containers: list[int] = []      # places of the open elements that aren't inline
        self.count: Counter[str] = Counter()
        self.blocks: list[tuple[str, float, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.linked = self.unseen = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((text, min(1.0, self.linked / len(text)), self.open[-1][1] if self.open else ()))
        self.text, self.linked = [], 0

    def drop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.count[tag] -= 1
            self.unseen -= tag in UNSEEN
        del self.open[at:]
        while self.containers and self.containers[-1] >= at:
            self.containers.pop()

    def end_head(self) -> None:
        """The body begins, whether or not the page says so."""
        if self.count["head"]:
            self.flush()
            self.drop(next(n for n, (tag, _) in enumerate(self.open) if tag == "head"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "hr":
            self.flush()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        path = self.open[-1][1] if self.open else ()
        if tag not in INLINE:
            self.flush()
            # A block ends an open paragraph, and an item ends the item before it.
            outer = self.open[self.containers[-1]][0] if self.containers else ""
            if outer == "p" or outer == tag == "li":
                self.drop(self.containers[-1])
                path = self.open[-1][1] if self.open else ()
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()
            new = [n for n in (tag, *("." + n for n in NAME.findall(names))) if self.known is None or n in self.known]
            if not set(new) <= set(path):
                path = tuple(dict.fromkeys((*path, *new)))
            self.containers.append(len(self.open))
        self.open.append((tag, path))
        self.count[tag] += 1
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            if tag not in INLINE:
                self.flush()
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self.drop(at)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) * (self.count["a"] > 0)


def page_blocks(html: str | None, known: Container[str] | None = None) -> list[tuple[str, float, tuple[str, ...]]]:
    parser = Blocks(known)
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def block_features(text: str, linked: float, path: tuple[str, ...]) -> list[str]:
    """A block's features by name."""
    words = text.count(" ") + 1
    return ["any", *path, f"words {min(7, words.bit_length())}", f"linked {round(linked * 3)}",
            f"stops {min(3, sum(text.count(c) for c in '.!?'))}", f"ends {text[-1] in '.!?:'}", f"digits {sum(c.isdigit() for c in text) * 5 > len(text)}",
            f"sign {text[0] in '©|·»'}"]


class BlockModel:
    """Weights of features and of label pairs; label 1 is article text."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 150, penalty: float = 0.02):
        names = sorted({f for blocks, _ in pages for features in blocks for f in features})
        self.places = {name: n for n, name in enumerate(names)}
        longest = max(len(y) for _, y in pages)
        x = np.zeros((len(pages), longest, len(names)))
        y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest))
        for p, (blocks, labels) in enumerate(pages):
            for n, features in enumerate(blocks):
                x[p, n, [self.places[f] for f in features]] = 1
            y[p, :len(labels)], real[p, :len(labels)] = labels, 1
        self.weights, self.follows = np.zeros((len(names), 2)), np.zeros((2, 2))
        flat = x.reshape(-1, len(names))
        truth = np.eye(2)[y] * real[..., None]
        pairs = np.einsum("pna,pnb->ab", truth[:, :-1], truth[:, 1:])
        speed_w, speed_f = np.full_like(self.weights, 1e-6), np.full_like(self.follows, 1e-6)
        for _ in range(rounds):
            single, double = self._expected((flat @ self.weights).reshape(*real.shape, 2), real)
            slope = flat.T @ (truth - single).reshape(-1, 2) / len(pages) - penalty * self.weights / 10
            turn = (pairs - double) / len(pages) - penalty * self.follows / 10
            speed_w += slope ** 2
            speed_f += turn ** 2
            self.weights += 0.5 * slope / np.sqrt(speed_w)
            self.follows += 0.5 * turn / np.sqrt(speed_f)
        # Only the difference between the labels matters for decoding.
        self.leaning = {name: float(self.weights[n, 1] - self.weights[n, 0]) for name, n in self.places.items()}

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each block's label chances and the expected label pairs, by the forward and backward recursions."""
        pages, length, _ = scores.shape
        e, t = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(self.follows)
        ahead, behind = np.zeros_like(e), np.ones_like(e)
        ahead[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
        for n in range(1, length):
            step = (ahead[:, n - 1] @ t) * e[:, n]
            ahead[:, n] = step / step.sum(axis=1, keepdims=True)
        for n in range(length - 2, -1, -1):
            step = (e[:, n + 1] * behind[:, n + 1]) @ t.T
            behind[:, n] = np.where(real[:, n + 1, None] > 0, step / step.sum(axis=1, keepdims=True), 1)
        single = ahead * behind
        single *= real[..., None] / single.sum(axis=2, keepdims=True)
        double = ahead[:, :-1, :, None] * t * (e * behind)[:, 1:, None, :]
        double *= (real[:, 1:] / double.sum(axis=(2, 3)))[..., None, None]
        return single, double.sum(axis=(0, 1))

    def labels(self, blocks: list[list[str]]) -> list[int]:
        """The likeliest labels of a page's blocks; features not seen in training don't count."""
        (stay0, begin), (end, stay1) = self.follows.tolist()
        no = yes = 0.0
        came = []
        for features in blocks:
            gain = sum(self.leaning[f] for f in features if f in self.leaning)
            before = (int(yes + end > no + stay0), int(yes + stay1 > no + begin)) if came else (0, 0)
            if came:
                no, yes = max(no + stay0, yes + end), max(no + begin, yes + stay1)
            came.append(before)
            yes += gain
        path = [int(yes > no)] if came else []
        for back in came[:0:-1]:
            path.append(back[path[-1]])
        return path[::-1]


def train(pages: list[tuple[str, set[str]]]) -> BlockModel:
    """A model from pages with the set of their article blocks' texts."""
    parsed = [(page_blocks(html), wanted) for html, wanted in pages]
    return BlockModel([([block_features(*b) for b in blocks], [int(b[0] in wanted) for b in blocks]) for blocks, wanted in parsed if blocks])


def main_text(pages: DataFrame, model: BlockModel, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The pages with ``text``, their article's blocks joined by empty lines, and ``n_chars``.

    White space inside a block becomes one space. Null and empty pages, and pages
    without an article, have an empty text. Columns named text or n_chars are replaced.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("_html").to_pylist():
                blocks = page_blocks(html, model.leaning)
                labels = model.labels([block_features(*b) for b in blocks])
                texts.append("\n\n".join(b[0] for b, label in zip(blocks, labels) if label))
            kept = [n for n in batch.schema.names if n != "_html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    rest = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in rest)
    return pages.select(*rest, F.col(html_col).alias("_html")).mapInArrow(extract, f"{kinds}, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
