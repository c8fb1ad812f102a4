"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

The terms are words and beginnings of words, which catch a stem behind any
ending, and of these the ones that labelled toxic texts use far more often than
clean ones. Similarity is what two texts share in these terms, measured by the
lengths of their whole TF-IDF vectors, so that one chance hit in a long clean text
counts little. Document frequencies come from the whole corpus. Examples lie in an
inverted index cut into blocks, with each term's largest weight per block. A
text visits blocks in the order of the similarity they could reach at most and
stops once no block can hold a neighbour, so its neighbours are exact. They
vote by similarity. Labelled texts kept out of the index then show how often
each level of the vote is right, and a rising function turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.quality import rising_steps
from carepath.llm.shared import stored

WORD = re.compile(r"\w+")
BLOCK = 64
LEVELS = 20
BUCKETS = 1 << 18
# What the vote may be smoothed with; the calibration texts choose.
SMOOTHING = (0.01, 0.03, 0.1, 0.3, 1.0)


def text_terms(text: str | None) -> set[str]:
    """A text's words and, marked by a star, the first four and five letters of the longer ones."""
    words = set(WORD.findall((text or "").lower()))
    longer = [word for word in words if len(word) > 4]
    return words.union([word[:4] + "*" for word in longer], [word[:5] + "*" for word in longer])


def term_counter(vocabulary: list[str]):
    """A function from a text to the sorted (place, count) pairs of the vocabulary's terms in it.

    One pass of an automaton finds every place where a term's letters stand; the
    letters around them tell whether a word or the beginning of one does.
    """
    found_by = ahocorasick.Automaton()
    ends: dict[str, list[tuple[int, bool]]] = {}
    for place, term in enumerate(vocabulary):
        ends.setdefault(term.removesuffix("*"), []).append((place, term.endswith("*")))
    for letters, places in ends.items():
        found_by.add_word(letters, (len(letters), places))
    found_by.make_automaton()

    def count(text: str | None) -> list[tuple[int, int]]:
        text, found = (text or "").lower(), Counter()
        for last, (size, places) in found_by.iter(text) if vocabulary else ():
            if last >= size and WORD.match(text, last - size, last - size + 1):
                continue
            more = WORD.match(text, last + 1, last + 2) is not None
            for place, beginning in places:
                if (more or size > 4) if beginning else not more:
                    found[place] += 1
        return sorted(found.items())

    return count


class NearestExamples:
    """An inverted index of labelled unit vectors in blocks, with each term's largest weight per block."""

    def __init__(self, vectors: list[tuple[list[int], np.ndarray]], labels: list[int], ids: list, terms: int):
        self.labels, self.ids = np.array(labels, float), ids
        rows = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term = np.concatenate([np.asarray(t, int) for t, _ in vectors]) if vectors else np.empty(0, int)
        weight = np.concatenate([w for _, w in vectors]) if vectors else np.empty(0)
        order = np.lexsort((rows, term))
        self.rows, self.weights = rows[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(terms + 1))
        self.blocks = -(-len(vectors) // BLOCK)
        # Each term's blocks and its largest weight in each; only blocks with the term take room.
        pairs, place = np.unique(term * self.blocks + rows // BLOCK, return_inverse=True)
        self.most = np.zeros(len(pairs))
        np.maximum.at(self.most, place, weight)
        self.most_block = pairs % max(1, self.blocks)
        self.most_starts = np.searchsorted(pairs, np.arange(terms + 1) * self.blocks)

    def nearest(self, terms: list[int], weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples of the k highest cosines above 0, with all that tie with the last, and the cosines."""
        reach = np.zeros(self.blocks)
        for t, w in zip(terms, weights):
            part = slice(self.most_starts[t], self.most_starts[t + 1])
            reach[self.most_block[part]] += w * self.most[part]
        order = np.argsort(-reach, kind="stable")
        order = order[reach[order] > 0]
        found, close, least, at, step = np.empty(0, int), np.empty(0), 0.0, 0, 4
        while at < len(order) and reach[order[at]] >= least - 1e-12:
            visited = np.zeros(self.blocks, bool)
            visited[order[at:at + step]] = True
            at, step = at + step, step * 2
            sums = np.zeros(visited.size * BLOCK)
            for t, w in zip(terms, weights):
                part = slice(self.starts[t], self.starts[t + 1])
                here = visited[self.rows[part] // BLOCK]
                sums[self.rows[part][here]] += w * self.weights[part][here]
            rows = np.flatnonzero(sums)
            found, close = np.concatenate((found, rows)), np.concatenate((close, sums[rows]))
            if len(found) > k:
                least = np.partition(close, -k)[-k]
                stay = close >= least - 1e-12
                found, close = found[stay], close[stay]
        order = np.lexsort((found, -close))
        return found[order], close[order]


def telling_terms(texts: DataFrame, least: float) -> list[str]:
    """The terms tied to label 1 by a log-likelihood ratio of at least ``least``; (text, label) in.

    The ratio compares in how many texts a term stands; its share of the toxic
    ones must be over twice that of the clean ones. Copies of a text count
    once, so that one much-copied text doesn't make its harmless words telling.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(text_terms(text))
                seen[label][None] += 1
            for label, terms in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.keys(), pa.string()), pa.array([label] * len(terms), pa.int32()), pa.array(terms.values(), pa.int64())],
                    names=["term", "label", "n"])

    counts = texts.select("text", F.col("label").cast("int")).distinct().mapInArrow(count, "term string, label int, n long").groupBy("term").agg(
        F.sum(F.col("n") * F.col("label")).alias("a"), F.sum(F.col("n") * (1 - F.col("label"))).alias("b"))
    counts = stored(counts)
    total = counts.where("term IS NULL").first()
    if not total or not total["a"] or not total["b"]:
        return []
    yes, share = F.col("a"), total["a"] / (total["a"] + total["b"])
    n = F.col("a") + F.col("b")
    ratio = 2 * (yes * F.log(yes / (n * share)) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (n * (1 - share)))).otherwise(0.0))
    rows = counts.where("term IS NOT NULL").where(yes * (1 - share) > 2 * F.col("b") * share).withColumn("r", ratio).where(F.col("r") >= least) \
        .orderBy(F.desc("r"), "term").collect()  # terms of the examples alone
    return [r["term"] for r in rows]


def word_rarity(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each word's bucket, from all texts.

    Words share buckets by a hash, so what executors receive has one size for any
    corpus. A bucket is as frequent as its words together.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0).drop_null():
                words = set(WORD.findall(text.as_py().lower()))
                np.add.at(seen, word_buckets(words), 1)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(seen[found], total))], names=["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    seen = np.zeros(BUCKETS)
    seen[bucket[bucket >= 0]] = n[bucket >= 0]
    return np.log((1 + n[bucket < 0].sum()) / (1 + np.minimum(seen, n[bucket < 0].sum()))) + 1


def word_buckets(words) -> np.ndarray:
    """The bucket of each word."""
    return np.fromiter((crc32(word.encode()) % BUCKETS for word in words), np.int64, len(words))


def square_measurer(vocabulary: list[str], rarity: np.ndarray) -> Callable[[str | None], float]:
    """A function from a text to the squared length of its TF-IDF vector without the vocabulary's terms."""
    told = frozenset(vocabulary)

    def measure(text: str | None) -> float:
        counts = Counter(WORD.findall((text or "").lower()))
        for word in told.intersection(counts):
            del counts[word]
        weight = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * rarity[word_buckets(counts)]
        return float(weight @ weight)

    return measure


def calibration(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How likely label 1 is at votes of 0, 1 / LEVELS, ... 1, from votes for texts of known label.

    Every level also has one vote's worth of belief in the vote itself, which
    alone speaks where no text does.
    """
    level = np.rint(votes * LEVELS).astype(int)
    n, right = (np.bincount(level, w, LEVELS + 1) for w in (np.ones(len(level)), labels))
    return rising_steps(right + np.arange(LEVELS + 1) / LEVELS, n + 1)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                    max_examples: int = 20000, neighbours: int = 15, least_ratio: float = 15.0) -> DataFrame:
    """(id, ``score``, ``evidence``): how likely each text is toxic, and its nearest examples' ids.

    ``labels`` has the ids to learn from and their labels 0 or 1; at most
    ``max_examples`` of them, chosen by a hash of the id, are used. A fifth of
    these, by a hash of the text, calibrates the score; the others are the examples. Other
    labels and ids without a text are ignored, and rows repeating an id are one
    example but are each scored. Texts that share no telling term
    with any example have no evidence and score as low as the calibration puts half
    the examples' share of toxic ones, as do null and empty ones; without examples all scores are 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = stored(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1) AND id IS NOT NULL")
                    .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_examples))
    examples = F.broadcast(chosen)  # at most max_examples rows
    copy = F.xxhash64("text")
    vocabulary = telling_terms(rows.where(F.pmod(copy, F.lit(5)) != 0).join(examples, "id"), least_ratio)
    count_terms = term_counter(vocabulary)
    measure = square_measurer(vocabulary, word_rarity(rows))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_terms(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([[t for t, _ in f] for f in found], pa.list_(pa.int32())),
                                              pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32())), batch.column(2),
                                              pa.array([measure(t) if f else 0.0 for t, f in zip(batch.column(1).to_pylist(), found)], pa.float64())],
                                             names=["id", "terms", "counts", "copy", "rest"])

    counted = stored(rows.withColumn("copy", copy).mapInArrow(vectors, f"id {kind}, terms array<int>, counts array<int>, copy long, rest double"))
    seen = {r[0]: r[1] for r in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect()}  # one row per term
    rarity = np.log((1 + counted.count()) / (1 + np.array([seen.get(n, 0) for n in range(len(vocabulary))], float))) + 1
    # One row per example, however often the documents repeat its id.
    labelled = counted.join(examples, "id").groupBy("id", "label").agg(F.min(F.struct("terms", "counts", "copy", "rest")).alias("v")).select(
        "id", "label", "v.*").orderBy("id").collect()

    def vector(at: list[int], counts: list[int], rest: float) -> np.ndarray:
        """The telling terms' part of a text's unit vector; ``rest`` is the square of its other words."""
        weight = (1 + np.log(np.asarray(counts, float))) * rarity[at]
        return weight / np.sqrt((weight ** 2).sum() + rest)

    known = [r for r in labelled if r["copy"] % 5]
    share = sum(r["label"] for r in known) / len(known) if known else 0.0
    used = [r for r in known if r["terms"]]
    index = NearestExamples([(r["terms"], vector(r["terms"], r["counts"], r["rest"])) for r in used], [r["label"] for r in used],
                            [r["id"] for r in used], len(vocabulary))

    def vote(at: list[int], counts: list[int], rest: float) -> tuple[float, float, list]:
        """The nearest examples' similarity, all and toxic ones', and the ids of the first three."""
        near, close = index.nearest(at, vector(at, counts, rest), neighbours) if at else (np.empty(0, int), np.empty(0))
        return float(close.sum()), float(close @ index.labels[near]), [index.ids[n] for n in near[:3]]

    def level(every, toxic, smoothing: float):
        return (toxic + smoothing * share / 2) / (every + smoothing)

    # Copies of a text count once here too.
    held = {(r["copy"], r["label"]): r for r in labelled if r["copy"] % 5 == 0}.values() if known else []
    votes = np.array([vote(r["terms"], r["counts"], r["rest"])[:2] for r in held], float).reshape(-1, 2)
    truth = np.array([r["label"] for r in held], float)
    fits = []
    for smoothing in SMOOTHING:
        levels = level(votes[:, 0], votes[:, 1], smoothing)
        likely = calibration(levels, truth)
        fits.append((float(((np.interp(levels, np.arange(LEVELS + 1) / LEVELS, likely) - truth) ** 2).sum()), -smoothing, likely))
    _, smoothing, likely = min(fits, key=lambda fit: fit[:2])
    smoothing = -smoothing
    steps = np.arange(LEVELS + 1) / LEVELS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[tuple, tuple] = {}
        for batch in batches:
            out = []
            for at, counts, rest in zip(*(batch.column(name).to_pylist() for name in ("terms", "counts", "rest"))):
                key = (*at, *counts, rest)
                if key not in before:
                    if len(before) > 50000:
                        before.clear()
                    every, toxic, nearest = vote(at, counts, rest)
                    before[key] = float(np.interp(level(every, toxic, smoothing), steps, likely)) if known else 0.0, nearest
                out.append(before[key])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in out], pa.float64()),
                                              pa.array([e for _, e in out], pa.list_(batch.schema.field("id").type))], names=["id", "score", "evidence"])

    return counted.mapInArrow(score, f"id {kind}, score double, evidence array<{kind}>").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", threshold: float = 0.5, **options) -> DataFrame:
    """The documents that score below the threshold. A repeated id goes if any of its rows does; null ids stay."""
    bad = toxicity_scores(docs, labels, id_col, **options).where(F.col("score") >= threshold).select(id_col).distinct()
    return docs.join(bad, id_col, "left_anti").select(docs.columns)
