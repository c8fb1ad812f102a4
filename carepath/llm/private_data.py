"""Personal data in texts, and the words that give it away.

Four kinds of value are found by their form: e-mail addresses, IP addresses,
payment cards and phone numbers. Removing them is not enough where another word
tells whose they are. How much a word t tells about a protected value e is their
pointwise mutual information, log2 p(t, e) / (p(t) p(e)), estimated from how often
t stands in texts with e and how often it occurs at all. Of the
-log2 p(e) bits that e is worth, a word in its texts leaves -log2 p(e | t) open. A
word that leaves no more than the permitted doubt discloses the value and goes too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.shared import stored

KINDS = ("email", "ip", "card", "phone")

# The patterns are possessive or start at the edge of a run, so that long runs take linear time.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
# Words on each side of a value by which a copied passage is recognised.
PASSAGE = 10


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses: each @ with a domain behind it and the longest local part before it."""
    end = at = 0
    while found := DOMAIN.search(text, at):
        start = at = found.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = at = found.end()
            yield start, end
        else:
            at += 1


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def personal_values(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, value) of every e-mail address, IP address, card and phone number, in order of start and kind.

    An IP address has four parts up to 255, a card 12 to 19 digits that pass the check
    digit rule, a phone number 9 to 15 digits. The value leaves out case and separators.
    """
    found = [(start, 0, end, text[start:end].lower()) for start, end in emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append((match.start(), 1, match.end(), match[0]))
    for match in CARD.finditer(text):
        if 12 <= match.end() - match.start() <= 37 and 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end(), digits))
    for match in PHONE.finditer(text):
        if 9 <= len(digits := _digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end(), digits))
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def words_and_surroundings(text: str, values: list[tuple[int, str, int, str]]) -> tuple[list[tuple[str, int, int]], list[tuple[str, list[str]]]]:
    """The words (term, start, end) of a text with values, and each different value with its surroundings.

    Words within a value don't count. Surroundings are named by the two longest words
    near the text's first mention of the value. Copied passages share them,
    even after small changes, so they can be told from separate evidence.
    """
    if not values:
        return [], []
    spans = np.array([m.span() for m in TERM.finditer(text)], np.int64).reshape(-1, 2)
    inside = np.zeros(len(spans) + 1, np.int64)
    for start, _, end, _ in values:
        first, last = np.searchsorted(spans[:, 1], start, side="right"), np.searchsorted(spans[:, 0], end)
        inside[first] += 1
        inside[max(first, last)] -= 1
    spans = spans[np.cumsum(inside)[:-1] == 0]
    words, around = [(text[a:b].lower(), a, b) for a, b in spans.tolist()], {}
    for start, kind, _, value in values:
        if (name := f"{kind}:{value}") not in around:
            at = int(np.searchsorted(spans[:, 0], start))
            near = {term for term, _, _ in words[max(0, at - PASSAGE):at + PASSAGE]}
            around[name] = (sorted(near, key=lambda t: (-len(t), t)) + ["", ""])[:2]
    return words, list(around.items())


SPAN = "struct<start: int, kind: string, stop: int>"
WORD = "struct<term: string, start: int, stop: int>"
VALUE = "struct<value: string, around: array<string>>"


def _found(docs: DataFrame, id_col: str, text_col: str, with_text: bool) -> DataFrame:
    """(row, id, base, words, held[, text]): each row's values and, where it has any, its words, stored once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, words, held = [], [], []
            for text in batch.column("text").to_pylist():
                values = personal_values(text or "")
                base.append([{"start": a, "kind": kind, "stop": b} for a, kind, b, _ in values])
                terms, around = words_and_surroundings(text or "", values)
                words.append([dict(zip(("term", "start", "stop"), word)) for word in terms])
                held.append([{"value": value, "around": near} for value, near in around])
            span = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())])
            word = pa.struct([("term", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
            value = pa.struct([("value", pa.string()), ("around", pa.list_(pa.string()))])
            columns = [batch.column("id"), pa.array(base, pa.list_(span)), pa.array(words, pa.list_(word)), pa.array(held, pa.list_(value))]
            yield pa.RecordBatch.from_arrays(columns + [batch.column("text")] * with_text,
                                             names=["id", "base", "words", "held"] + ["text"] * with_text)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, base array<{SPAN}>, words array<{WORD}>, held array<{VALUE}>" + ", text string" * with_text
    return stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))


def term_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(term, n): how often each word occurs in all texts, counted within batches first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0).drop_null():
                counts.update(map(str.lower, TERM.findall(text.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                             names=["term", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "term string, n long").groupBy("term").agg(
        F.sum("n").alias("n"))


def disclosing_terms(pairs: DataFrame, totals: DataFrame, doubt_bits: float, contexts: int) -> DataFrame:
    """(value, term) where the word leaves at most ``doubt_bits`` of doubt about the value.

    Both must meet in at least ``contexts`` different surroundings; a word seen once
    with a value is no evidence.
    """
    met = pairs.groupBy("value", "term", "around").agg(F.sum("n").alias("n")).groupBy("value", "term").agg(
        F.sum("n").alias("together"), F.count(F.lit(1)).alias("contexts")).where(F.col("contexts") >= contexts)
    return met.join(totals, "term").where(-F.log2(F.col("together") / F.col("n")) <= doubt_bits).select("value", "term")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   doubt_bits: float = 1.0, contexts: int = 3, with_text: bool = False) -> DataFrame:
    """Each row's id, ``base`` (the values found by their form) and ``spans`` (with the disclosing words, kind ``term``).

    Both are arrays of (start, kind, stop) in code points, ``stop`` exclusive, in order
    of start and then of kind as in ``KINDS``. A word discloses a value when it stands
    anywhere in texts with it, in at least ``contexts`` different surroundings, and
    leaves at most ``doubt_bits`` bits of doubt about it: with 1, at least half
    of the word's occurrences in the corpus are in texts with that value. It is marked
    wherever it stands in these texts.

    Null and empty texts have no spans. Rows repeating an id each give a row; an empty
    table gives none. ``with_text`` adds the text.
    """
    found = _found(docs, id_col, text_col, with_text)
    held = found.select("row", F.explode("held").alias("v")).select("row", "v.*")
    # Values in fewer surroundings can't be disclosed, so their texts' words needn't be paired with them.
    repeated = held.groupBy("value").agg(F.count_distinct("around").alias("n")).where(F.col("n") >= contexts).select("value")
    held = held.join(repeated, "value", "left_semi")
    words = found.where(F.size("held") > 0).select("row", F.explode("words").alias("w")).select("row", "w.*")
    counts = words.groupBy("row", "term").agg(F.count(F.lit(1)).alias("n"))
    other = F.when(F.col("around")[0] == F.col("term"), F.col("around")[1]).otherwise(F.col("around")[0])
    pairs = held.join(counts, "row").select("value", "term", other.alias("around"), "n")
    telling = disclosing_terms(pairs, term_counts(docs, text_col), doubt_bits, contexts)
    marked = held.join(telling, "value").select("row", "term").distinct()
    added = words.join(marked, ["row", "term"]).groupBy("row").agg(
        F.collect_set(F.struct("start", F.lit("term").alias("kind"), "stop")).alias("added"))
    order = F.array(*map(F.lit, KINDS + ("term",)))
    every = F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))
    ranked = F.array_sort(F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("at"), s["kind"].alias("kind"), s["stop"].alias("stop"))))
    spans = F.transform(ranked, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_col), "base", spans.alias("spans"), *["text"] * with_text)


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Each row's id and its text with values generalised to their kind, as in ``[email]``, and disclosing words removed.

    Settings are those of ``personal_spans``. Null texts stay null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                parts, end = [], 0
                for span in spans:
                    if span["stop"] > end:
                        parts += [text[end:max(end, span["start"])], "" if span["kind"] == "term" else f"[{span['kind']}]"]
                        end = span["stop"]
                texts.append(None if text is None else "".join(parts) + text[end:])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    spans = personal_spans(docs, id_col, text_col, with_text=True, **settings)
    return spans.withColumnRenamed(id_col, "id").mapInArrow(run, f"id {kind}, text string").toDF(id_col, text_col)
