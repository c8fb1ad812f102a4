"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits; bit b is set when more than half of the document's
word shingles have bit b set in their XXH64 hash. Two fingerprints at most
``radius`` bits apart agree on at least two of ``radius + 2`` parts of their
bits, so every pair to link meets under one of the part pairs. What meets is
compared bit plane by bit plane: one machine word holds the same bit of 64
fingerprints, and a carry-save counter of a few words counts the differing
bits of all of them together. A comparison ends once all counts exceed the
radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.shared import comparison_cells, connected_components, merged, stored

SEED = 42
CELL_ROWS = 16384
MOST_PER_KEY = 8192
# A fingerprint is common when more than one in this many rows has it, so there are fewer common ones than this.
COMMON_PART = 1000
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 where it has no words.

    Lower-cases A-Z and splits at ASCII white space. Texts with fewer words
    than a shingle hash their whole word sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 65536):
        part = hashes[start:start + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of each row's whole text, as a signed long with the same 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def bit_planes(marks: np.ndarray) -> np.ndarray:
    """Word w of plane b holds bit b of fingerprints 64 w to 64 w + 63."""
    bits = np.zeros((-(-len(marks) // 64) * 64, 64), np.uint8)
    bits[:len(marks)] = np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, skip: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, lane) at most ``radius`` bits apart, without the lanes whose bit is set in ``skip``.

    The counters start so high that one more than ``radius`` differing bits overflow them.
    """
    live, over = np.arange(len(queries)), skip.copy()
    size = radius.bit_length()
    start = (1 << size) - 1 - radius
    counters = [np.full(over.shape, ALL if start >> k & 1 else np.uint64(0)) for k in range(size)]
    for b in range(64):
        ones = (queries[live] >> np.uint64(b)) & np.uint64(1)
        carry = planes[b] ^ (np.uint64(0) - ones)[:, None]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if b % 8 == 7:
            stay = (over != ALL).any(axis=1)
            if not stay.all():
                live, over, counters = live[stay], over[stay], [c[stay] for c in counters]
            if not len(live):
                break
    hits = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")
    query, lane = np.nonzero(hits)
    return live[query], lane


def linked_groups(marks: np.ndarray, keys: np.ndarray, radius: int, block: int = 256) -> np.ndarray:
    """Group labels of fingerprints sorted by key, linking those of one key within the radius."""
    labels = np.arange(len(marks))
    edges = np.concatenate((np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
    start = 0
    while start < len(marks):
        stop = int(edges[min(np.searchsorted(edges, start + block), len(edges) - 1)])
        planes = bit_planes(marks[start:stop])
        lanes = np.arange(planes.shape[1] * 64)
        for q in range(start, stop, block):
            own = np.arange(q, min(q + block, stop)) - start
            skip = np.packbits((lanes <= own[:, None]) | (lanes >= stop - start), axis=1, bitorder="little").view(np.uint64)
            a, b = within_radius(marks[own + start], planes, skip, radius)
            labels = merged(labels, own[a] + start, b + start)
        start = stop
    return labels


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   radius: int = 2) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links.

    Two documents link when their fingerprints differ in at most ``radius``
    bits. Null and blank texts have fingerprint zero and link with each other.
    Rows repeating an id each give a row. Null ids name no component: a group
    of null ids alone has component null. An empty table gives no rows.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = marks.groupBy("fp").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n"))
    masks = []
    parts, first = radius + 2, 0
    for k in range(parts):
        width = (64 - first) // (parts - k)
        masks.append(((1 << width) - 1) << first)
        first += width
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    keyed = distinct.where("node IS NOT NULL").select("fp", "node", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)))).alias("key"))
    cells = comparison_cells(keyed, "key", F.xxhash64("fp"), CELL_ROWS, MOST_PER_KEY)

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        labels = linked_groups(table["fp"].to_numpy().view(np.uint64), table["key"].to_numpy(), radius)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": table["node"].take(moved), "b": table["node"].take(labels[moved])})

    kind = docs.schema[id_col].dataType.simpleString()
    links = cells.select("fp", "node", "key", "cell").groupBy("cell").applyInArrow(link, f"a {kind}, b {kind}")
    groups = distinct.join(connected_components(links), "node", "left")
    roots = stored(groups.select("fp", F.coalesce("component", "node").alias("component_id"), "n"))
    # Rows of common fingerprints stay where they are; the others are few for each, so they spread evenly.
    common = F.broadcast(roots.where(F.col("n") * COMMON_PART > marks.count()))
    found = marks.join(common, "fp").unionByName(marks.join(common, "fp", "left_anti").join(roots, "fp"))
    return found.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                      radius: int = 2) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Rows repeating an id are one document, which stays if any of its rows is
    its group's smallest. Rows with a null id stay.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, radius)
    copies = groups.groupBy(id_col).agg(F.max(F.col(id_col) == F.col("component_id")).alias("stays")).where("NOT stays")
    return docs.join(copies.select(id_col), id_col, "left_anti").select(docs.columns)
