"""Pack documents into training sequences by best fit, keeping copies and single sources apart.

Documents go, longest first, into the bin with the least room that still holds
them and has no conflict: no other document of the same duplicate cluster and
fewer than ``per_source`` of the same source. Bins carry both as bitmaps. The
search starts at the tightest bin that fits and moves to the next larger room
until a compatible bin is found; bins equal in room and bitmaps are looked at
once. Shards of documents dealt by hash are packed side by side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.shared import stored
from carepath.llm.words import words

SHARD_ROWS = 16384
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def best_fit(sizes: list[int], clusters: list, sources: list, capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item; sizes are 1 to ``capacity`` and come in the order to pack."""
    repeated = {c: n for n, c in enumerate(c for c, k in Counter(clusters).items() if k > 1 and c is not None)}
    places = {s: n * per_source for n, s in enumerate(dict.fromkeys(sources))}
    full = (1 << per_source) - 1
    rooms: dict[int, dict[tuple[int, int], list[int]]] = {}
    open_rooms = 0
    bins, offsets, made = [], [], 0
    for size, cluster, source in zip(sizes, clusters, sources):
        own, at = (1 << repeated[cluster]) if cluster in repeated else 0, places[source]
        room, found = size, None
        while found is None and (larger := open_rooms >> room):
            room += (larger & -larger).bit_length() - 1
            found = next((m for m in rooms[room] if not m[0] & own and m[1] >> at & full != full), None)
            room += found is None
        if found is None:
            room, marks, bin_ = capacity, (0, 0), made
            made += 1
        else:
            marks, same = found, rooms[room][found]
            bin_ = same.pop()
            if not same:
                del rooms[room][found]
                if not rooms[room]:
                    open_rooms ^= 1 << room
        bins.append(bin_)
        offsets.append(capacity - room)
        if left := room - size:
            taken = marks[1] >> at & full
            marks = (marks[0] | own, marks[1] | (taken + 1) << at)
            rooms.setdefault(left, {}).setdefault(marks, []).append(bin_)
            open_rooms |= 1 << left
    return bins, offsets


def cut_text(text: str, capacity: int) -> list[str]:
    """The text in pieces of ``capacity`` words, each but the first beginning with a word; joined they are the text."""
    starts = [m.start() for n, m in enumerate(WORD.finditer(text)) if n % capacity == 0]
    return [text[a:b] for a, b in zip([0, *starts[1:]], [*starts[1:], len(text)])]


def piece_texts(rows: DataFrame, capacity: int) -> DataFrame:
    """(row, piece, text) from rows with their text and ``size`` in words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, texts = [], [], []
            for row, text, size in zip(*(batch.column(name).to_pylist() for name in ("row", "text", "size"))):
                pieces = [text] if size <= capacity else cut_text(text, capacity)
                rows += [row] * len(pieces)
                places += range(len(pieces))
                texts += pieces
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(places, pa.int32()), pa.array(texts, pa.string())],
                                             names=["row", "piece", "text"])

    return rows.select("row", "text", "size").mapInArrow(run, "row long, piece int, text string")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   capacity: int = 4096, per_source: int = 4, with_text: bool = False) -> DataFrame:
    """One row per piece of a document: id, ``piece``, ``start``, ``n_words``, ``bin_id``, ``bin_offset``.

    ``with_text`` adds each piece's ``text``. A sequence is its pieces' texts in
    order of ``bin_offset``; a document is its pieces' texts joined in order.

    Sizes are words. A document longer than ``capacity`` fills bins of its own
    with its leading pieces; its last piece is packed like a short document.
    Documents with the same words but for ASCII case are one duplicate cluster.
    Null and blank texts have one piece of 0 words and no bin. A null source is a
    source of its own; rows repeating an id are documents of their own.
    """
    parts = words(text_col)
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(parts).alias("size"),
        F.xxhash64(F.lower(F.array_join(parts, " "))).alias("cluster"), F.monotonically_increasing_id().alias("row"),
        *[F.col(text_col).alias("text")] * with_text))
    shards = max(1, -(-sized.count() // SHARD_ROWS))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("cluster", "ascending"), ("row", "ascending")])
        size = table["size"].to_numpy()
        bins, offsets = best_fit(size.tolist(), table["cluster"].to_pylist(), table["source"].to_pylist(), capacity, per_source)
        return pa.table({"id": table["id"], "row": table["row"], "start": table["start"], "n_words": table["size"], "shard": table["shard"],
                         "bin": np.array(bins, np.int64), "bin_offset": np.array(offsets, np.int32)})

    kind = docs.schema[id_col].dataType.simpleString()
    start = F.floor((F.col("size") - 1) / capacity).cast("int") * capacity
    last = sized.where("size > 0").select(
        "id", "source", "cluster", "row", start.alias("start"), (F.col("size") - start).alias("size"),
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
    packed = last.groupBy("shard").applyInArrow(
        pack, f"id {kind}, row long, start int, n_words int, shard bigint, bin bigint, bin_offset int").withColumn(
        "bin_id", F.concat_ws("-", F.lit("s"), "shard", "bin")).drop("shard", "bin")
    leading = sized.where(F.col("size") > capacity).select(
        "id", "row", F.explode(F.sequence(F.lit(0), start - capacity, F.lit(capacity))).alias("start")).select(
        "id", "row", "start", F.lit(capacity).alias("n_words"), F.lit(0).alias("bin_offset"),
        F.concat_ws("-", F.lit("d"), "row", "start").alias("bin_id"))
    empty = sized.where("size = 0").select("id", "row", F.lit(0).alias("start"), F.lit(0).alias("n_words"),
                                           F.lit(None).cast("int").alias("bin_offset"), F.lit(None).cast("string").alias("bin_id"))
    piece = (F.col("start") / capacity).cast("int").alias("piece")
    pieces = packed.unionByName(leading).unionByName(empty).select("*", piece)
    if with_text:
        pieces = pieces.join(piece_texts(sized, capacity), ["row", "piece"])
    return pieces.select(F.col("id").alias(id_col), "piece", "start", "n_words", "bin_id", "bin_offset", *["text"] * with_text)
