"""Near-duplicate vectors by p-stable hashing for Euclidean distance.

Unit vectors with cosine c are sqrt(2 - 2c) apart. Each hash table projects
them on random Gaussian directions and cuts every projection into cells of one
width; vectors in the same cell on all of a table's projections meet and have
their exact cosine computed in double precision. The number of projections
grows with the number of vectors, so that unrelated vectors seldom meet, and
the number of tables follows from the recall asked for at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.shared import comparison_cells, connected_components, merged, stored

WIDTH = 2.0
PER_BUCKET = 64
CELL_ROWS = 8192
MOST_PER_KEY = 4096
MOST_PRODUCTS = 1 << 18


def usable(vector: Column) -> Column:
    """True where every component is present and finite and there is at least one."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """The chance that two points this far apart share a cell of one projection."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_sizes(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables for so many vectors."""
    near, far = meeting_chance(math.sqrt(max(1e-6, 2 - 2 * min_cosine))), meeting_chance(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(1.0, vectors / PER_BUCKET)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections))


def unit_rows(flat: np.ndarray, rows: int) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision; scaled first, so that squares don't overflow."""
    x = flat.astype(np.float64).reshape(rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def bucket_keys(vectors: DataFrame, projections: int, tables: int, seed: int) -> DataFrame:
    """Add ``keys``: the bucket of each vector in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy()
            keys = np.empty((batch.num_rows, tables), np.int64)
            for size in np.unique(lengths):
                rng = np.random.default_rng([seed, int(size)])
                directions = rng.standard_normal((size, tables * projections))
                shifts = rng.uniform(0, WIDTH, tables * projections)
                mix = rng.integers(1 << 62, size=(tables, projections), dtype=np.int64) | 1
                names = rng.integers(1 << 62, size=tables, dtype=np.int64)
                at = np.flatnonzero(lengths == size)
                units = unit_rows(column.take(pa.array(at)).flatten().to_numpy(), len(at))
                cells = np.floor((units @ directions + shifts) / WIDTH).astype(np.int64)
                keys[at] = (cells.reshape(len(at), tables, projections) * mix).sum(axis=2) + names
            offsets = np.arange(0, keys.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, keys.ravel())], names=[*batch.schema.names, "keys"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{kinds}, keys array<bigint>")


def count_links(table: pa.Table, min_cosine: float, block: int = 256) -> pa.Table:
    """Linked copies of each vector of a cell, and a member of its group there.

    A pair that also meets in an earlier table is counted there alone.
    """
    table = table.sort_by("key").combine_chunks()
    key, side, at = (table[c].to_numpy() for c in ("key", "side", "at"))
    copies = table["copies"].to_numpy()
    keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(key), -1)
    column = table["vector"].combine_chunks()
    lengths = column.value_lengths().to_numpy()
    found, labels = np.zeros(len(key), np.int64), np.arange(len(key))
    edges = np.concatenate((np.flatnonzero(np.diff(key)) + 1, [len(key)]))
    start = 0
    while start < len(key):
        stop = int(edges[min(np.searchsorted(edges, start + block), len(edges) - 1)])
        for size in np.unique(lengths[start:stop]):
            rows = start + np.flatnonzero(lengths[start:stop] == size)
            units = unit_rows(column.take(pa.array(rows)).flatten().to_numpy(), len(rows))
            step = max(1, MOST_PRODUCTS // len(rows))
            for q in range(0, len(rows), step):
                i, j = np.nonzero(units[q:q + step] @ units.T >= min_cosine)
                i, j = rows[i + q], rows[j]
                due = (i < j) & (key[i] == key[j]) & ((side[i] == 0) | (side[i] != side[j]))
                i, j = i[due], j[due]
                first = (keys[i] == keys[j]).argmax(axis=1) == at[i]
                i, j = i[first], j[first]
                np.add.at(found, i, copies[j])
                np.add.at(found, j, copies[i])
                labels = merged(labels, i, j)
        start = stop
    linked = np.flatnonzero(found)
    return pa.table({"node": table["node"].take(linked), "n": found[linked], "other": table["node"].take(labels[linked])})


def embedding_groups(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     min_cosine: float = 0.95, recall: float = 0.998, seed: int = 7) -> DataFrame:
    """Each row's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is at least ``min_cosine``; ``recall`` is the
    chance to find a pair exactly at that threshold, and closer pairs are likelier
    found. ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id reachable by links and ``kept`` marks the rows that carry it.
    Equal vectors are compared once and counted as often as they occur. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, and vectors of different lengths never link.
    """
    vector = F.col(vector_col)
    rows = embeddings.select(F.col(id_col).alias("id"), F.when(
        usable(vector) & F.exists(vector, lambda x: x != 0), vector).alias("vector"))
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    projections, tables = table_sizes(distinct.count(), min_cosine, recall)
    hashed = stored(bucket_keys(distinct.where("node IS NOT NULL"), projections, tables, seed))
    keyed = hashed.select("*", F.posexplode("keys").alias("at", "key"))
    cells = comparison_cells(keyed, "key", F.xxhash64("node"), CELL_ROWS, MOST_PER_KEY)
    kind = embeddings.schema[id_col].dataType.simpleString()
    found = stored(cells.groupBy("cell").applyInArrow(
        lambda table: count_links(table, min_cosine), f"node {kind}, n bigint, other {kind}"))
    groups = connected_components(found, "node", "other")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    classes = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))
