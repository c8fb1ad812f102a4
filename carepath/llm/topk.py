"""Exact largest inner products, pruned by segment means and deviations.

A vector cut into segments of length l is summed up by each segment's mean and
deviation. The squared distance of two vectors is at least the sum of
l ((difference of means)^2 + (difference of deviations)^2), which bounds their
inner product from above. Few long segments rule out most candidates at little
cost, more and shorter ones most of the rest; only what survives is multiplied
out in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.embeddings import usable
from carepath.llm.shared import stored

LEVELS = (2, 8, 16)
QUERY_ROWS = 4096


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that plain squared distances of them are the bound."""
    parts = []
    for part in np.array_split(x, min(segments, x.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        parts += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(parts, axis=1)


def best_products(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """For each query the positions and scores of its k best rows: highest score, then smallest id.

    ``own`` is each query's position among the rows, or -1.
    """
    wide, asked = rows.astype(np.float64), queries.astype(np.float64)
    # |q|^2 + |x|^2 - distance^2 = 2 q.x, so the bound is the product of the statistics.
    levels = [(segment_statistics(asked, s), segment_statistics(wide, s)) for s in LEVELS]
    slack = 1e-9 * np.sqrt((asked ** 2).sum(axis=1)) * np.sqrt((wide ** 2).sum(axis=1).max(initial=0)) + 1e-6
    for n, query in enumerate(queries):
        room = min(k, len(rows) - int(own[n] >= 0))
        if room <= 0:
            yield np.empty(0, np.int64), np.empty(0, np.int64)
            continue
        bound = levels[0][1] @ levels[0][0][n]
        if own[n] >= 0:
            bound[own[n]] = -np.inf
        some = min(4 * k, len(rows))
        first = np.argpartition(-bound, some - 1)[:some]
        first = first[bound[first] > -np.inf]
        least = np.partition(rows[first] @ query, len(first) - room)[len(first) - room]
        left = np.flatnonzero(bound >= least - slack[n])
        for asked_stats, row_stats in levels[1:]:
            left = left[row_stats[left] @ asked_stats[n] >= least - slack[n]]
        score = rows[left] @ query
        order = np.lexsort((ids[left], -score))[:k]
        yield left[order], score[order]


def top_products(embeddings: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                 k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): each query row's k highest integer inner products with the other rows.

    Components become floor(scale * x). Ties go to the smaller id. Every row
    but the query's own is a candidate, also rows repeating its id. Vectors that
    are null, empty or hold null or non-finite components take no part, and
    vectors of different lengths don't meet. Queries and rows are cut into
    blocks, and each pair of blocks is one task's work.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(embeddings.where(usable(F.col(vector_col))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), whole.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks = max(1, -(-total // min(131072, max(8192, total // 64))))
    query_blocks = max(1, -(-asking // QUERY_ROWS))
    size, spread = F.size("vector"), F.xxhash64("row")
    candidates = rows.select(
        "row", "id", "vector", F.lit(False).alias("asks"), F.pmod(spread, F.lit(row_blocks)).alias("r"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1))).alias("q"))
    queries = rows.where("asks").select(
        "row", "id", "vector", "asks", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1))).alias("r"),
        F.pmod(spread, F.lit(query_blocks)).alias("q"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        asks, names = table["asks"].to_numpy(zero_copy_only=False), table["row"].to_numpy()
        asked, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        others = others[np.argsort(names[others])]
        near = np.searchsorted(names[others], names[asked])
        near = np.where((near < len(others)) & (names[others[np.minimum(near, len(others) - 1)]] == names[asked]), near, -1) \
            if len(others) else np.full(len(asked), -1)
        ids = table["id"].take(others)
        order = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        hits = [(np.full(len(at), q), at, score) for q, (at, score) in
                zip(asked, best_products(vectors[asked], near, vectors[others], order, k))]
        q, at, score = (np.concatenate(c) if hits else np.empty(0, np.int64) for c in (zip(*hits) if hits else ((), (), ())))
        return pa.table({"row": names[q.astype(np.int64)], "query_id": table["id"].take(q.astype(np.int64)),
                         "id": ids.take(at.astype(np.int64)), "score": score.astype(np.int64)})

    kind = embeddings.schema[id_col].dataType.simpleString()
    best = candidates.unionByName(queries).groupBy("r", "q", size.alias("size")).applyInArrow(
        search, f"row bigint, query_id {kind}, id {kind}, score bigint")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
