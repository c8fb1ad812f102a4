"""Document quality from plain statistics of the text, by kernel ridge regression and isotonic calibration.

Random Fourier features approximate a Gaussian kernel over the statistics. Each
partition sums its part of the normal equations; the sums, whose size depends on
the number of features alone, are solved on the driver. Documents kept out of the fit then
show how often each level of the raw score is right, and a rising step function
turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.shared import stored

GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!", b"?", b"|", b"#$%&*@^~",
          b"=<>{}[]()\\/_+", b"\"'`-", b"\n", b" \t\r", bytes(range(128, 256))]
MEMBERS = np.zeros((256, len(GROUPS)))
for _n, _group in enumerate(GROUPS):
    MEMBERS[list(_group), _n] = 1


def statistics(text: bytes | None) -> np.ndarray:
    """Shares of kinds of characters, lengths of words and lines, and how much of both is repeated."""
    text = text or b""
    size = max(1, len(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ MEMBERS / size
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return np.concatenate((np.sqrt(shares), [
        np.log1p(len(words)), np.log1p(size / n), len(set(words)) / n, len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)),
        np.sqrt(sum(w.isupper() for w in words) / n), np.sqrt(sum(not w[-1:].isalnum() for w in words) / n)]))


def document_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, x): the statistics of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                np.arange(0, x.size + 1, x.shape[-1] if len(x) else 1, dtype=np.int32), x.ravel())], names=["id", "x"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, x array<double>")


def matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def rising_steps(right: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to right / n, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for a, b in zip(right, n):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            a, b, k = pools.pop()
            pools[-1] = [pools[-1][0] + a, pools[-1][1] + b, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), a / b) for a, b, k in pools])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                   features: int = 256, ridge: float = 1e-3, width: float = 3.0, seed: int = 5) -> DataFrame:
    """(id, ``score``): how likely each text deserves label 1.

    ``labels`` has the ids to learn from and their labels 0 or 1; a fifth of them,
    by a hash of the id, calibrates the score. Other labels and ids without a
    text are ignored. With fewer than 20 labelled texts every score is their share
    of label 1, or 0.5 if there are none. Null texts count as empty ones.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    measured = stored(document_statistics(docs, id_col, text_col))
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)").dropDuplicates(["id"])
    known = stored(measured.join(chosen, "id").withColumn("calibrates", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(5)) == 0))
    count, right = known.agg(F.count(F.lit(1)), F.sum("label")).first()
    if count < 20:
        return measured.select(F.col("id").alias(id_col), F.lit(right / count if count else 0.5).alias("score"))
    size = len(GROUPS) + 7
    spread = known.agg(*(f(F.col("x")[k]) for k in range(size) for f in (F.avg, F.stddev_pop))).first()
    mean, scale = np.array(spread[::2]), np.maximum(np.array(spread[1::2]), 1e-3)
    rng = np.random.default_rng(seed)
    directions, shifts = rng.standard_normal((size, features)) / width, rng.uniform(0, 2 * np.pi, features)

    def waves(x: np.ndarray) -> np.ndarray:
        """The texts' Fourier features, the plain statistics and a constant."""
        z = np.clip((x - mean) / scale, -8, 8)
        return np.hstack((np.sqrt(2 / features) * np.cos(z @ directions + shifts), z / 10, np.ones((len(x), 1))))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            phi = waves(matrix(batch.column(0), batch.num_rows))
            total = total + phi.T @ np.column_stack((phi, batch.column(1).to_numpy()))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "part": list(total)})

    def added(table: pa.Table) -> pa.Table:
        return pa.table({"row": table["row"][:1], "part": [np.sum([p.values.to_numpy() for p in table["part"]], axis=0)]})

    parts = known.where("NOT calibrates").select("x", "label").mapInArrow(sums, "row bigint, part array<double>")
    rows = parts.groupBy("row").applyInArrow(added, "row bigint, part array<double>").orderBy("row").collect()
    equations = np.array([r["part"] for r in rows])
    weights = np.linalg.solve(equations[:, :-1] + ridge * count * np.eye(len(equations)) / 100, equations[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.clip(waves(matrix(batch.column("x"), batch.num_rows)) @ weights, -0.5, 1.5)
            rest = [batch.column(c) for c in batch.schema.names if c != "x"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(np.round(level * 200).astype(np.int32))],
                                             names=[*(c for c in batch.schema.names if c != "x"), "level"])

    held = known.where("calibrates").select("x", "label").mapInArrow(raw, "label int, level int").groupBy("level").agg(
        F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy("level").collect()  # at most 401 levels
    levels = np.array([r["level"] for r in held], float)
    steps = rising_steps(np.array([r["right"] + right / count for r in held], float), np.array([r["n"] + 1 for r in held], float))
    scored = measured.mapInArrow(raw, f"id {kind}, level int")
    table = F.array(*(F.lit(float(s)) for s in np.interp(np.arange(-100, 301), levels, steps))) if len(levels) else None
    score = F.get(table, F.col("level") + 100) if table is not None else F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("level") / 200))
    return scored.select(F.col("id").alias(id_col), score.alias("score"))
