"""What the operators of this package share: intermediate tables, comparison cells, connected groups."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.session import shared_dir


def scratch_dir(spark: SparkSession) -> str:
    """A new folder name on the shared storage that ``spark.checkpoint.dir`` names.

    A local master may leave the setting out and gets a temporary folder; a
    cluster may not, because its executors don't share local disks.
    """
    name = f"intermediate-{uuid.uuid4().hex[:12]}"
    if spark.conf.get("spark.checkpoint.dir", None):
        return shared_dir(spark, name)
    if spark.sparkContext.master.startswith("local["):
        return f"{tempfile.mkdtemp(prefix='carepath-')}/{name}"
    return shared_dir(spark, name)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the plan, is computed once, and outlives lost
    executors. It stays until the storage's own retention removes it, because
    results may still be read lazily from it.
    """
    path = scratch_dir(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def comparison_cells(keyed: DataFrame, key: str, spread: Column, cell_rows: int, most: int) -> DataFrame:
    """Deal the rows of each key to cells of bounded size in which every pair of the key's rows meets once.

    Adds ``cell`` (long) and ``side`` (int). Small keys share a cell, with
    side 0 throughout. A key with more than ``most`` rows is split into slices
    by the hash ``spread``; each slice gets a cell of its own (side 0) and each
    two slices get one (sides 1 and 2, where only pairs across sides are due).
    """
    sizes = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > most).select(key, F.ceil(F.col("_n") / most).cast("int").alias("_slices"))
    total = keyed.count()
    cells = max(1, -(-total // cell_rows))
    mine = F.pmod(spread, F.col("_slices")).cast("int")
    meet = F.when(F.col("_slices").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("_slices") - 1))
    dealt = keyed.join(large, key, "left").withColumn("_mine", mine).withColumn("_other", F.explode(meet))
    return dealt.select(
        *keyed.columns,
        F.when(F.col("_slices").isNull(), F.pmod(F.xxhash64(key), F.lit(cells)))
        .otherwise(F.xxhash64(key, F.least("_mine", "_other"), F.greatest("_mine", "_other"))).alias("cell"),
        F.when(F.col("_mine") < F.col("_other"), 1).when(F.col("_mine") > F.col("_other"), 2).otherwise(0).alias("side"))


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group labels after joining the groups of each pair (a, b); a group is named by its smallest index."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Alternates two rewritings of the links until they stay the same: every
    larger neighbour of a node moves to the node's smallest neighbour, then
    every smaller one does. The number of links never grows, each step is an
    aggregation and an equi-join, and rounds grow with the logarithm of the
    longest path.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).distinct()
    before = None
    while True:
        edges = stored(edges)
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
        if now == before or now[0] == 0:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
                edges.select(F.col("u").alias("node"), F.col("u").alias("component"))).distinct()
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = edges.join(lowest, "u").select("v", F.col("m").alias("u")).where("v != u").distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        edges = large.join(lowest, "v").select(
            F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u"))))
            .alias("e")).select("e.*").where("v != u").distinct()
