"""The risk score ranks actual returns better than chance on held-out later stays."""

from __future__ import annotations

from table_checks import data_dir
from pyspark.sql import functions as F

from carepath.operators import encounters as enc_ops
from carepath.operators import returns as ret_ops
from carepath.plans import risk_model as M
from carepath.sources.tables import read_table


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for s in pos:
        lo = bisect.bisect_left(neg_sorted, s)
        hi = bisect.bisect_right(neg_sorted, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_scores_rank_returns(spark, tmp_path):
    root = data_dir("sf0.1")
    scores = M.readmission_risk_model(spark, root, str(tmp_path))
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    flags = ret_ops.readmission_flags(index, read_table(spark, root, "diagnoses"))
    rows = scores.join(flags, "encounter_id").select("risk_score", "is_readmitted").collect()
    assert len(rows) >= 1000
    assert all(0.0 <= r[0] <= 1.0 for r in rows)
    assert _auc([(r[0], r[1]) for r in rows]) >= 0.60
    assert scores.where(F.col("risk_score").isNull()).count() == 0


def test_features_are_computed_once(spark, tmp_path):
    """The stays are made up."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def label(n):
        computed.add(1)
        return float(n % 2)

    stays = spark.range(40).select(F.col("id").cast("string").alias("encounter_id"), label.asNondeterministic()("id").alias("label"),
                                   F.col("id").alias("admitted_us"), *(F.col("id").cast("double").alias(name) for name in M.FEATURES))
    stays = stays.withColumn("admitted_us", F.when(F.col("label") >= 0, F.col("admitted_us")))
    assert M.train_and_score(spark, stays, str(tmp_path)).count() > 0
    assert computed.value == 40
