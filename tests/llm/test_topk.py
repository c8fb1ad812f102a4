"""Largest inner products against multiplying everything out; all vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from carepath.llm.topk import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_equals_full_products(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((700, 24)).astype(np.float32)
    x[300:400] = x[7]
    rows = [(i % 690, [float(c) for c in v], "clash") for i, v in enumerate(x)]
    odd = [(1000, None, ""), (1050, [float("nan")] * 24, ""), (1100, [None] * 24, ""), (1150, [], ""), (1200, [1.0, 2.0], "")]
    got = top_products(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(x.astype(np.float64) * 256).astype(np.int64)
    scores = whole @ whole.T
    expected = []
    for q, (i, _, _) in enumerate(rows):
        if i % 50 == 0:
            best = sorted(((-int(s), rows[j][0]) for j, s in enumerate(scores[q]) if j != q))[:5]
            expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_rows(spark):
    two = spark.createDataFrame([(0, [1.0, 0.5], ""), (1, [0.5, 0.5], "")], SCHEMA)
    assert [tuple(r) for r in top_products(two, F.lit(True)).orderBy("query_id").collect()] == [
        (0, 1, 1, 256 * 128 + 128 * 128), (1, 1, 0, 256 * 128 + 128 * 128)]
    assert top_products(two.limit(0), F.lit(True)).count() == 0
