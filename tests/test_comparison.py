"""Comparison stays against their SQL statement, and the search against a plain loop."""

from random import Random

import pytest
from table_checks import assert_same, data_dir

from carepath.operators.matching import DAY, nearest_of_others
from carepath.plans.comparison import MATCHED_COMPARISON_STAYS_SQL, matched_comparison_stays


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder):
    assert_same(matched_comparison_stays(spark, data_dir(folder)), MATCHED_COMPARISON_STAYS_SQL, data_dir(folder))


def test_search_equals_a_plain_loop(spark):
    """Few patients and few different times, so that ties and days of one patient alone are common."""
    random = Random(3)
    rows = [(random.choice("ab"), random.randrange(-40, 40) * DAY // 4, random.choice("pqr"), f"{n:03d}") for n in range(300)]
    cases, candidates = rows[:120], [r for r in rows[120:] if r[0] == "a" or r[2] == "p"]
    schema = "kind string, at long, patient string, id string"
    got = nearest_of_others(spark.createDataFrame(cases, schema), spark.createDataFrame(candidates, schema), ["kind"]).collect()
    expected = {}
    for kind, at, patient, name in cases:
        near = [(abs(t - at), other) for k, t, p, other in candidates if k == kind and p != patient]
        if near:
            expected[name] = min(near)
    assert {r.id: (r.micros_apart, r.match_id) for r in got} == expected and len(expected) < len(cases)
