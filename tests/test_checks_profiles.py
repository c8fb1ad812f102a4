"""Quality checks, schema tests and raw-table profiles against their SQL statements."""

from __future__ import annotations

import pytest
from table_checks import assert_same, data_dir

from carepath.plans import checks as C
from carepath.plans import profiles as P

JOBS = [
    (C.check_freshness, C.CHECK_FRESHNESS_SQL),
    (C.check_missing, C.CHECK_MISSING_SQL),
    (C.check_range, C.CHECK_RANGE_SQL),
    (C.check_reference, C.CHECK_REFERENCE_SQL),
    (C.null_key_rows, C.NULL_KEY_ROWS_SQL),
    (C.test_mart_schema, C.TEST_MART_SCHEMA_SQL),
    (C.scan_mart_quality, C.SCAN_MART_QUALITY_SQL),
    (C.orphan_rows, C.ORPHAN_ROWS_SQL),
    (P.completeness_profile, P.COMPLETENESS_PROFILE_SQL),
    (P.category_profile, P.CATEGORY_PROFILE_SQL),
    (P.code_variants, P.CODE_VARIANTS_SQL),
    (P.duplicate_key_report, P.DUPLICATE_KEY_REPORT_SQL),
    (P.raw_vitals_range, P.RAW_VITALS_RANGE_SQL),
    (P.readings_outside_stay, P.READINGS_OUTSIDE_STAY_SQL),
    (P.overlapping_stays, P.OVERLAPPING_STAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_stored_rows_that_differ(spark):
    """Rows made up for the test: one equal up to rounding, one changed, one missing, one left over."""
    schema = "encounter_id string, a double, b string, _loaded_at string"
    stored = spark.createDataFrame([("same", 0.3, None, "x"), ("other", 1.0, "u", "x"), ("old", None, None, "x")], schema)
    fresh = spark.createDataFrame([("same", 0.1 + 0.2, None, "y"), ("other", None, "v", "y"), ("new", None, None, "y")], schema)
    got = sorted((r[0], r[1], r[2]) for r in C.differing_rows(stored, fresh).collect())
    assert got == [("new", "missing", None), ("old", "extra", None), ("other", "changed", ["a", "b"])]
    assert C.differing_rows(stored, stored).count() == 0


@pytest.mark.parametrize("job", [C.orphan_rows, P.readings_outside_stay])
def test_readings_are_not_sorted_to_find_their_stay(spark, capsys, job):
    """A stay with a large share of all readings would have to fit in one task's memory."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job(spark, data_dir("odd")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
