"""Plan properties: no cartesian products, nested loops or Python in the core jobs; pruned scans; and
the same results under another session time zone and partition count."""

from __future__ import annotations

import pytest
from table_checks import data_dir, spark_rows

from carepath.plans import profiles, readmission, reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [readmission.readmission_mart, readmission.qualifying_returns,
                                 reports.patient_stay_timeline, profiles.overlapping_stays])
def test_no_pairs_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_are_pruned(spark):
    plan = _plan(profiles.raw_vitals_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(" in plan
    flags = _plan(readmission.readmission_flags(spark, data_dir("sf0.001")))
    # The flags read only the two diagnosis columns they use.
    assert "ReadSchema: struct<encounter_id:string,diagnosis_code:string>" in flags
    assert "diagnosis_seq" not in flags


def test_same_result_under_other_zone_and_partitions(spark):
    root = data_dir("odd")
    before = spark_rows(readmission.readmission_mart(spark, root))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = readmission.readmission_mart(spark, root)
        assert spark_rows(after) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
