"""How the final readings of a stay are found. All rows are made up."""

from __future__ import annotations

from datetime import datetime

from carepath.operators.vitals import vitals_in_window
from carepath.sources.tables import VITALS_SCHEMA


def test_readings_are_not_sorted_to_find_their_window(spark, capsys):
    """Sorted readings of a stay with a large share of them all would be spilled to disk."""
    end = datetime(2024, 3, 2, 7)
    ends = spark.createDataFrame([("E1", end), ("E2", None)], "encounter_id string, end_of_encounter timestamp_ntz")
    vitals = spark.createDataFrame([(f"V{day}", stay, "P1", datetime(2024, 3, day, 7), 60, 97) for day in (1, 2, 3) for stay in ("E1", "E2")],
                                   VITALS_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = vitals_in_window(ends, vitals)
        found.explain()
        assert sorted(r.vital_id for r in found.collect()) == ["V1", "V2"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
