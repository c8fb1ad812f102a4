"""Erasing patients from small stored tables made up for the test."""

import datetime as dt
import os

from carepath.plans.erasure import erase_patients, without_patients
from carepath.plans.mart import readmission_mart
from carepath.sources.history import VersionHistory
from carepath.sources.tables import DIAGNOSES_SCHEMA, ENCOUNTERS_SCHEMA, VITALS_SCHEMA

T = dt.datetime(2024, 5, 1, 8)
EARLIER, LATER = "2024-06-01 00:00:00", "2024-06-02 00:00:00"


def test_nothing_of_an_erased_patient_stays(spark, tmp_path):
    stay = ("Inpatient", "Urgent", T, None)
    # e2 is also recorded under another patient, e3 under another spelling of the key.
    encounters = [("e1", "p1", *stay), ("e2", "p1", *stay), ("e2", "p2", *stay), ("e3", " P1 ", *stay), ("e4", "p2", *stay), ("e4", "p2", *stay)]
    diagnoses = [("d1", "e1", "p2", "I10", 1, T), ("d2", "e4", "p2", "I10", 1, T), ("d3", "e4", "P1", "I10", 2, T), ("d4", "lost", "p3", "I10", 1, T)]
    vitals = [("v1", "e3", "p3", T, 70, 97), ("v2", "e4", "p2", T, None, 97)]
    dispositions = [("e1", "Home"), ("e4", "Home"), (None, "Home")]
    rows = {"encounters": (encounters, ENCOUNTERS_SCHEMA), "diagnoses": (diagnoses, DIAGNOSES_SCHEMA), "vitals": (vitals, VITALS_SCHEMA),
            "dispositions": (dispositions, "encounter_id string, disposition string")}
    tables = {name: VersionHistory(spark, f"erasure_{name}", str(tmp_path)) for name in (*rows, "analyst_table")}
    raw = {name: tables[name].publish(spark.createDataFrame(*given), EARLIER) for name, given in rows.items()}
    tables["analyst_table"].publish(readmission_mart(raw["encounters"], raw["diagnoses"], raw["vitals"], EARLIER), EARLIER)

    def erase(*keys):
        counts = erase_patients(spark, tables, spark.createDataFrame([(k,) for k in keys], "patient_key string"), LATER).collect()
        assert all([os.path.exists(v.path) for v in history.versions] == [False] * (len(history.versions) - 1) + [True]
                   for history in tables.values())
        return {r.table_name: (r.rows_before, r.rows_after) for r in counts}

    def stored(name):
        return sorted(map(tuple, spark.table(f"erasure_{name}").collect()), key=str)

    assert erase("nobody") == {"encounters": (6, 6), "diagnoses": (4, 4), "vitals": (2, 2), "dispositions": (3, 3), "analyst_table": (3, 3)}
    assert erase("p1", "p1 ") == {"encounters": (6, 2), "diagnoses": (4, 2), "vitals": (2, 1), "dispositions": (3, 2), "analyst_table": (3, 1)}
    for _ in range(2):
        assert stored("encounters") == [encounters[4]] * 2
        assert stored("diagnoses") == [diagnoses[1], diagnoses[3]] and stored("vitals") == [vitals[1]]
        assert [r[:6] for r in stored("analyst_table")] == [("p2", "e4", T, None, "Urgent", 1)]
        erase("p1")


def test_readings_are_not_sorted_to_leave_patients_out(spark, capsys):
    vitals = spark.createDataFrame([("v1", "e1", "p1", T, 70, 97), ("v2", "e2", "p2", T, 70, 97), ("v2", "e2", "p2", T, 70, 97),
                                    ("v3", "e3", " P3", T, 70, 97)], VITALS_SCHEMA)
    kept = without_patients(vitals, spark.createDataFrame([("e1",)], "encounter_id string"), spark.createDataFrame([("P3",)], "erased_key string"))
    kept.explain()
    assert [r.vital_id for r in kept.collect()] == ["v2", "v2"]
    top_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in top_join
