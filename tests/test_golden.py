"""The analyst table of random stays against a plain loop over all pairs, and boundary cases.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest

from carepath.plans.mart import readmission_mart
from carepath.sources.tables import DIAGNOSES_SCHEMA, ENCOUNTERS_SCHEMA, VITALS_SCHEMA


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _frames(spark, encounters, codes, readings):
    enc = spark.createDataFrame(
        [(e, p, et, at, T(a), T(d) if d else None) for e, p, et, at, a, d in encounters], ENCOUNTERS_SCHEMA)
    pat = {e[0]: e[1] for e in encounters}
    dx = spark.createDataFrame(
        [(f"D{e}{i}", e, pat.get(e, "P?"), c, i + 1, dt.datetime(2024, 1, 1)) for e, cs in codes.items()
         for i, c in enumerate(cs)], DIAGNOSES_SCHEMA)
    vit = spark.createDataFrame(
        [(f"V{i}", e, pat.get(e, "P?"), T(t), hr, sp) for i, (e, t, hr, sp) in enumerate(readings)], VITALS_SCHEMA)
    return enc, dx, vit


def _mart(spark, encounters, codes, readings):
    enc, dx, vit = _frames(spark, encounters, codes, readings)
    rows = readmission_mart(enc, dx, vit, "2025-01-01 00:00:00").collect()
    return {r["encounter_id"]: r for r in rows}


def _plain_days(encounters, codes):
    """Each index stay's days to its earliest return, by comparing every stay with every other."""
    index = [e for e in encounters if e[3] != "Elective"]
    found = {}
    for stay, patient, _, _, admitted, discharged in index:
        anchor = T(discharged or admitted)
        days = [(T(other[4]).date() - anchor.date()).days for other in index
                if other[0] != stay and other[1] == patient and anchor < T(other[4]) <= anchor + dt.timedelta(days=30)
                and (discharged or set(codes.get(stay, [])) & set(codes.get(other[0], [])))]
        found[stay] = min(days, default=None)
    return found


def test_random_stays_equal_a_plain_loop(spark):
    random = Random(8)
    encounters, codes = [], {}
    for n in range(600):
        admitted = dt.datetime(2023, 1, 1) + dt.timedelta(hours=random.randrange(0, 24 * 120, 6))
        # Some discharges lie before the admission, and some stays are open.
        discharged = random.choice([None, str(admitted + dt.timedelta(hours=random.randrange(-48, 240, 6)))])
        kind = random.choice(["Urgent", "Emergency", "Elective", "elective"])
        encounters.append((f"S{n}", f"P{random.randrange(n % 80 + 1)}", "Inpatient", kind, str(admitted), discharged))
        codes[f"S{n}"] = random.choices(["A", "B", "C", "D", "E"], k=random.randrange(3))
    mart = _mart(spark, encounters, codes, [])
    expected = _plain_days(encounters, codes)
    assert {stay: row["days_to_readmission"] for stay, row in mart.items()} == expected
    assert all(row["is_readmitted"] == (expected[stay] is not None) and row["dx_count"] == len(codes[stay]) for stay, row in mart.items())
    assert len({days for days in expected.values()}) > 20


D = "2023-06-01 10:00:00"


@pytest.mark.parametrize("return_at,expected", [
    ("2023-06-01 10:00:00", None),   # exactly at the discharge
    ("2023-06-01 09:00:00", None),   # before it
    ("2023-06-01 10:00:01", 0),      # one second later
    ("2023-07-01 10:00:00", 30),     # exactly 30 days
    ("2023-07-01 10:00:01", None),   # one second past 30 days
    ("2023-06-02 00:30:00", 1),      # next calendar day, 14.5 hours later
])
def test_return_window_edges(spark, return_at, expected):
    mart = _mart(spark, [("A", "P", "Inpatient", "Urgent", "2023-05-30 08:00:00", D),
                         ("B", "P", "Inpatient", "Emergency", return_at, None)], {}, [])
    assert mart["A"]["days_to_readmission"] == expected
    assert mart["A"]["is_readmitted"] is (expected is not None)


def test_elective_return_does_not_count(spark):
    mart = _mart(spark, [("A", "P", "Inpatient", "Urgent", "2023-05-30 08:00:00", D),
                         ("B", "P", "Inpatient", "Elective", "2023-06-05 08:00:00", None),
                         ("C", "P", "Inpatient", "elective", "2023-06-20 08:00:00", None)], {}, [])
    assert "B" not in mart and "C" in mart       # the filter is exact text
    assert mart["A"]["days_to_readmission"] == 19


def test_open_stay_needs_a_shared_code(spark):
    encounters = [("A", "P", "Inpatient", "Urgent", "2023-06-01 08:00:00", None),
                  ("B", "P", "Inpatient", "Urgent", "2023-06-06 08:00:00", "2023-06-07 08:00:00"),
                  ("C", "P", "Inpatient", "Urgent", "2023-06-10 08:00:00", "2023-06-11 08:00:00"),
                  ("X", "Q", "Inpatient", "Urgent", "2023-06-01 08:00:00", None),
                  ("Y", "Q", "Inpatient", "Urgent", "2023-06-02 08:00:00", None)]
    codes = {"A": ["K44", "I10"], "B": ["J45"], "C": ["I10", "I10"], "Y": ["K44"]}
    mart = _mart(spark, encounters, codes, [])
    assert mart["A"]["days_to_readmission"] == 9
    assert mart["C"]["dx_count"] == 2            # the same code twice counts twice
    assert mart["X"]["is_readmitted"] is False   # the index side has no diagnoses


def test_vitals_window_edges(spark):
    encounters = [("A", "P", "Inpatient", "Urgent", "2023-05-30 08:00:00", D),
                  ("B", "P2", "Inpatient", "Urgent", "2023-05-30 08:00:00", D),
                  ("C", "P3", "Inpatient", "Urgent", "2023-05-30 08:00:00", D),
                  ("O", "P4", "Inpatient", "Urgent", "2023-05-30 08:00:00", None)]
    readings = [("A", "2023-05-31 10:00:00", 70, None), ("A", D, 80, 95),
                ("B", "2023-05-31 09:59:59", 70, 95), ("B", "2023-06-01 10:00:01", 70, 95),
                ("C", "2023-06-01 09:00:00", 60, 90),
                ("O", "2023-05-31 12:00:00", 90, 99), ("O", "2023-06-02 12:00:00", None, None),
                ("Z", "2023-06-01 09:00:00", 300, 10)]   # an unknown stay
    mart = _mart(spark, encounters, {}, readings)
    a, b, c, o = mart["A"], mart["B"], mart["C"], mart["O"]
    assert (a["avg_heart_rate_final_24h"], a["var_heart_rate_final_24h"]) == (75.0, 50.0)
    assert (a["avg_spo2_final_24h"], a["var_spo2_final_24h"], a["min_spo2_final_24h"]) == (95.0, None, 95)
    assert all(b[k] is None for k in ("avg_heart_rate_final_24h", "min_spo2_final_24h"))
    assert c["avg_heart_rate_final_24h"] == 60.0 and c["var_heart_rate_final_24h"] is None
    # The open stay's window ends at its last reading, although both measures are NULL.
    assert o["avg_heart_rate_final_24h"] is None and o["min_spo2_final_24h"] is None
    assert "Z" not in mart


def test_conflicting_copies_are_left_out(spark):
    encounters = [("A", "P", "Inpatient", "Urgent", "2023-05-30 08:00:00", D),
                  ("A", "P", "Inpatient", "Urgent", "2023-05-30 08:00:00", D),
                  ("B", "P", "Inpatient", "Urgent", "2023-06-05 08:00:00", None),
                  ("B", "P", "Inpatient", "Urgent", "2023-06-05 08:00:00", "2023-06-06 08:00:00")]
    mart = _mart(spark, encounters, {}, [])
    assert set(mart) == {"A"} and mart["A"]["is_readmitted"] is False


def test_prior_stay_count_edges(spark):
    from carepath.operators.encounters import index_encounters
    from carepath.operators.timeline import with_prior_stays
    encounters = [("A", "P", "Inpatient", "Urgent", "2023-01-01 23:00:00", "2023-01-02 08:00:00"),
                  ("B", "P", "Inpatient", "Urgent", "2023-01-01 01:00:00", "2023-01-01 08:00:00"),
                  ("C", "P", "Inpatient", "Elective", "2023-06-01 08:00:00", "2023-06-02 08:00:00"),
                  ("D", "P", "Inpatient", "Urgent", "2024-01-01 00:00:00", "2024-01-02 08:00:00"),
                  ("E", "P", "Inpatient", "Urgent", "2024-01-02 00:00:00", "2024-01-03 08:00:00"),
                  ("F", "P", "Inpatient", "Urgent", "2024-01-02 12:00:00", None),
                  ("G", "Q", "Inpatient", "Urgent", "2023-12-31 08:00:00", "2024-01-01 08:00:00"),
                  ("H", None, "Inpatient", "Urgent", "2024-01-01 08:00:00", None),
                  ("I", None, "Inpatient", "Urgent", "2024-01-02 08:00:00", None)]
    from pyspark.sql.types import StructField, StructType
    nullable = StructType([StructField(f.name, f.dataType, True) for f in ENCOUNTERS_SCHEMA.fields])
    enc = spark.createDataFrame([(e, p, et, at, T(a), T(d) if d else None)
                                 for e, p, et, at, a, d in encounters], nullable)
    index = index_encounters(enc)
    got = {r["encounter_id"]: r["prior_stays"] for r in with_prior_stays(index, index).collect()}
    # 2023-01-01 is exactly 365 days before 2024-01-01 and 366 before 2024-01-02; the same day never counts,
    # elective stays are not index stays, and stays without a patient key have no history.
    assert got == {"A": 0, "B": 0, "D": 2, "E": 1, "F": 1, "G": 0, "H": 0, "I": 0}


def test_trend_slopes(spark):
    from carepath.operators.vitals import window_trends
    readings = [("A", "2023-06-01 08:00:00", 80, 98), ("A", "2023-06-01 10:00:00", 90, None),
                ("A", "2023-06-01 12:00:00", 100, 94),
                ("B", "2023-06-01 08:00:00", 70, 95), ("B", "2023-06-01 08:00:00", 74, 97),
                ("C", "2023-06-01 08:00:00", 70, None)]
    _, _, vit = _frames(spark, [], {}, readings)
    got = {r["encounter_id"]: r for r in window_trends(vit).collect()}
    a, b, c = got["A"], got["B"], got["C"]
    assert a["heart_rate_slope_per_hour"] == pytest.approx(5.0) and a["heart_rate_readings"] == 3
    assert a["spo2_slope_per_hour"] == pytest.approx(-1.0) and a["spo2_readings"] == 2
    # Readings at one instant, or a single one, give no slope.
    assert b["heart_rate_slope_per_hour"] is None and b["heart_rate_readings"] == 2
    assert c["heart_rate_slope_per_hour"] is None and c["spo2_slope_per_hour"] is None and c["spo2_readings"] == 0


def test_first_year_cohort_edges(spark):
    import tempfile

    from pyspark.sql.types import StructField, StructType

    from carepath.plans.reports import first_year_returns_by_cohort
    encounters = [
        # P: the stay admitted exactly 365 days after the first one is followed by a return.
        ("A", "P", "Inpatient", "Urgent", "2023-01-01 08:00:00", "2023-01-02 08:00:00"),
        ("B", "P", "Inpatient", "Urgent", "2024-01-01 08:00:00", "2024-01-02 08:00:00"),
        ("C", "P", "Inpatient", "Urgent", "2024-01-20 08:00:00", "2024-01-21 08:00:00"),
        # Q: the same, one second past the first year.
        ("D", "Q", "Inpatient", "Urgent", "2023-01-01 09:00:00", "2023-01-02 09:00:00"),
        ("E", "Q", "Inpatient", "Urgent", "2024-01-01 09:00:01", "2024-01-02 09:00:00"),
        ("F", "Q", "Inpatient", "Urgent", "2024-01-10 09:00:00", "2024-01-11 09:00:00"),
        # R: followed for 395 days by the newest admission (C); S: an elective stay is not the first.
        ("G", "R", "Inpatient", "Urgent", "2022-12-01 08:00:00", "2022-12-02 08:00:00"),
        ("H", "S", "Inpatient", "Elective", "2022-08-01 08:00:00", "2022-08-02 08:00:00"),
        ("I", "S", "Inpatient", "Urgent", "2023-02-01 08:00:00", "2023-02-02 08:00:00"),
        ("J", None, "Inpatient", "Urgent", "2023-03-01 08:00:00", "2023-03-02 08:00:00"),
    ]
    nullable = StructType([StructField(f.name, f.dataType, True) for f in ENCOUNTERS_SCHEMA.fields])
    root = tempfile.mkdtemp(prefix="carepath-cohort-")
    spark.createDataFrame([(e, p, et, at, T(a), T(d)) for e, p, et, at, a, d in encounters],
                          nullable).write.parquet(f"{root}/encounters.parquet")
    spark.createDataFrame([], DIAGNOSES_SCHEMA).write.parquet(f"{root}/diagnoses.parquet")
    got = {r["first_quarter"]: tuple(r)[1:] for r in first_year_returns_by_cohort(spark, root).collect()}
    assert got == {"2022-Q4": (1, 0, 0.0, 1, 0, 0.0), "2023-Q1": (3, 1, 1 / 3, 0, 0, None)}
