"""Patient history against its SQL statement, and against a plain loop on crowded, faulty stays."""

import datetime as dt
import random

import pytest
from table_checks import assert_same, data_dir

from carepath.operators.patient_history import history_features
from carepath.plans.patient_history import PATIENT_HISTORY_FEATURES_SQL, patient_history_features
from carepath.sources.tables import DIAGNOSES_SCHEMA, ENCOUNTERS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_history_matches_sql(spark, folder):
    assert_same(patient_history_features(spark, data_dir(folder)), PATIENT_HISTORY_FEATURES_SQL, data_dir(folder))


def test_history_equals_a_plain_loop(spark):
    """Made-up stays of two patients: many equal times, open stays, and discharges recorded before the admission."""
    pick, start = random.Random(5), dt.datetime(2024, 1, 1)
    stays = []
    for n in range(300):
        admitted = start + dt.timedelta(hours=12 * pick.randrange(1000))
        left = pick.choice([None, admitted, admitted + dt.timedelta(hours=12 * pick.randrange(-80, 20))])
        stays.append((f"e{n}", pick.choice(["a", "b"]), "Inpatient", pick.choice(["Emergency", "Urgent"]), admitted, left))
    codes = [(f"d{n}", f"e{pick.randrange(300)}", "a", pick.choice(["i10", " I10", "E11", "J4 ", "J4", f"Z{n}"]), 1, start) for n in range(400)]
    found = history_features(spark.createDataFrame(stays, ENCOUNTERS_SCHEMA), spark.createDataFrame(codes, DIAGNOSES_SCHEMA))

    own = {s[0]: {c[3].strip().upper() for c in codes if c[1] == s[0]} for s in stays}
    day, expected = dt.timedelta(days=1), {}
    for name, patient, _, _, t, _ in stays:
        past = [s for s in stays if s[1] == patient and s[4] < t]
        ends = [s[5] for s in past if s[5] and s[5] <= t]
        seen = set().union(*(own[s[0]] for s in past))
        expected[name] = (
            sum(s[4] >= t - 365 * day for s in past), sum(s[3] == "Emergency" and s[4] >= t - 180 * day for s in past),
            sum(any(r is not s and r[5] and r[5] < s[4] <= r[5] + 30 * day for r in past) for s in past),
            (t - max(ends)).total_seconds() / 3600 if ends else None, len(seen), len(own[name] - seen))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
