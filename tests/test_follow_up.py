"""Episodes of care and the time-to-return curve, against their SQL statements and small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import assert_same, data_dir

from carepath.operators.returns import next_admissions
from carepath.plans import follow_up as U
from carepath.sources.tables import ENCOUNTERS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(U.episode_readmissions, U.EPISODE_READMISSIONS_SQL), (U.time_to_return_curve, U.TIME_TO_RETURN_CURVE_SQL)],
                         ids=["episodes", "curve"])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_next_admission_skips_the_stay_itself(spark):
    """Stays made up for the test: one discharged before its own admission, and admissions sharing a day."""
    def at(day, hour):
        return dt.datetime(2024, 5, day, hour)

    stays = [("a", at(3, 9), at(2, 9)), ("b", at(3, 10), at(3, 11)), ("c", at(3, 12), at(3, 12)), ("d", at(9, 0), at(9, 1))]
    index = spark.createDataFrame([(i, "p", "Inpatient", "Urgent", start, end) for i, start, end in stays], ENCOUNTERS_SCHEMA)
    anchors = index.selectExpr("patient_key", "discharge_date AS t", "encounter_id AS self_id")
    assert {r.self_id: r.ret.id for r in next_admissions(anchors, index).collect()} == {"a": "b", "b": "c", "c": "d"}
