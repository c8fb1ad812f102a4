"""Midnight census and low-oxygen episodes, against their SQL statements and small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import assert_same, data_dir

from carepath.plans import occupancy as O
from carepath.sources.tables import VITALS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(O.daily_census, O.DAILY_CENSUS_SQL), (O.low_oxygen_episodes, O.LOW_OXYGEN_EPISODES_SQL)],
                         ids=["daily_census", "low_oxygen_episodes"])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_episodes_across_midnight(spark):
    """Readings made up for the test: a run over two midnights, one inside a day, one that never recovers."""
    start = dt.datetime(2024, 3, 1, 20)
    values = [(0, 85), (5, 84), (40, 89), (41, 90), (42, 70), (43, 95), (44, 88), (60, None), (61, 30)]
    rows = [(f"r{n}", "s", "p", start + dt.timedelta(hours=h), None, v) for n, (h, v) in enumerate(values)]
    got = [tuple(r)[1:] for r in O.low_episodes(spark.createDataFrame(rows, VITALS_SCHEMA)).orderBy("started_at").collect()]

    def at(hours):
        return start + dt.timedelta(hours=hours)

    assert got == [(at(0), at(40), 3, 84, at(41)), (at(42), at(42), 1, 70, at(43)), (at(44), at(44), 1, 88, None)]
    assert O.low_episodes(spark.createDataFrame([], VITALS_SCHEMA)).count() == 0
