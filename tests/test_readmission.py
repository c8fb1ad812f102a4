"""The core readmission jobs against their SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest
from table_checks import assert_same, data_dir

from carepath.operators import encounters as enc_ops
from carepath.operators import returns as ret_ops
from carepath.plans import readmission as R
from carepath.sources.tables import read_table

JOBS = [
    (R.index_encounters, R.INDEX_ENCOUNTERS_SQL),
    (R.discharge_split, R.DISCHARGE_SPLIT_SQL),
    (R.dx_summary, R.DX_SUMMARY_SQL),
    (R.encounter_end, R.ENCOUNTER_END_SQL),
    (R.vitals_in_window, R.VITALS_IN_WINDOW_SQL),
    (R.vitals_final_24h, R.VITALS_FINAL_24H_SQL),
    (R.standard_returns, R.STANDARD_RETURNS_SQL),
    (R.open_stay_returns, R.OPEN_STAY_RETURNS_SQL),
    (R.qualifying_returns, R.QUALIFYING_RETURNS_SQL),
    (R.readmission_flags, R.READMISSION_FLAGS_SQL),
    (R.readmission_mart, R.READMISSION_MART_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_flags_equal_collapsed_pairs(spark):
    root = data_dir("odd")
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    dx = read_table(spark, root, "diagnoses")
    by_window = ret_ops.readmission_flags(index, dx)
    by_pairs = ret_ops.readmission_flags_from_pairs(ret_ops.qualifying_returns(index, dx), index)
    assert by_window.exceptAll(by_pairs).count() == 0
    assert by_pairs.exceptAll(by_window).count() == 0


def test_window_join_reads_vitals_twice_at_most(spark):
    from carepath.operators import vitals as vit_ops
    root = data_dir("sf0.001")
    vitals = read_table(spark, root, "vitals")
    stats = vit_ops.vitals_final_24h(enc_ops.index_encounters(read_table(spark, root, "encounters")), vitals)
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("heart_rate") and plan.count("vital_id") and plan.count("Relation") <= 3   # one of them the stays
