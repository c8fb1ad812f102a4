"""The named views against the jobs' SQL statements, before and after their tables change."""

import shutil

import pytest
from table_checks import assert_same, data_dir

from carepath.plans import readmission as R
from carepath.plans.views import CREATE_MODEL_VIEWS_SQL, create_model_views
from carepath.sources.tables import SCHEMAS, read_table

SQL = {"index_encounters": R.INDEX_ENCOUNTERS_SQL, "dx_summary": R.DX_SUMMARY_SQL, "vitals_final_24h": R.VITALS_FINAL_24H_SQL,
       "readmission_flags": R.READMISSION_FLAGS_SQL, **{f"staged_{t}": f"SELECT * FROM {t}" for t in SCHEMAS}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_views_match_sql(spark, folder):
    views = create_model_views(spark, data_dir(folder))
    assert_same(views, CREATE_MODEL_VIEWS_SQL, data_dir(folder))
    listed = {r.view_name: (r.column_names, r.row_count) for r in views.collect()}
    assert set(listed) == set(SQL)
    for name, text in SQL.items():
        view = spark.table(name)
        assert listed[name] == (view.columns, view.count())
        assert_same(view, text, data_dir(folder))


def test_views_follow_their_tables(spark, tmp_path):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
        shutil.copy(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path / f"{table}.parquet" / "part-0.parquet")
    create_model_views(spark, str(tmp_path))
    stays = spark.table("index_encounters").count()
    read_table(spark, data_dir("sf0.001"), "encounters").limit(0).write.mode("append").parquet(f"{tmp_path}/encounters.parquet")
    assert spark.table("index_encounters").count() == stays
    first = spark.table("index_encounters").limit(1).selectExpr("concat(encounter_id, 'x') AS encounter_id", "* EXCEPT (encounter_id)")
    first.write.mode("append").parquet(f"{tmp_path}/encounters.parquet")
    assert spark.table("index_encounters").count() == stays + 1
    assert spark.table("readmission_flags").count() == stays + 1
