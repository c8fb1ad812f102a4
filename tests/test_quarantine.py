"""The quarantine against its SQL statement; the clean tables need no further cleaning."""

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same, data_dir

from carepath.plans.checks import quality_scan
from carepath.plans.quarantine import QUARANTINE_BAD_ROWS_SQL, ids_at_fault, quarantine, quarantine_bad_rows
from carepath.plans.readmission import BUILD_TIME, CHECK_TIME
from carepath.sources.tables import read_clinical


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_matches_sql(spark, folder):
    assert_same(quarantine_bad_rows(spark, data_dir(folder)), QUARANTINE_BAD_ROWS_SQL, data_dir(folder))
    clean = [spark.table(f"clean_{name}") for name in ("encounters", "diagnoses", "vitals")]
    for rows, raw, name in zip(clean, read_clinical(spark, data_dir(folder)), ("encounters", "diagnoses", "vitals")):
        assert rows.count() + spark.table(f"clean_{name}_set_aside").drop("reasons").distinct().count() == raw.distinct().count()
    checks = {r.check_name: r.passed for r in quality_scan(spark.table("clean_readmission_mart"), clean[0], CHECK_TIME).collect()}
    assert len(checks) == 6 and all(checks.values())
    assert quarantine(spark, *clean, BUILD_TIME, CHECK_TIME, "twice_").count() == 0


def test_rows_are_not_sorted_to_judge_their_ids(spark, capsys):
    """The rows are made up."""
    rows = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("b", "x", 1), ("b", None, 1), ("c", None, None)], "id string, note string, n long")
    found = ids_at_fault(rows, "id", {"missing": F.col("n").isNull()})
    found.explain()
    assert sorted(map(tuple, found.collect())) == [("b", ["conflicting_rows"]), ("c", ["missing"])]
    assert "Sort" not in capsys.readouterr().out
