"""Delivered-file validation and loading against SQL, plus hand-made edge lines."""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import assert_same, data_dir

from carepath.plans import ingest as I
from carepath.sources import delivered

JOBS = [
    (I.validate_delivered_files, I.VALIDATE_DELIVERED_FILES_SQL),
    (I.load_encounter_files, I.LOAD_ENCOUNTER_FILES_SQL),
    (I.load_diagnosis_files, I.LOAD_DIAGNOSIS_FILES_SQL),
    (I.load_vital_files, I.LOAD_VITAL_FILES_SQL),
    (I.merge_encounter_deliveries, I.MERGE_ENCOUNTER_DELIVERIES_SQL),
    (I.late_file_report, I.LATE_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def _lines(spark, name, texts):
    when = dt.datetime(2024, 1, 1)
    rows = [(name, i + 1, t, when) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, delivered_at timestamp_ntz")


HEADER = "vital_id,encounter_id,patient_key,recorded_at,heart_rate,sp_02"


@pytest.mark.parametrize("line,bad", [
    ('V1,E1,P1,2024-01-01 10:00:00,80,97', False),
    ('"V1","E1","P1","2024-01-01 10:00:00"," 85.5 ",NULL', False),
    ('V1,E1,P1,2024-01-01 10:00:00,,""\r', False),
    ('V1,E1,P1,2024-01-01,80,97', False),
    ('V1,E1,P1,2024-01-01 10:00:00,80,97\r\r', True),   # only one carriage return is dropped
    ('V1,E1,P1,2024-01-01 10:00:00,80,"97\r"', True),
    ('V1,E1,P1,"2024-01-01\n",80,97', True),
    ('V1,E1,P1,2024-02-30 10:00:00,80,97', True),   # impossible date
    ('V1,E1,P1,2024-1-01 10:00:00,80,97', True),    # not the fixed format
    ('V1,E1,P1,2024-01-01 10:00:00,80', True),      # five fields
    ('V1,E1,P1,2024-01-01 10:00:00,80,97,x', True),  # seven fields
    ('V1,E1,,2024-01-01 10:00:00,80,97', True),      # required field empty
    ('V1,E1,P1,2024-01-01 10:00:00,8o,97', True),    # not a number
    ('"V1,E1,P1,2024-01-01 10:00:00,80,97', True),   # unterminated quote
    (',E1,P1,2024-01-01 10:00:00,80,97', True),      # first field empty
    (',', True),
    (',,,,,', True),
    ('', True),
])
def test_line_rules(spark, line, bad):
    lines = _lines(spark, "landing/vitals/v.csv", [HEADER, line])
    parsed = delivered.parse_lines(lines, "vitals").collect()
    assert len(parsed) == 1 and parsed[0]["is_bad"] is bad


def test_typed_values(spark):
    lines = _lines(spark, "landing/vitals/v.csv", [HEADER, '"V""1",E1,P1 ,2024-01-01, 85.5 ,-2.5'])
    row = delivered.parse_lines(lines, "vitals").collect()[0]
    assert row["vital_id"] == 'V"1' and row["patient_key"] == "P1 "
    assert row["recorded_at"] == dt.datetime(2024, 1, 1) and row["heart_rate"] == 86 and row["sp_02"] == -3


@pytest.mark.parametrize("text,value", [("85.4999999", 85), ("85.5", 86), ("-0.5", -1), (".5", 1), ("-.4", 0), ("7.", 7), ("+3.50", 4)])
def test_numbers_round_half_away_from_zero(spark, text, value):
    lines = _lines(spark, "landing/vitals/v.csv", [HEADER, f"V1,E1,P1,2024-01-01,{text},97"])
    assert delivered.parse_lines(lines, "vitals").first()["heart_rate"] == value


def test_every_file_is_reported(spark):
    good = _lines(spark, "landing/vitals/a.csv", [HEADER, "V1,E1,P1,2024-01-01,80,97"])
    lines = good.unionByName(_lines(spark, "landing/labs/b.csv", ["x", "1"])).unionByName(_lines(spark, "landing/vitals/c.csv", [HEADER]))
    assert {r["file_name"][-5:]: r["accepted"] for r in delivered.file_report(lines).collect()} == {"a.csv": True, "b.csv": False, "c.csv": True}
    assert {r["file_name"][-5:]: r["min_event_at"] is None for r in I.late_files(lines).collect()} == {"a.csv": False, "c.csv": True}


def test_merges_of_different_folders_stay_apart(spark):
    sizes = [I.merge_encounter_deliveries(spark, data_dir(d)).count() for d in ("sf0.01", "sf0.001", "sf0.01")]
    assert sizes[0] == sizes[2] > sizes[1]


def test_rejected_file_leaves_table_unchanged(spark, tmp_path):
    good = _lines(spark, "landing/vitals/a.csv", [HEADER, "V1,E1,P1,2024-01-01 10:00:00,80,97"])
    I.full_reload(spark, good, "vitals", "reload_probe", str(tmp_path))
    bad = _lines(spark, "landing/vitals/b.csv", [HEADER, "V2,E1,P1,2024-01-01 10:00:00,80"])
    out = I.full_reload(spark, good.unionByName(bad), "vitals", "reload_probe", str(tmp_path))
    assert [r["vital_id"] for r in out.collect()] == ["V1"]
    report = {r["file_name"]: r["accepted"] for r in spark.table("reload_probe_file_report").collect()}
    assert report == {"landing/vitals/a.csv": True, "landing/vitals/b.csv": False}


def test_text_files_become_lines(spark, tmp_path):
    folder = tmp_path / "landing" / "vitals"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(HEADER + "\nV1,E1,P1,2024-01-01 10:00:00,80,97\r\nV2,E1,P1,2024-01-01,,\n")
    lines = delivered.read_text_files(spark, str(folder), "2024-02-01 00:00:00")
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert rows == [("landing/vitals/a.csv", 1, HEADER), ("landing/vitals/a.csv", 2, "V1,E1,P1,2024-01-01 10:00:00,80,97\r"),
                    ("landing/vitals/a.csv", 3, "V2,E1,P1,2024-01-01,,")]
    report = delivered.file_report(lines, ["vitals"]).collect()
    assert report[0]["data_lines"] == 2 and report[0]["accepted"]


def test_merge_in_batches_equals_merge_at_once(spark, tmp_path):
    lines = spark.read.parquet(data_dir("odd") + "/source_files.parquet")
    files = sorted(r[0] for r in lines.where("file_name LIKE 'landing/encounters/%'")
                   .select("file_name").distinct().collect())
    first = lines.where(lines.file_name.isin(files[:1]))
    I.upsert_deliveries(spark, first, "merge_probe", str(tmp_path))
    I.upsert_deliveries(spark, lines, "merge_probe", str(tmp_path))
    again = I.upsert_deliveries(spark, first, "merge_probe", str(tmp_path))   # replay of an applied file
    cols = ["encounter_id", "patient_key", "encounter_type", "admission_type", "admission_date", "discharge_date"]
    once = I.merge_encounter_deliveries(spark, data_dir("odd"), "merge_probe_once", str(tmp_path))
    assert again.select(*cols).exceptAll(once).count() == 0 and once.exceptAll(again.select(*cols)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_version_history(spark, folder):
    """The history equals its SQL statement, and its current versions are the merged stays."""
    history = I.encounter_version_history(spark, data_dir(folder))
    assert_same(history, I.ENCOUNTER_VERSION_HISTORY_SQL, data_dir(folder))
    assert_same(history.where("is_current").drop("valid_from", "valid_to", "is_current"), I.MERGE_ENCOUNTER_DELIVERIES_SQL, data_dir(folder))


def test_lines_are_numbered_across_blocks_and_in_gzip_files(spark, tmp_path):
    import gzip
    folder = tmp_path / "landing" / "vitals"
    folder.mkdir(parents=True)
    text = "".join(f"line {n} {'x' * (n % 7)}\n" for n in range(1, 2001))
    (folder / "plain.csv").write_text(text)
    (folder / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (folder / "none.csv").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")   # the plain file is read in several blocks
        lines = delivered.read_text_files(spark, str(folder), "2024-02-01 00:00:00")
        assert lines.rdd.getNumPartitions() > 3
        rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == sorted((f"landing/vitals/{name}.csv", n + 1, line) for name in ("plain", "packed")
                          for n, line in enumerate(text.splitlines()))
