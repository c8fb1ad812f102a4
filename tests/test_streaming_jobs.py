"""Streams of readings: copies in later batches, and what a job keeps between batches. All readings are made up."""

from __future__ import annotations

from datetime import datetime

from carepath.sources import delivered
from carepath.sources.tables import SCHEMAS
from carepath.streaming import jobs
from carepath.streaming.state import land_new


def _reading(vital_id, minute, heart_rate, sp_02=97):
    return vital_id, "E1", "P1", datetime(2024, 3, 1, 7, minute), heart_rate, sp_02


BATCHES = [[_reading("V1", 5, 60), _reading("V1", 5, 60), _reading("V2", 10, None)],
           [_reading("V1", 5, 60), _reading("V2", 10, None), _reading("V3", 59, 80, 91)],
           [_reading("V1", 5, 99), _reading("V3", 59, 80, 91)]]


def _run(spark, folder, start):
    """Deliver the batches one after the other, with a restart in between; returns the queries."""
    queries = []
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMAS["vitals"]).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        queries.append(start(jobs.read_stream(spark, f"{folder}/in", "vitals")))
        jobs.run_to_end(queries[-1])
    return queries


def test_hours_count_copies_once_without_a_store_of_rows(spark, tmp_path):
    state = f"{tmp_path}/state"
    queries = _run(spark, tmp_path, lambda readings: jobs.hourly_vitals(readings, state, f"{tmp_path}/checkpoint"))
    assert [tuple(r) for r in jobs.current_hours(spark, state).collect()] == [
        ("E1", datetime(2024, 3, 1, 7), 4, (60 + 80 + 99) / 3, 91)]
    assert not any(p["stateOperators"] for q in queries for p in q.recentProgress)


def test_first_reading_of_an_id_stays_without_a_store_of_ids(spark, tmp_path):
    out = f"{tmp_path}/out"
    queries = _run(spark, tmp_path, lambda readings: jobs.dedup_readings(readings, out, f"{tmp_path}/checkpoint"))
    kept = spark.read.parquet(out).select("vital_id", "heart_rate")
    assert sorted(map(tuple, kept.collect())) == [("V1", 60), ("V2", None), ("V3", 80)]
    assert not any(p["stateOperators"] for q in queries for p in q.recentProgress)


def test_a_batch_that_runs_again_lands_the_same_rows(spark, tmp_path):
    first, second = (spark.createDataFrame(rows, SCHEMAS["vitals"]) for rows in BATCHES[:2])
    for batch_id, rows in enumerate([first, second, first]):
        land_new(rows, ["vital_id"], f"{tmp_path}/out", batch_id % 2)
    assert sorted(r.vital_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == ["V1", "V2", "V3"]


def test_arriving_lines_are_parsed_once(spark, tmp_path, monkeypatch):
    parsed, parse_lines = [], delivered.parse_lines
    monkeypatch.setattr(delivered, "parse_lines", lambda lines, table: parsed.append(table) or parse_lines(lines, table))
    text = ["header", "D1,E1,P1,I10,1,2024-03-01", "D2,E1,P1,I10,2,2024-03-01"]
    rows = [(f"landing/diagnoses/{name}.csv", n, line, datetime(2024, 3, 2)) for name, lines in (
        ("good", text), ("bad", [*text, "D3"])) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, jobs.LINES_SCHEMA).write.parquet(f"{tmp_path}/in")
    jobs.run_to_end(jobs.file_ingest(spark, jobs.read_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/tables", f"{tmp_path}/log",
                                     f"{tmp_path}/checkpoint"))
    assert sorted(r.diagnosis_id for r in spark.read.parquet(f"{tmp_path}/tables/diagnoses").collect()) == ["D1", "D2"]
    assert sorted(parsed) == sorted(SCHEMAS)


def test_landed_readings_are_not_shuffled_to_leave_other_stays_out(spark, tmp_path, monkeypatch, capsys):
    given, at = [], datetime(2024, 3, 1, 7)
    final_24h = jobs.vit_ops.vitals_final_24h
    monkeypatch.setattr(jobs.vit_ops, "vitals_final_24h", lambda index, vitals: given.append(vitals) or final_24h(index, vitals))
    rows = {"encounters": [("E1", "P1", "Inpatient", "Urgent", at, None)], "vitals": BATCHES[0]}
    for table, some in rows.items():
        spark.createDataFrame(some, SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}")
    view = jobs.final_24h_view(spark, f"{tmp_path}/state")
    jobs.run_to_end(view.start({table: jobs.read_stream(spark, f"{tmp_path}/{table}", table) for table in rows}, f"{tmp_path}/checkpoint"))
    assert [r.avg_heart_rate_final_24h for r in view.current(["avg_heart_rate_final_24h"]).collect()] == [60]
    given[0].explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan


def test_readings_alone_have_no_returns_searched_again(spark, tmp_path, monkeypatch):
    """The stays are made up."""
    searched, at = [], datetime(2024, 3, 1, 7)
    search = jobs.mart_plan.earliest_returns
    monkeypatch.setattr(jobs.mart_plan, "earliest_returns", lambda *args: searched.append(args) or search(*args))
    arriving = {"encounters": [("E1", "P1", "Inpatient", "Urgent", at, at.replace(hour=9)), ("E2", "P1", "Inpatient", "Urgent", at.replace(day=4), None)],
                "diagnoses": [("D1", "E1", "P1", "I10", 1, at)], "vitals": BATCHES[0]}
    view, stamps = jobs.mart_view(spark, f"{tmp_path}/state"), []
    for batch, heart_rate in ((arriving, 60), ({"vitals": BATCHES[1]}, 70)):
        for table, rows in batch.items():
            spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(f"{tmp_path}/{table}")
        jobs.run_to_end(view.start({table: jobs.read_stream(spark, f"{tmp_path}/{table}", table) for table in arriving}, f"{tmp_path}/checkpoint"))
        rows = {r.encounter_id: r for r in view.current(jobs.mart_plan.MART_COLUMNS).collect()}
        assert [(r.dx_count, r.avg_heart_rate_final_24h, r.days_to_readmission) for r in (rows["E1"], rows["E2"])] == [
            (1, heart_rate, 3), (0, None, None)]
        stamps.append((rows["E1"]._loaded_at, rows["E2"]._loaded_at))
    assert len(searched) == 1
    assert stamps[0][0] < stamps[1][0] and stamps[0][1] == stamps[1][1]
