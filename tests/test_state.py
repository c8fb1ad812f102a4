"""Stored streaming results: only what was never written counts as empty."""

from __future__ import annotations

import pytest

from carepath.streaming.state import ScopedResults, has_rows


def test_storage_errors_are_raised(spark, tmp_path):
    results = ScopedResults(str(tmp_path / "kept"), ["id"])
    assert not results.exists(spark)
    rows = spark.createDataFrame([(1, "a")], "id long, value string")
    results.write(rows.limit(0), rows.limit(0), 0)
    assert not results.exists(spark)
    results.write(rows, rows, 1)
    assert results.exists(spark)
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("made up: not a table file")
    with pytest.raises(Exception):
        has_rows(spark, str(tmp_path / "damaged"))
    assert [r["value"] for r in results.current(spark).collect()] == ["a"]


def test_current_rows_do_not_pass_through_the_driver(spark, tmp_path, capsys):
    results = ScopedResults(str(tmp_path / "kept"), ["id"])
    rows = spark.createDataFrame([(1, "a")], "id long, value string")
    results.write(rows, rows, 0)
    results.current(spark).explain()
    assert "Broadcast" not in capsys.readouterr().out
