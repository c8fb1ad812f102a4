"""Publishing, reading and retiring versions of a small table made up for the test."""

import os

import pytest
from pyspark.errors import AnalysisException

from carepath.sources.history import VersionHistory


def test_only_the_newest_versions_stay(spark, tmp_path):
    other = tmp_path / "probe_versions" / "v_of_someone_else"
    other.mkdir(parents=True)
    history = VersionHistory(spark, "probe_versions", str(tmp_path))
    times = ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"]
    for n, time in enumerate(times):
        history.publish(spark.range(n * 10), time)
    assert [v.row_count for v in history.versions] == [0, 10, 20, 30]
    history.retire(keep=5)
    assert len(history.retained) == 4 and history.read(times[0]).count() == 0
    paths = [v.path for v in history.versions]
    for _ in range(2):
        history.retire(keep=2)
        assert [os.path.exists(p) for p in paths] == [False, False, True, True]
        assert spark.table("probe_versions").count() == 30 and history.read(times[2]).count() == 20
    with pytest.raises(StopIteration):
        history.read(times[1])
    with pytest.raises(AnalysisException):
        spark.read.parquet(paths[1])
    assert other.exists()
    history.publish(spark.range(5), "2024-05-01 00:00:00")
    assert [(r.row_count, r.is_published, r.is_retained) for r in history.ledger().orderBy("loaded_at").collect()] == [
        (0, False, False), (10, False, False), (20, False, True), (30, False, True), (5, True, True)]
    with pytest.raises(ValueError):
        history.retire(keep=0)
