"""Published versions of a table: which there are, reading an older one, and retiring those no longer needed.

Every refresh publishes a full copy, so a table refreshed hourly would fill its
storage. A ``VersionHistory`` publishes the versions of one table, knows their
folders and removes superseded ones. It removes only folders that it wrote
itself, whatever else lies in the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carepath.functions.timefns import utc_instant
from carepath.sources.store import new_version_path, publish_to


@dataclass(frozen=True)
class Version:
    loaded_at: str
    path: str
    row_count: int


class VersionHistory:
    """The versions of one table published through this object, oldest first; the last one is the published table."""

    def __init__(self, spark: SparkSession, table: str, root: str | None = None):
        self.spark, self.table, self.root = spark, table, root
        self.versions: list[Version] = []
        self._stored = 0

    def publish(self, df: DataFrame, loaded_at: str) -> DataFrame:
        """Write ``df`` as the newest version and switch the table to it. Rows are counted while they are written."""
        written, path = Observation(), new_version_path(self.spark, self.table, self.root)
        published = publish_to(self.spark, df.observe(written, F.count(F.lit(1)).alias("rows")), self.table, path)
        self.versions.append(Version(loaded_at, path, written.get["rows"]))
        self._stored += 1
        return published

    @property
    def retained(self) -> list[Version]:
        return self.versions[len(self.versions) - self._stored:]

    def read(self, loaded_at: str) -> DataFrame:
        """The rows of a retained version."""
        path = next(v.path for v in reversed(self.retained) if v.loaded_at == loaded_at)
        return self.spark.read.parquet(path)

    def retire(self, keep: int = 2) -> None:
        """Delete the stored data of all but the newest ``keep`` versions.

        The published version is the newest, so it stays readable throughout. The
        versions stop counting as retained before their folders go; a removal that
        was stopped halfway finishes when it is run again.
        """
        if keep < 1:
            raise ValueError("the published version must be kept")
        self._stored = min(self._stored, keep)
        for version in self.versions[:-keep]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(version.path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def ledger(self) -> DataFrame:
        """(loaded_at, row_count, is_published, is_retained) per version, one row each."""
        newest, retained = self.versions[-1:], self.retained
        rows = [(v.loaded_at, v.row_count, v in newest, v in retained) for v in self.versions]
        return self.spark.createDataFrame(rows, "loaded_at string, row_count long, is_published boolean, is_retained boolean").withColumn(
            "loaded_at", utc_instant(F.concat("loaded_at", F.lit("Z"))))
