"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock times, runtime re-planning and
# skew splitting for hot keys (one patient or stay may hold a large share).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (every reading id seen, open aggregates) lives in RocksDB on
    # local disk, checkpointed as changelogs to the shared checkpoint folder, so it
    # can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "carepath",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder on the cluster's shared storage for checkpoints and state.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Raises when it is
    unset: a machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return "/".join([base.rstrip("/"), *parts])


def run_id() -> str:
    """A unique name for one run's output folder."""
    return uuid.uuid4().hex[:12]
