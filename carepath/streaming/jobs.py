"""Streaming jobs over arriving readings, encounters, diagnoses and delivered files.

Range alerts use Spark's stateful deduplication and the file sink, whose
commit log makes output exactly-once across restarts. Deduplicated readings
and hourly counts compare each batch with the readings landed before it. Views that late rows can revise (final-24-hour
vitals, readmission flags, the analyst table, current encounters) are
maintained micro-batch by micro-batch: each batch lands its rows under its
own id, finds the stays or patients it touched and recomputes just those with
the same batch operators the full jobs use. Progress lives in each query's checkpoint
folder, so a stopped job resumes where it was and a replayed batch rewrites
only its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepath.operators import encounters as enc_ops
from carepath.operators import returns as ret_ops
from carepath.operators import vitals as vit_ops
from carepath.operators.quality import out_of_range
from carepath.plans import ingest as ingest_plan
from carepath.plans import mart as mart_plan
from carepath.plans.profiles import HEART_RATE_RANGE, SPO2_RANGE, flag_implausible
from carepath.sources import delivered
from carepath.sources.tables import SCHEMAS
from carepath.streaming.state import BATCH, BUCKET, ScopedResults, bucket_of, has_rows, land, land_new, read_landed

BUCKETS = 64
LINES_SCHEMA = "file_name string, line_no long, line string, delivered_at timestamp_ntz"


def read_stream(spark: SparkSession, path: str, table: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """A parquet folder read as a stream, a bounded number of new files per micro-batch."""
    schema = SCHEMAS[table] if table else LINES_SCHEMA
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).schema(schema).parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(df: DataFrame, checkpoint: str, out_path: str | None = None,
           handler: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if handler is not None:
        return writer.foreachBatch(handler).start()
    return writer.format("parquet").start(out_path)


def dedup_readings(readings: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each vital_id on once; a row from the first batch with the id is kept and never replaced."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        land_new(batch, ["vital_id"], out_path, batch_id)

    return _start(readings, checkpoint, handler=handler)


def range_alerts(readings: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append one alert per distinct implausible reading.

    Readings are filtered before deduplication, so the state holds only
    implausible readings, not every reading ever seen.
    """
    bad = readings.where(out_of_range(F.col("heart_rate"), *HEART_RATE_RANGE)
                         | out_of_range(F.col("sp_02"), *SPO2_RANGE))
    return _start(flag_implausible(bad.dropDuplicates(SCHEMAS["vitals"].fieldNames())), checkpoint, out_path)


HOURLY_COLUMNS = ["encounter_id", "hour_start", "readings", "heart_rate_mean", "sp_02_min"]


def hourly_vitals(readings: DataFrame, state_path: str, checkpoint: str) -> StreamingQuery:
    """Distinct readings per stay and clock hour, revised as late readings arrive.

    Each batch adds the sums of its new readings; ``current_hours`` puts them together.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        new = land_new(batch, SCHEMAS["vitals"].fieldNames(), f"{state_path}/readings", batch_id)
        hours = new.groupBy("encounter_id", F.window("recorded_at", "1 hour")["start"].alias("hour_start")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("heart_rate").alias("heart_rate_sum"),
            F.count("heart_rate").alias("heart_rates"), F.min("sp_02").alias("sp_02_min"))
        land(hours, f"{state_path}/hours", batch_id)

    return _start(readings, checkpoint, handler=handler)


def current_hours(spark: SparkSession, state_path: str) -> DataFrame:
    """The hourly counts and averages over all readings that ``hourly_vitals`` has taken in."""
    return spark.read.parquet(f"{state_path}/hours").groupBy("encounter_id", "hour_start").agg(
        F.sum("readings").alias("readings"), (F.sum("heart_rate_sum") / F.sum("heart_rates")).alias("heart_rate_mean"),
        F.min("sp_02_min").alias("sp_02_min")).select(*HOURLY_COLUMNS)


class MaintainedView:
    """A result table kept current from several arriving raw tables.

    Each micro-batch lands its raw rows (diagnoses and readings bucketed by
    encounter_id so later reads prune to the touched buckets), computes the
    scopes touched by rows of ``tables``, recomputes them from all landed rows
    and stores the results per scope. ``recompute`` gets the touched scopes,
    the ids of their stays and the index stays among these.
    """

    def __init__(self, spark: SparkSession, state_path: str, scope: str, tables: list[str],
                 touched: Callable[["MaintainedView", dict[str, DataFrame]], DataFrame],
                 recompute: Callable[["MaintainedView", DataFrame, DataFrame, DataFrame], DataFrame],
                 results: str = "results"):
        self.spark = spark
        self.state_path = state_path
        self.tables = tables
        self.touched = touched
        self.recompute = recompute
        self.results = ScopedResults(f"{state_path}/{results}", [scope])

    def landed_path(self, table: str, key: str = "encounter_id") -> str:
        return f"{self.state_path}/landed/{table}" + ("" if key == "encounter_id" else f"_by_{key}")

    def _in_buckets(self, table: str, key: str, keys: DataFrame) -> DataFrame:
        # At most BUCKETS small integers reach the driver; they prune the folders read.
        buckets = [r[0] for r in keys.select(bucket_of(F.col(key), BUCKETS).alias(BUCKET)).distinct().collect()]
        path = self.landed_path(table, key)
        return (read_landed(self.spark, path, SCHEMAS[table], buckets) if has_rows(self.spark, path)
                else self.spark.createDataFrame([], SCHEMAS[table]))

    def landed(self, table: str, encounter_ids: DataFrame) -> DataFrame:
        """Landed rows of ``table`` for the given stays, reading only their buckets."""
        return self._in_buckets(table, "encounter_id", encounter_ids).join(encounter_ids, "encounter_id", "left_semi")

    def landed_near(self, table: str, encounter_ids: DataFrame) -> DataFrame:
        """Landed rows of all stays in the given stays' buckets, for operators that look rows up by stay anyway.

        Leaving out the other stays first would shuffle all these rows once more.
        """
        return self._in_buckets(table, "encounter_id", encounter_ids)

    def landed_for_patients(self, patients: DataFrame) -> DataFrame:
        """Landed encounter rows of the given patients, reading only their buckets."""
        return self._in_buckets("encounters", "patient_key", patients).join(patients, "patient_key", "left_semi")

    def start(self, streams: dict[str, DataFrame], checkpoint: str) -> StreamingQuery:
        parts = [df.select(F.lit(name).alias("_source"),
                           *[F.col(c).alias(f"{name}__{c}") for c in SCHEMAS[name].fieldNames()])
                 for name, df in streams.items()]
        unified = parts[0]
        for p in parts[1:]:
            unified = unified.unionByName(p, allowMissingColumns=True)

        def handler(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            arrived = {}
            for name in streams:
                rows = batch.where(F.col("_source") == name).select(
                    *[F.col(f"{name}__{c}").alias(c) for c in SCHEMAS[name].fieldNames()])
                land(rows, self.landed_path(name), batch_id, "encounter_id", BUCKETS)
                if name == "encounters":
                    # Stays are also landed by patient, for the per-patient recomputations.
                    land(rows, self.landed_path(name, "patient_key"), batch_id, "patient_key", BUCKETS)
                arrived[name] = rows
            self.update(arrived, batch_id)
            batch.unpersist()

        return _start(unified, checkpoint, handler=handler)

    def update(self, arrived: dict[str, DataFrame], batch_id: int) -> None:
        """Bring the results up to date with a batch's rows, which are landed already."""
        scopes = self.touched(self, {table: arrived[table] for table in self.tables}).checkpoint()
        if scopes.isEmpty():
            return
        ids = scopes
        if self.results.scope == ["patient_key"]:
            ids = self.landed_for_patients(scopes).select("encounter_id").distinct().checkpoint()
        # Several steps of a recomputation look the stays up.
        index = enc_ops.index_encounters(self.landed("encounters", ids)).persist()
        self.results.write(self.recompute(self, scopes, ids, index), scopes, batch_id)
        index.unpersist()

    def current(self, columns: list[str]) -> DataFrame:
        return self.results.current(self.spark, columns)


def _touched_stays(view: MaintainedView, arrived: dict[str, DataFrame]) -> DataFrame:
    ids = None
    for rows in arrived.values():
        part = rows.select("encounter_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def _touched_patients(view: MaintainedView, arrived: dict[str, DataFrame]) -> DataFrame:
    """Patients of arrived stays, and of landed stays whose id appears in any arrived row."""
    ids = _touched_stays(view, arrived).checkpoint()
    known = view.landed("encounters", ids).select("patient_key")
    return arrived["encounters"].select("patient_key").unionByName(known).distinct()


def final_24h_view(spark: SparkSession, state_path: str) -> MaintainedView:
    """Final-24-hour vitals per index stay, recomputed for stays with new rows."""
    def recompute(view: MaintainedView, scopes: DataFrame, ids: DataFrame, index: DataFrame) -> DataFrame:
        return vit_ops.vitals_final_24h(index, view.landed_near("vitals", ids))
    return MaintainedView(spark, state_path, "encounter_id", ["encounters", "vitals"], _touched_stays, recompute)


FLAG_COLUMNS = ["encounter_id", "is_readmitted", "days_to_readmission"]


def flags_view(spark: SparkSession, state_path: str) -> MaintainedView:
    """Readmission flags, recomputed for every patient a new stay or diagnosis touches."""
    def recompute(view: MaintainedView, patients: DataFrame, ids: DataFrame, index: DataFrame) -> DataFrame:
        earliest = ret_ops.earliest_returns(index, view.landed_near("diagnoses", ids))
        return (index.join(patients, "patient_key", "left_semi").select("encounter_id", "patient_key")
                .join(earliest, "encounter_id", "left")
                .select("patient_key", "encounter_id", F.col("days_to_readmission").isNotNull().alias("is_readmitted"),
                        "days_to_readmission"))
    return MaintainedView(spark, state_path, "patient_key", ["encounters", "diagnoses"], _touched_patients,
                          recompute)


class MartView(MaintainedView):
    """The analyst table, stored in two parts that are revised apart and stamped when written.

    Readings change only their own stay's final vitals. So they don't have the returns of
    all the patient's stays searched again, which stays and diagnoses do.
    """

    def __init__(self, spark: SparkSession, state_path: str):
        def stays(view: MaintainedView, patients: DataFrame, ids: DataFrame, index: DataFrame) -> DataFrame:
            features = mart_plan.stay_features(index, view.landed_near("diagnoses", ids))
            return features.join(patients, "patient_key", "left_semi").withColumn("_loaded_at", F.current_timestamp())

        def vitals(view: MaintainedView, scopes: DataFrame, ids: DataFrame, index: DataFrame) -> DataFrame:
            stats = vit_ops.vitals_final_24h(index, view.landed_near("vitals", ids))
            return index.select("encounter_id", F.current_timestamp().alias("vitals_loaded_at")).join(stats, "encounter_id", "left")

        super().__init__(spark, state_path, "patient_key", ["encounters", "diagnoses"], _touched_patients, stays)
        self.final_vitals = MaintainedView(spark, state_path, "encounter_id", ["encounters", "vitals"], _touched_stays, vitals,
                                           "final_vitals")

    def update(self, arrived: dict[str, DataFrame], batch_id: int) -> None:
        super().update(arrived, batch_id)
        self.final_vitals.update(arrived, batch_id)

    def current(self, columns: list[str]) -> DataFrame:
        stays, vitals = self.results.current(self.spark), self.final_vitals.results.current(self.spark)
        return mart_plan.mart_rows(stays, vitals, F.greatest("_loaded_at", "vitals_loaded_at")).select(*columns)


def mart_view(spark: SparkSession, state_path: str) -> MaintainedView:
    """The analyst table, kept current for every patient and stay that new rows touch."""
    return MartView(spark, state_path)


ENCOUNTER_COLUMNS = SCHEMAS["encounters"].fieldNames()


def encounter_upserts(spark: SparkSession, lines: DataFrame, state_path: str, checkpoint: str) -> StreamingQuery:
    """Apply each arriving encounter file as an upsert by encounter_id; later deliveries win.

    Files are judged whole; rejected ones change nothing and are listed in
    the file report kept beside the table.
    """
    results = ScopedResults(f"{state_path}/current", ["encounter_id"])
    report_path = f"{state_path}/file_report"

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = delivered.parse_lines(batch, "encounters").persist()
        land(delivered.file_report(batch, ["encounters"], {"encounters": parsed}), report_path, batch_id)
        incoming = delivered.without_rejected_files(parsed).select(*ENCOUNTER_COLUMNS, *ingest_plan.VERSION_COLUMNS).checkpoint()
        if results.exists(spark):
            # By sorted keys, as a broadcast table would pass through the driver.
            stored = results.current(spark).join(incoming.select("encounter_id").hint("merge"), "encounter_id", "left_semi")
            incoming = stored.select(*incoming.columns).unionByName(incoming)
        merged = ingest_plan.latest_versions(incoming, "encounter_id", ENCOUNTER_COLUMNS)
        results.write(merged, merged, batch_id)
        parsed.unpersist()
        batch.unpersist()

    return _start(lines, checkpoint, handler=handler)


INGEST_LOG_COLUMNS = ["file_name", "table_name", "delivered_at", "accepted", "rows_written"]


def file_ingest(spark: SparkSession, lines: DataFrame, tables_root: str, log_path: str,
                checkpoint: str) -> StreamingQuery:
    """Append the typed rows of each accepted arriving file to its table, once per file.

    ``log_path`` records every processed file, and ``{log_path}_rejected`` those
    not accepted. A file named in the log by an earlier batch is skipped,
    whatever path it arrives under. Tables land under ``{tables_root}/{table}``,
    partitioned by micro-batch id.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        if has_rows(spark, log_path):
            # A batch that runs again must not find its own files in the log.
            done = spark.read.parquet(log_path).where(F.col(BATCH) < batch_id).select("file_name")
            batch = batch.join(done, "file_name", "left_anti")
        batch = batch.persist()
        parsed = {table: rows.persist() for table, rows in delivered.parse_tables(batch).items()}
        report = delivered.file_report(batch, parsed_tables=parsed).checkpoint()
        for table, rows in parsed.items():
            rows = delivered.without_rejected_files(rows).select(*SCHEMAS[table].fieldNames())
            land(rows, f"{tables_root}/{table}", batch_id)
        log = report.select("file_name", "table_name", "delivered_at", "accepted",
                            F.when(F.col("accepted"), F.col("data_lines")).otherwise(F.lit(0)).alias("rows_written"))
        land(log.where("NOT accepted"), f"{log_path}_rejected", batch_id)
        land(log, log_path, batch_id)
        for kept in (batch, *parsed.values()):
            kept.unpersist()

    return _start(lines, checkpoint, handler=handler)
