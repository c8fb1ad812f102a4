"""Loading delivered files into the raw tables.

Full reloads validate every line of every file first: the per-file report is
computed and stored before any row is written, rows come only from files the
stored report accepts, and the table switches to the new rows in one step
(see ``carepath.sources.store``). A failed or stopped load leaves the previous
contents published, and a rerun on the same files writes the same rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.plans import mart as mart_plan
from carepath.plans.checks import scan_stored_mart
from carepath.plans.readmission import BUILD_TIME, CHECK_TIME
from carepath.sources import delivered
from carepath.sources.store import ensure_table, publish, publish_partitioned, replace_partitions
from carepath.sources.tables import EVENT_TIME, NULLABLE, SCHEMAS, read_table

VERSION_COLUMNS = ["delivered_at", "file_name", "line_no"]


def _parsed_sql(table: str) -> str:
    """SQL typing every data line of ``table``'s files, with an is_bad flag (same rules as the parser)."""
    typed, problems = [], ["NOT shape_ok"]
    for i, f in enumerate(SCHEMAS[table].fields, start=1):
        x = f"txt[{i}]"
        kind = f.dataType.typeName()
        if kind == "timestamp_ntz":
            expr = (f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')"
                    f" THEN try_cast({x} AS TIMESTAMP) END")
        elif kind == "long":
            expr = (f"CASE WHEN regexp_full_match({x}, ' *[+-]?(\\d+(\\.\\d*)?|\\.\\d+) *')"
                    f" THEN try_cast((try_cast(coalesce(nullif(regexp_extract({x}, '^ *[+-]?(\\d*)', 1), ''), '0') AS DECIMAL(38,0))"
                    f" + regexp_matches({x}, '\\.[5-9]')::INT) * CASE WHEN {x} LIKE '%-%' THEN -1 ELSE 1 END AS BIGINT) END")
        else:
            expr = x
        typed.append(f"{expr} AS {f.name}")
        problems.append(f"{f.name} IS NULL" if f.name not in NULLABLE[table]
                        else f"({x} IS NOT NULL AND {f.name} IS NULL)")
    cols = ", ".join(SCHEMAS[table].fieldNames())
    return f"""(WITH l AS (SELECT file_name, line_no, delivered_at, regexp_replace(line, '\r$', '') AS body
  FROM source_files WHERE line_no > 1 AND regexp_extract(file_name, '^landing/([^/]+)/', 1) = '{table}'),
s AS (SELECT *, regexp_full_match(body, '^(?:"[^"]*(?:""[^"]*)*"|[^",]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^",]*)){{5}}$') AS shape_ok,
  regexp_extract_all(',' || body, ',("[^"]*(?:""[^"]*)*"|[^",]*)', 1) AS raw FROM l),
t AS (SELECT *, list_transform(raw, lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
  WHEN length(x) >= 2 AND x LIKE '"%"' THEN nullif(replace(x[2:-2], '""', '"'), 'NULL')
  ELSE nullif(x, 'NULL') END) AS txt FROM s),
y AS (SELECT file_name, line_no, delivered_at, shape_ok, txt, {", ".join(typed)} FROM t)
SELECT file_name, line_no, delivered_at, {cols}, {" OR ".join(problems)} AS is_bad FROM y)"""


PARSED_SQL = {t: _parsed_sql(t) for t in SCHEMAS}

_REPORT_SQL = """WITH p AS ({parts}),
f AS (SELECT file_name, max(delivered_at) AS delivered_at, regexp_extract(file_name, '^landing/([^/]+)/', 1)
  AS table_name FROM source_files GROUP BY file_name),
c AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE is_bad) AS bad_lines,
  min(line_no) FILTER (WHERE is_bad) AS first_bad_line FROM p GROUP BY 1)
SELECT f.file_name, table_name, delivered_at, coalesce(data_lines, 0)::BIGINT AS data_lines,
  coalesce(bad_lines, 0)::BIGINT AS bad_lines, first_bad_line, coalesce(bad_lines, 0) = 0 AND table_name IN ({tables}) AS accepted
FROM f LEFT JOIN c USING (file_name)"""

VALIDATE_DELIVERED_FILES_SQL = _REPORT_SQL.format(
    parts=" UNION ALL ".join(f"SELECT file_name, line_no, is_bad FROM {PARSED_SQL[t]}" for t in SCHEMAS),
    tables=", ".join(f"'{t}'" for t in SCHEMAS))


def _load_sql(table: str) -> str:
    p = PARSED_SQL[table]
    return (f"SELECT {', '.join(SCHEMAS[table].fieldNames())} FROM {p} p WHERE file_name NOT IN "
            f"(SELECT file_name FROM {p} q WHERE q.is_bad)")


LOAD_ENCOUNTER_FILES_SQL = _load_sql("encounters")
LOAD_DIAGNOSIS_FILES_SQL = _load_sql("diagnoses")
LOAD_VITAL_FILES_SQL = _load_sql("vitals")
MERGE_ENCOUNTER_DELIVERIES_SQL = f"""WITH a AS ({_load_sql("encounters").replace(
    "SELECT encounter_id,", "SELECT delivered_at, file_name, line_no, encounter_id,", 1)})
SELECT encounter_id, patient_key, encounter_type, admission_type, admission_date, discharge_date FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY delivered_at DESC, file_name DESC,
    line_no DESC) AS rn FROM a) WHERE rn = 1"""
ENCOUNTER_VERSION_HISTORY_SQL = f"""WITH a AS ({_load_sql("encounters").replace(
    "SELECT encounter_id,", "SELECT delivered_at, file_name, line_no, encounter_id,", 1)}),
r AS (SELECT *, row(patient_key, encounter_type, admission_type, admission_date, discharge_date) AS state FROM a
  QUALIFY row_number() OVER (PARTITION BY encounter_id, delivered_at ORDER BY file_name DESC, line_no DESC) = 1),
v AS (SELECT * FROM r QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY encounter_id ORDER BY delivered_at))
SELECT encounter_id, patient_key, encounter_type, admission_type, admission_date, discharge_date, delivered_at AS valid_from,
  lead(delivered_at) OVER w AS valid_to, lead(delivered_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY encounter_id ORDER BY delivered_at)"""
LATE_FILE_REPORT_SQL = f"WITH v AS ({VALIDATE_DELIVERED_FILES_SQL}), e AS (" + " UNION ALL ".join(
    f"SELECT file_name, min({e}) AS min_event_at, max({e}) AS max_event_at FROM {PARSED_SQL[t]} p GROUP BY file_name"
    for t, e in EVENT_TIME.items()) + """),
f AS (SELECT file_name, table_name, delivered_at, min_event_at, max_event_at FROM v LEFT JOIN e USING (file_name) WHERE accepted)
SELECT f.*, (SELECT max(g.max_event_at) FROM f g WHERE g.table_name = f.table_name
  AND g.delivered_at < f.delivered_at) AS prior_max_event_at,
  coalesce(min_event_at < (SELECT max(g.max_event_at) FROM f g WHERE g.table_name = f.table_name
  AND g.delivered_at < f.delivered_at), false) AS is_late FROM f"""


def report_name(table: str) -> str:
    return f"{table}_file_report"


def full_reload(spark: SparkSession, lines: DataFrame, table: str, target: str | None = None,
                root: str | None = None) -> DataFrame:
    """Replace ``target`` with the typed rows of every accepted ``table`` file.

    The file report (accepted and rejected files) is stored beside it as
    ``{target}_file_report``.
    """
    target = target or table
    ensure_table(spark, target, SCHEMAS[table], root)
    report = publish(spark, delivered.file_report(lines, [table]), report_name(target), root)
    accepted = report.where("accepted").select("file_name")
    rows = delivered.parse_lines(lines, table).join(accepted, "file_name", "left_semi")
    return publish(spark, rows.select(*SCHEMAS[table].fieldNames()), target, root)


DELIVERED_REPORT_TABLE = "delivered_file_report"


def validate_delivered_files(spark: SparkSession, root: str, table: str = DELIVERED_REPORT_TABLE,
                             warehouse: str | None = None) -> DataFrame:
    """Per delivered file: data lines, bad lines, first bad line and whether it may be loaded.

    The report is stored as ``table`` beside the loaded tables, so rejected
    files stay listed after the run.
    """
    return publish(spark, delivered.file_report(read_table(spark, root, "source_files")), table, warehouse)


def load_encounter_files(spark: SparkSession, root: str, target: str = "encounters",
                         warehouse: str | None = None) -> DataFrame:
    """Full reload of the encounters table from the delivered encounter files."""
    return full_reload(spark, read_table(spark, root, "source_files"), "encounters", target, warehouse)


def load_diagnosis_files(spark: SparkSession, root: str, target: str = "diagnoses",
                         warehouse: str | None = None) -> DataFrame:
    """Full reload of the diagnoses table from the delivered diagnosis files."""
    return full_reload(spark, read_table(spark, root, "source_files"), "diagnoses", target, warehouse)


def load_vital_files(spark: SparkSession, root: str, target: str = "vitals",
                     warehouse: str | None = None) -> DataFrame:
    """Full reload of the vitals table from the delivered reading files."""
    return full_reload(spark, read_table(spark, root, "source_files"), "vitals", target, warehouse)


def latest_versions(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the version with the greatest (delivered_at, file_name, line_no)."""
    version = F.struct(*VERSION_COLUMNS)
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*columns, *VERSION_COLUMNS), version).alias("r"))
    return picked.select("r.*")


ID_BUCKETS = 256
ID_BUCKET_COLUMN = "id_bucket"


def upsert_deliveries(spark: SparkSession, lines: DataFrame, target: str = "encounters_current",
                      root: str | None = None, buckets: int = ID_BUCKETS) -> DataFrame:
    """Upsert accepted encounter records into ``target`` by encounter_id, later deliveries winning.

    The stored table is partitioned by a hash bucket of encounter_id and keeps
    each row's delivery position. An upsert rewrites only the buckets that
    incoming ids fall in, switching each to its new folder in one step, so
    applying files in batches in delivery order, all at once, or replaying an
    applied batch all give the same table. Rejected files are listed in
    ``{target}_file_report``.
    """
    cols = SCHEMAS["encounters"].fieldNames()
    bucket = F.pmod(F.xxhash64(F.col("encounter_id")), F.lit(buckets)).cast("int")
    publish(spark, delivered.file_report(lines, ["encounters"]), report_name(target), root)
    incoming = (delivered.accepted_rows(lines, "encounters").select(*cols, *VERSION_COLUMNS)
                .withColumn(ID_BUCKET_COLUMN, bucket).checkpoint())
    if not spark.catalog.tableExists(target):
        latest = latest_versions(incoming, "encounter_id", cols).withColumn(ID_BUCKET_COLUMN, bucket)
        return publish_partitioned(spark, latest, target, ID_BUCKET_COLUMN, root)
    # At most ``buckets`` small integers reach the driver.
    touched = [r[0] for r in incoming.select(ID_BUCKET_COLUMN).distinct().collect()]
    stored = spark.table(target).where(F.col(ID_BUCKET_COLUMN).isin(touched))
    both = stored.select(*cols, *VERSION_COLUMNS).unionByName(incoming.drop(ID_BUCKET_COLUMN))
    latest = latest_versions(both, "encounter_id", cols).withColumn(ID_BUCKET_COLUMN, bucket)
    return replace_partitions(spark, latest, target, ID_BUCKET_COLUMN, touched, root)


def merge_encounter_deliveries(spark: SparkSession, root: str, target: str | None = None,
                               warehouse: str | None = None) -> DataFrame:
    """Current encounters, one row per stay, from all accepted deliveries.

    Each folder of deliveries has its own stored table unless ``target`` names one.
    """
    target = target or f"encounters_current_{zlib.crc32(root.rstrip('/').encode()):08x}"
    merged = upsert_deliveries(spark, read_table(spark, root, "source_files"), target, warehouse)
    return merged.select(*SCHEMAS["encounters"].fieldNames())


def build_mart_from_files(spark: SparkSession, landing: str, now: str = BUILD_TIME, checked_at: str = CHECK_TIME,
                          prefix: str = "delivered_", warehouse: str | None = None) -> DataFrame:
    """From a landing zone of compressed files to the stored, checked analyst table; returns the table.

    The files' lines are stored first, so each file is decompressed once and the
    later steps run in parallel on them. Then come, each named with ``prefix``: the
    ``file_report`` with accepted and rejected files, the typed ``encounters`` (one
    row per stay, later deliveries winning), ``diagnoses`` and ``vitals`` from the accepted files,
    ``readmission_mart``, and ``quality_reports`` with its six checks. A rejected
    file or a failed check is reported and stops nothing.
    """
    lines = publish(spark, delivered.read_landing_zone(spark, landing), f"{prefix}lines", warehouse)
    report = publish(spark, delivered.file_report(lines), f"{prefix}file_report", warehouse)
    accepted = report.where("accepted").select("file_name")
    tables = {}
    for table, schema in SCHEMAS.items():
        rows = delivered.parse_lines(lines, table).join(accepted, "file_name", "left_semi")
        if table == "encounters":
            rows = latest_versions(rows, "encounter_id", schema.fieldNames())
        tables[table] = publish(spark, rows.select(*schema.fieldNames()), f"{prefix}{table}", warehouse)
    mart = mart_plan.build_readmission_mart(spark, **tables, now=now, table=f"{prefix}{mart_plan.MART_TABLE}", root=warehouse)
    scan_stored_mart(spark, tables["encounters"], checked_at, f"{prefix}{mart_plan.MART_TABLE}", f"{prefix}quality_reports", warehouse)
    return mart


def version_history(rows: DataFrame) -> DataFrame:
    """Every version of each stay with the period in which it was current.

    ``rows`` are typed encounter records with their delivery position. A record
    that repeats the stay's previous one adds nothing; a return to earlier
    values is a new version. Windows hold one stay's deliveries.
    """
    columns = SCHEMAS["encounters"].fieldNames()
    position = F.struct("file_name", "line_no")
    delivered_once = rows.groupBy("encounter_id", "delivered_at").agg(F.max_by(F.struct(*columns), position).alias("record"))
    in_order = Window.partitionBy("encounter_id").orderBy("delivered_at")
    versions = delivered_once.withColumn("before", F.lag("record").over(in_order)).where(~F.col("record").eqNullSafe(F.col("before")))
    return versions.withColumn("valid_to", F.lead("delivered_at").over(in_order)).select(
        "record.*", F.col("delivered_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def encounter_version_history(spark: SparkSession, root: str, target: str = "encounter_versions",
                              warehouse: str | None = None) -> DataFrame:
    """Every delivered version of each stay, stored as ``target``; rejected files are in ``{target}_file_report``."""
    lines = read_table(spark, root, "source_files")
    publish(spark, delivered.file_report(lines, ["encounters"]), report_name(target), warehouse)
    return publish(spark, version_history(delivered.accepted_rows(lines, "encounters")), target, warehouse)


def late_files(lines: DataFrame) -> DataFrame:
    """Accepted files whose oldest record predates data delivered earlier for the table."""
    parts = [delivered.parse_lines(lines, table).groupBy("file_name").agg(
        F.min(event).alias("min_event_at"), F.max(event).alias("max_event_at")) for table, event in EVENT_TIME.items()]
    # Accepted files with only a header have no event times, but are listed too.
    accepted = delivered.file_report(lines).where("accepted").select("file_name", "table_name", "delivered_at")
    files = accepted.join(parts[0].unionByName(parts[1]).unionByName(parts[2]), "file_name", "left")
    # Files delivered at the same instant are not "earlier" than each other, so the
    # running maximum is taken over whole delivery instants, in two levels: within
    # each delivery day, and across days through a one-row-per-day summary, so no
    # task holds a table's whole delivery history.
    per_instant = (files.groupBy("table_name", "delivered_at").agg(F.max("max_event_at").alias("inst_max"))
                   .withColumn("day", F.col("delivered_at").cast("date")))
    earlier = Window.partitionBy("table_name", "day").orderBy("delivered_at").rowsBetween(
        Window.unboundedPreceding, -1)
    per_instant = per_instant.withColumn("same_day_prior", F.max("inst_max").over(earlier))
    per_day = per_instant.groupBy("table_name", "day").agg(F.max("inst_max").alias("day_max"))
    earlier_days = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("earlier_days_prior", F.max("day_max").over(earlier_days))
    per_instant = per_instant.join(per_day, ["table_name", "day"], "inner").withColumn(
        "prior_max_event_at", F.greatest("same_day_prior", "earlier_days_prior"))
    out = files.join(per_instant.select("table_name", "delivered_at", "prior_max_event_at"),
                     ["table_name", "delivered_at"], "inner")
    return out.select(
        "file_name", "table_name", "delivered_at", "min_event_at", "max_event_at", "prior_max_event_at",
        F.coalesce(F.col("min_event_at") < F.col("prior_max_event_at"), F.lit(False)).alias("is_late"))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted file: its event-time span and whether it is older than earlier deliveries."""
    return late_files(read_table(spark, root, "source_files"))
