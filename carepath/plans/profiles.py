"""Profiles of the raw tables: completeness, spellings, duplicate keys and suspect rows.

These expose what the readmission rules treat silently: ids that repeat or
conflict, type and code spellings that compare as different text, readings
outside their stay or outside plausible ranges, and overlapping stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import strip_upper
from carepath.functions.timefns import day_bucket
from carepath.operators import encounters as enc_ops
from carepath.operators.quality import out_of_range
from carepath.sources.tables import SCHEMAS, read_table

HEART_RATE_RANGE = (30, 250)
SPO2_RANGE = (50, 100)
KEYS = {"encounters": "encounter_id", "diagnoses": "diagnosis_id", "vitals": "vital_id"}

COMPLETENESS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_share FROM {t}"
    for t, schema in SCHEMAS.items() for c in schema.fieldNames())


def completeness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per column of the three raw tables: one scan per table."""
    parts = []
    for name, schema in SCHEMAS.items():
        cols = schema.fieldNames()
        counts = read_table(spark, root, name).agg(
            F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("__rows").alias("row_count"), F.col(c).cast("long").alias("null_count"))
            for c in cols])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_share", F.try_divide("null_count", "row_count").cast("double"))


CATEGORY_PROFILE_SQL = r"""SELECT 'encounter_type' AS column_name, encounter_type AS stored_value, count(*) AS row_count,
  upper(regexp_replace(encounter_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS normalized,
  NULL::BOOLEAN AS is_index_type FROM encounters GROUP BY 2
UNION ALL SELECT 'admission_type', admission_type, count(*),
  upper(regexp_replace(admission_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), admission_type <> 'Elective'
FROM encounters GROUP BY 2"""


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each stored spelling of the two type columns with its row count."""
    enc = read_table(spark, root, "encounters")
    stacked = enc.select(F.explode(F.array(
        F.struct(F.lit("encounter_type").alias("column_name"), F.col("encounter_type").alias("stored_value")),
        F.struct(F.lit("admission_type").alias("column_name"), F.col("admission_type").alias("stored_value")),
    )).alias("r")).select("r.*")
    counts = stacked.groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        "column_name", "stored_value", "row_count", strip_upper(F.col("stored_value")).alias("normalized"),
        F.when(F.col("column_name") == "admission_type",
               F.col("stored_value") != F.lit(enc_ops.ELECTIVE)).alias("is_index_type"))


CODE_VARIANTS_SQL = r"""WITH d AS (SELECT DISTINCT *,
  upper(regexp_replace(diagnosis_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS normalized_code FROM diagnoses)
SELECT normalized_code, list_sort(list(DISTINCT diagnosis_code)) AS spellings, count(*) AS row_count
FROM d GROUP BY 1 HAVING count(DISTINCT diagnosis_code) >= 2"""


def code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Codes equal after trimming white space and upper-casing but spelled differently."""
    rows = read_table(spark, root, "diagnoses").distinct()
    per_spelling = rows.groupBy(strip_upper(F.col("diagnosis_code")).alias("normalized_code"),
                                "diagnosis_code").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy("normalized_code").agg(
        F.sort_array(F.collect_list("diagnosis_code")).alias("spellings"), F.sum("n").cast("long").alias("row_count"))
    return grouped.where(F.size("spellings") >= 2)


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count, "
    f"count(DISTINCT ({', '.join(SCHEMAS[t].fieldNames())})) AS distinct_rows, "
    f"count(DISTINCT ({', '.join(SCHEMAS[t].fieldNames())})) > 1 AS conflicting "
    f"FROM {t} GROUP BY {k} HAVING count(*) >= 2"
    for t, k in KEYS.items())


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by two or more rows, with how many different versions they have."""
    parts = []
    for name, key in KEYS.items():
        rows = read_table(spark, root, name)
        # Count keys alone first (a narrow, map-side combined aggregation); only the
        # rows of repeated keys, a small share, are then compared column by column.
        repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2)
        rows = rows.join(repeated.select(key), key, "left_semi")
        versions = rows.groupBy(*SCHEMAS[name].fieldNames()).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.where(F.col("row_count") >= 2).select(
            F.lit(name).alias("table_name"), "key_value", "row_count", "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


RAW_VITALS_RANGE_SQL = """SELECT vital_id, encounter_id, recorded_at, heart_rate, sp_02,
  coalesce(heart_rate < 30 OR heart_rate > 250, false) AS bad_heart_rate,
  coalesce(sp_02 < 50 OR sp_02 > 100, false) AS bad_sp_02
FROM (SELECT DISTINCT * FROM vitals)
WHERE heart_rate < 30 OR heart_rate > 250 OR sp_02 < 50 OR sp_02 > 100"""


def flag_implausible(vitals: DataFrame) -> DataFrame:
    """Readings with a present value outside its plausible range, flagged per measure."""
    bad_hr = out_of_range(F.col("heart_rate"), *HEART_RATE_RANGE)
    bad_sp = out_of_range(F.col("sp_02"), *SPO2_RANGE)
    return vitals.where(bad_hr | bad_sp).select(
        "vital_id", "encounter_id", "recorded_at", "heart_rate", "sp_02",
        bad_hr.alias("bad_heart_rate"), bad_sp.alias("bad_sp_02"))


def raw_vitals_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw readings with an implausible heart rate or SpO2."""
    vitals = read_table(spark, root, "vitals")
    # Filter first (pushed into the scan), then remove exact repeats among the few hits.
    return flag_implausible(vitals.where(
        out_of_range(F.col("heart_rate"), *HEART_RATE_RANGE) | out_of_range(F.col("sp_02"), *SPO2_RANGE)
    ).distinct())


READINGS_OUTSIDE_STAY_SQL = """WITH enc AS (SELECT DISTINCT * FROM encounters),
ok AS (SELECT * FROM enc WHERE encounter_id IN (SELECT encounter_id FROM enc GROUP BY 1 HAVING count(*) = 1))
SELECT v.vital_id, v.encounter_id, v.recorded_at,
  CASE WHEN v.recorded_at < e.admission_date THEN 'before_admission' ELSE 'after_discharge' END AS side
FROM (SELECT DISTINCT * FROM vitals) v JOIN ok e USING (encounter_id)
WHERE v.recorded_at < e.admission_date OR v.recorded_at > e.discharge_date"""


def readings_outside_stay(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings before their stay's admission or after its discharge."""
    stays = enc_ops.unambiguous_encounters(read_table(spark, root, "encounters")).select(
        "encounter_id", "admission_date", "discharge_date")
    before = F.col("recorded_at") < F.col("admission_date")
    after = F.col("recorded_at") > F.col("discharge_date")
    # Looked up by hash, a stay with a large share of all readings needs no memory to sort them.
    hits = (read_table(spark, root, "vitals").join(stays.hint("shuffle_hash"), "encounter_id", "inner")
            .where(before | after))
    return hits.select("vital_id", "encounter_id", "patient_key", "recorded_at", "heart_rate", "sp_02",
                       F.when(before, F.lit("before_admission")).otherwise(F.lit("after_discharge")).alias("side")
                       ).distinct().select("vital_id", "encounter_id", "recorded_at", "side")


OVERLAPPING_STAYS_SQL = """WITH enc AS (SELECT DISTINCT * FROM encounters),
ok AS (SELECT * FROM enc WHERE encounter_id IN (SELECT encounter_id FROM enc GROUP BY 1 HAVING count(*) = 1))
SELECT a.patient_key, a.encounter_id AS first_encounter_id, b.encounter_id AS second_encounter_id,
  a.admission_date AS first_admitted_at, a.discharge_date AS first_discharged_at, b.admission_date AS second_admitted_at
FROM ok a JOIN ok b ON a.patient_key = b.patient_key AND a.encounter_id <> b.encounter_id
WHERE a.discharge_date >= a.admission_date AND a.admission_date <= b.admission_date
  AND b.admission_date < a.discharge_date"""

OVERLAP_BUCKET_DAYS = 31


def overlapping_stays(spark: SparkSession, root: str, bucket_days: int = OVERLAP_BUCKET_DAYS) -> DataFrame:
    """Pairs of one patient's stays where the second begins while the first is running.

    Each first stay is offered to every calendar bucket its interval touches
    and each second stay to the bucket of its admission, so the join key is
    (patient, bucket) and every pair is found exactly once.
    """
    stays = enc_ops.unambiguous_encounters(read_table(spark, root, "encounters"))
    firsts = stays.where(F.col("discharge_date") >= F.col("admission_date")).select(
        "patient_key", F.col("encounter_id").alias("first_encounter_id"),
        F.col("admission_date").alias("first_admitted_at"), F.col("discharge_date").alias("first_discharged_at"),
        F.explode(F.sequence(day_bucket(F.col("admission_date"), bucket_days),
                             day_bucket(F.col("discharge_date"), bucket_days))).alias("bucket"))
    seconds = stays.select(
        "patient_key", F.col("encounter_id").alias("second_encounter_id"),
        F.col("admission_date").alias("second_admitted_at"),
        day_bucket(F.col("admission_date"), bucket_days).alias("bucket"))
    pairs = firsts.join(seconds, ["patient_key", "bucket"], "inner").where(
        (F.col("first_encounter_id") != F.col("second_encounter_id"))
        & (F.col("first_admitted_at") <= F.col("second_admitted_at"))
        & (F.col("second_admitted_at") < F.col("first_discharged_at")))
    return pairs.select("patient_key", "first_encounter_id", "second_encounter_id", "first_admitted_at",
                        "first_discharged_at", "second_admitted_at")
