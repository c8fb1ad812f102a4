"""Named views of the raw tables and the intermediate results, for analysts who query by name.

The views are defined by SQL text. Spark plans that text anew at each query and
looks up the tables' files then, so a view always shows current contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.encounters import ELECTIVE, ENCOUNTER_COLUMNS
from carepath.operators.returns import WINDOW_DAYS
from carepath.operators.vitals import FINAL_HOURS, STAT_COLUMNS
from carepath.plans.readmission import DX_SUMMARY_SQL, INDEX_ENCOUNTERS_SQL, READMISSION_FLAGS_SQL, VITALS_FINAL_24H_SQL
from carepath.sources.tables import SCHEMAS

INDEX_ENCOUNTERS_VIEW = f"""
SELECT lo.* FROM (SELECT min(struct(*)) AS lo, max(struct(*)) AS hi FROM staged_encounters GROUP BY encounter_id)
WHERE lo <=> hi AND lo.admission_type <> '{ELECTIVE}'"""

DX_SUMMARY_VIEW = """
SELECT encounter_id, count(*) AS dx_count, sort_array(collect_list(diagnosis_code)) AS diagnosis_codes
FROM (SELECT DISTINCT * FROM staged_diagnoses) GROUP BY encounter_id"""

# Readings meet their stay's window by stay and day, so a long stay is spread over its days.
VITALS_FINAL_24H_VIEW = f"""
WITH last AS (SELECT encounter_id, max(recorded_at) AS last_reading_at FROM staged_vitals GROUP BY encounter_id),
ends AS (SELECT encounter_id, coalesce(discharge_date, last_reading_at) AS ended FROM index_encounters LEFT JOIN last USING (encounter_id)),
windows AS (SELECT encounter_id, ended, explode(sequence(CAST(ended - INTERVAL '{FINAL_HOURS}' HOUR AS DATE), CAST(ended AS DATE))) AS day
  FROM ends WHERE ended IS NOT NULL),
readings AS (SELECT DISTINCT v.* FROM staged_vitals v JOIN windows w
  ON v.encounter_id = w.encounter_id AND CAST(v.recorded_at AS DATE) = w.day
  WHERE v.recorded_at BETWEEN w.ended - INTERVAL '{FINAL_HOURS}' HOUR AND w.ended)
SELECT encounter_id, avg(heart_rate) AS avg_heart_rate_final_24h, var_samp(heart_rate) AS var_heart_rate_final_24h,
  avg(sp_02) AS avg_spo2_final_24h, var_samp(sp_02) AS var_spo2_final_24h, min(sp_02) AS min_spo2_final_24h
FROM readings GROUP BY encounter_id"""

# Discharged stays look for any later admission of the patient (match ''), open ones for one that shares a code
# (match '=' and the code). A day's first two and last two admissions are enough to find the nearest other one, so an
# anchor meets its own day and a summary of the following days instead of every later stay.
READMISSION_FLAGS_VIEW = f"""
WITH codes AS (SELECT DISTINCT encounter_id, diagnosis_code FROM staged_diagnoses),
open_patients AS (SELECT DISTINCT patient_key FROM index_encounters WHERE discharge_date IS NULL),
anchors AS (
  SELECT encounter_id AS id, patient_key, '' AS match, discharge_date AS t FROM index_encounters WHERE discharge_date IS NOT NULL
  UNION ALL SELECT encounter_id, patient_key, '=' || diagnosis_code, admission_date FROM index_encounters JOIN codes USING (encounter_id)
  WHERE discharge_date IS NULL),
admissions AS (
  SELECT encounter_id AS id, patient_key, '' AS match, admission_date AS t FROM index_encounters
  UNION ALL SELECT encounter_id, patient_key, '=' || diagnosis_code, admission_date
  FROM index_encounters LEFT SEMI JOIN open_patients USING (patient_key) JOIN codes USING (encounter_id)),
days AS (SELECT patient_key, match, day, array_sort(collect_list(stay)) AS stays FROM (
  SELECT patient_key, match, CAST(t AS DATE) AS day, struct(t, id) AS stay FROM admissions
  UNION ALL SELECT patient_key, match, CAST(t AS DATE), NULL FROM anchors) GROUP BY ALL),
ahead AS (SELECT patient_key, match, day, concat(slice(reverse(stays), 1, 2), flatten(collect_list(slice(stays, 1, 2)) OVER (
  PARTITION BY patient_key, match ORDER BY unix_date(day) RANGE BETWEEN 1 FOLLOWING AND {WINDOW_DAYS} FOLLOWING))) AS stays FROM days),
returns AS (SELECT a.id, min(array_min(transform(
    filter(stays, s -> s.id <> a.id AND s.t > a.t AND s.t <= a.t + INTERVAL '{WINDOW_DAYS}' DAY), s -> datediff(s.t, a.t)))) AS days
  FROM anchors a JOIN ahead ON a.patient_key = ahead.patient_key AND a.match = ahead.match AND CAST(a.t AS DATE) = ahead.day
  GROUP BY a.id)
SELECT encounter_id, days IS NOT NULL AS is_readmitted, CAST(days AS BIGINT) AS days_to_readmission
FROM index_encounters LEFT JOIN returns ON encounter_id = id"""

VIEWS = {"index_encounters": INDEX_ENCOUNTERS_VIEW, "dx_summary": DX_SUMMARY_VIEW, "vitals_final_24h": VITALS_FINAL_24H_VIEW,
         "readmission_flags": READMISSION_FLAGS_VIEW}

# What the list of views holds, over tables named encounters, diagnoses and vitals.
CREATE_MODEL_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, [{', '.join(map(repr, columns))}] AS column_names, (SELECT count(*) FROM ({text})) AS row_count"
    for name, columns, text in [
        *((f"staged_{t}", schema.fieldNames(), f"SELECT * FROM {t}") for t, schema in SCHEMAS.items()),
        ("index_encounters", ENCOUNTER_COLUMNS, INDEX_ENCOUNTERS_SQL),
        ("dx_summary", ["encounter_id", "dx_count", "diagnosis_codes"], DX_SUMMARY_SQL),
        ("vitals_final_24h", ["encounter_id", *STAT_COLUMNS], VITALS_FINAL_24H_SQL),
        ("readmission_flags", ["encounter_id", "is_readmitted", "days_to_readmission"], READMISSION_FLAGS_SQL)])


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Create or replace the views over the raw tables in a folder, in the session; returns their names."""
    folder = root.rstrip("/").replace("`", "``")
    staged = {f"staged_{name}": f"SELECT {', '.join(schema.fieldNames())} FROM parquet.`{folder}/{name}.parquet`"
              for name, schema in SCHEMAS.items()}
    for name, text in (staged | VIEWS).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return [*staged, *VIEWS]


def create_model_views(spark: SparkSession, root: str) -> DataFrame:
    """Create the views and list each with its columns and the number of rows it shows."""
    def described(name: str) -> DataFrame:
        view = spark.table(name)
        return view.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.array(*map(F.lit, view.columns)).alias("column_names"), "row_count")

    return reduce(DataFrame.unionByName, map(described, register_views(spark, root)))
