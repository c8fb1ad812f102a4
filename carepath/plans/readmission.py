"""Readmission jobs over the raw tables in a folder: index stays, returns, flags, vitals, mart.

Each job takes a session and the folder holding ``encounters.parquet``,
``diagnoses.parquet`` and ``vitals.parquet`` and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import diagnoses as dx_ops
from carepath.operators import encounters as enc_ops
from carepath.operators import returns as ret_ops
from carepath.operators import vitals as vit_ops
from carepath.plans import mart as mart_plan
from carepath.sources.tables import read_clinical, read_table

# Pinned build and check instants: reruns give identical tables. Pass other
# instants to the plan functions for a live schedule.
BUILD_TIME = "2025-03-01 00:00:00"
CHECK_TIME = "2025-03-01 06:00:00"

# Shared SQL: exact repeats once, ambiguous ids dropped, electives out.
INDEX_SQL = """
WITH enc AS (SELECT DISTINCT * FROM encounters),
ok AS (SELECT * FROM enc WHERE encounter_id IN (SELECT encounter_id FROM enc GROUP BY encounter_id HAVING count(*) = 1)),
idx AS (SELECT * FROM ok WHERE admission_type <> 'Elective'),
codes AS (SELECT DISTINCT encounter_id, diagnosis_code FROM diagnoses),
pairs AS (
  SELECT CASE WHEN i.discharge_date IS NULL THEN 'open_stay' ELSE 'standard' END AS path,
         i.encounter_id AS index_encounter_id, r.encounter_id AS return_encounter_id, i.patient_key,
         coalesce(i.discharge_date, i.admission_date) AS anchor_at, r.admission_date AS return_admitted_at,
         CAST(datediff('day', coalesce(i.discharge_date, i.admission_date), r.admission_date) AS BIGINT)
           AS days_to_readmission
  FROM idx i JOIN idx r ON r.patient_key = i.patient_key AND r.encounter_id <> i.encounter_id
  WHERE r.admission_date > coalesce(i.discharge_date, i.admission_date)
    AND r.admission_date <= coalesce(i.discharge_date, i.admission_date) + INTERVAL 30 DAY
    AND (i.discharge_date IS NOT NULL OR EXISTS (
          SELECT 1 FROM codes a JOIN codes b ON a.diagnosis_code = b.diagnosis_code
          WHERE a.encounter_id = i.encounter_id AND b.encounter_id = r.encounter_id))
),
flags AS (
  SELECT idx.encounter_id, m.days IS NOT NULL AS is_readmitted, m.days AS days_to_readmission
  FROM idx LEFT JOIN (SELECT index_encounter_id, min(days_to_readmission) AS days FROM pairs
                      GROUP BY 1) m ON m.index_encounter_id = idx.encounter_id
),
last_reading AS (SELECT encounter_id, max(recorded_at) AS last_reading_at FROM vitals GROUP BY 1),
ends AS (
  SELECT idx.encounter_id, l.last_reading_at, coalesce(idx.discharge_date, l.last_reading_at) AS end_of_encounter
  FROM idx LEFT JOIN last_reading l USING (encounter_id)
),
win AS (
  SELECT DISTINCT v.* FROM ends e JOIN vitals v USING (encounter_id)
  WHERE e.end_of_encounter IS NOT NULL
    AND v.recorded_at BETWEEN e.end_of_encounter - INTERVAL 24 HOUR AND e.end_of_encounter
),
stats AS (
  SELECT encounter_id, avg(heart_rate) AS avg_heart_rate_final_24h, var_samp(heart_rate) AS var_heart_rate_final_24h,
         avg(sp_02) AS avg_spo2_final_24h, var_samp(sp_02) AS var_spo2_final_24h,
         min(sp_02) AS min_spo2_final_24h
  FROM win GROUP BY encounter_id
),
dxn AS (SELECT encounter_id, count(*) AS n FROM (SELECT DISTINCT * FROM diagnoses) GROUP BY 1),
mart AS (
  SELECT idx.patient_key, idx.encounter_id, idx.admission_date, idx.discharge_date, idx.admission_type,
         CAST(coalesce(dxn.n, 0) AS BIGINT) AS dx_count, s.avg_heart_rate_final_24h, s.var_heart_rate_final_24h,
         s.avg_spo2_final_24h, s.var_spo2_final_24h, s.min_spo2_final_24h, f.is_readmitted, f.days_to_readmission,
         TIMESTAMP '2025-03-01 00:00:00' AS _loaded_at
  FROM idx LEFT JOIN dxn USING (encounter_id) LEFT JOIN stats s USING (encounter_id)
  LEFT JOIN flags f USING (encounter_id)
)
"""

INDEX_ENCOUNTERS_SQL = INDEX_SQL + "SELECT * FROM idx"
DISCHARGE_SPLIT_SQL = INDEX_SQL + """SELECT encounter_id, patient_key, discharge_date IS NULL AS is_open,
  coalesce(discharge_date, admission_date) AS anchor_at FROM idx"""
DX_SUMMARY_SQL = """SELECT encounter_id, count(*) AS dx_count, list_sort(list(diagnosis_code)) AS diagnosis_codes
FROM (SELECT DISTINCT * FROM diagnoses) GROUP BY encounter_id"""
ENCOUNTER_END_SQL = INDEX_SQL + "SELECT * FROM ends"
VITALS_IN_WINDOW_SQL = INDEX_SQL + "SELECT encounter_id, vital_id, recorded_at, heart_rate, sp_02 FROM win"
VITALS_FINAL_24H_SQL = INDEX_SQL + "SELECT * FROM stats"
STANDARD_RETURNS_SQL = INDEX_SQL + """SELECT index_encounter_id, return_encounter_id, patient_key, anchor_at,
  return_admitted_at, days_to_readmission FROM pairs WHERE path = 'standard'"""
OPEN_STAY_RETURNS_SQL = INDEX_SQL + """SELECT index_encounter_id, return_encounter_id, patient_key, anchor_at,
  return_admitted_at, days_to_readmission FROM pairs WHERE path = 'open_stay'"""
QUALIFYING_RETURNS_SQL = INDEX_SQL + "SELECT * FROM pairs"
READMISSION_FLAGS_SQL = INDEX_SQL + "SELECT * FROM flags"
READMISSION_MART_SQL = INDEX_SQL + "SELECT * FROM mart"


def _index(spark: SparkSession, root: str) -> DataFrame:
    return enc_ops.index_encounters(read_table(spark, root, "encounters"))


def index_encounters(spark: SparkSession, root: str) -> DataFrame:
    """The stays being assessed, six columns unchanged."""
    return _index(spark, root).select(*enc_ops.ENCOUNTER_COLUMNS)


def discharge_split(spark: SparkSession, root: str) -> DataFrame:
    """Index stays with ``is_open`` and the start of their return window."""
    return enc_ops.discharge_split(_index(spark, root))


def dx_summary(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis count and sorted code list per encounter in diagnoses."""
    return dx_ops.dx_summary(read_table(spark, root, "diagnoses"))


def encounter_end(spark: SparkSession, root: str) -> DataFrame:
    """Each index stay's last reading and the end of its final vitals window."""
    return vit_ops.encounter_end(_index(spark, root), read_table(spark, root, "vitals"))


def vitals_in_window(spark: SparkSession, root: str) -> DataFrame:
    """The distinct readings inside each index stay's final 24 hours."""
    vitals = read_table(spark, root, "vitals")
    ends = vit_ops.encounter_end(_index(spark, root), vitals)
    return vit_ops.vitals_in_window(ends, vitals).select("encounter_id", "vital_id", "recorded_at",
                                                         "heart_rate", "sp_02")


def vitals_final_24h(spark: SparkSession, root: str) -> DataFrame:
    """Final-24-hour heart-rate and SpO2 statistics per index stay with readings."""
    return vit_ops.vitals_final_24h(_index(spark, root), read_table(spark, root, "vitals"))


def standard_returns(spark: SparkSession, root: str) -> DataFrame:
    """All discharged-stay return pairs within 30 days."""
    return ret_ops.standard_returns(_index(spark, root))


def open_stay_returns(spark: SparkSession, root: str) -> DataFrame:
    """All open-stay return pairs within 30 days that share a diagnosis code."""
    return ret_ops.open_stay_returns(_index(spark, root), read_table(spark, root, "diagnoses"))


def qualifying_returns(spark: SparkSession, root: str) -> DataFrame:
    """Both rules' return pairs, labelled by path."""
    return ret_ops.qualifying_returns(_index(spark, root), read_table(spark, root, "diagnoses"))


def readmission_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per index stay: readmitted within 30 days, and the smallest day count."""
    return ret_ops.readmission_flags(_index(spark, root), read_table(spark, root, "diagnoses"))


def readmission_mart(spark: SparkSession, root: str, now: str = BUILD_TIME) -> DataFrame:
    """The analyst table computed but not stored."""
    tables = read_clinical(spark, root)
    return mart_plan.readmission_mart(tables.encounters, tables.diagnoses, tables.vitals, now)


def build_readmission_mart(spark: SparkSession, root: str, now: str = BUILD_TIME,
                           table: str = mart_plan.MART_TABLE, warehouse: str | None = None) -> DataFrame:
    """Build the analyst table from the raw tables under ``root`` and store it as ``table``."""
    tables = read_clinical(spark, root)
    return mart_plan.build_readmission_mart(spark, tables.encounters, tables.diagnoses, tables.vitals,
                                            now, table, warehouse)
