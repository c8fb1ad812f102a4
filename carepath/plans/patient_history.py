"""The patient's history as a model may use it: each index stay with what was known at its admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.operators.encounters import index_encounters
from carepath.operators.patient_history import history_features
from carepath.plans.readmission import INDEX_SQL
from carepath.sources.tables import read_table

PATIENT_HISTORY_FEATURES_SQL = INDEX_SQL + """, past AS (SELECT i.encounter_id AS id, i.admission_date AS t, e.*
  FROM idx i JOIN idx e ON e.patient_key = i.patient_key AND e.admission_date < i.admission_date),
clean AS (SELECT DISTINCT encounter_id, upper(regexp_replace(diagnosis_code, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS code FROM codes),
returned AS (SELECT a.id, count(DISTINCT a.encounter_id) AS n FROM past a JOIN past b ON a.id = b.id AND a.encounter_id <> b.encounter_id
  AND a.admission_date > b.discharge_date AND a.admission_date <= b.discharge_date + INTERVAL 30 DAY GROUP BY 1),
known AS (SELECT DISTINCT past.id, clean.code FROM past JOIN clean USING (encounter_id)),
counted AS (SELECT id, count(*) FILTER (WHERE admission_date >= t - INTERVAL 365 DAY) AS stays,
  count(*) FILTER (WHERE admission_type = 'Emergency' AND admission_date >= t - INTERVAL 180 DAY) AS emergencies,
  epoch_us(any_value(t) - max(discharge_date) FILTER (WHERE discharge_date <= t)) / 3.6e9 AS hours FROM past GROUP BY 1)
SELECT encounter_id, coalesce(stays, 0) AS stays_365d, coalesce(emergencies, 0) AS emergency_stays_180d, coalesce(returned.n, 0) AS past_returns,
  hours AS hours_since_last_discharge, coalesce(p.n, 0) AS past_codes, coalesce(w.n, 0) AS new_codes
FROM idx LEFT JOIN counted ON counted.id = encounter_id LEFT JOIN returned ON returned.id = encounter_id
LEFT JOIN (SELECT id, count(*) AS n FROM known GROUP BY 1) p ON p.id = encounter_id
LEFT JOIN (SELECT c.encounter_id AS id, count(*) AS n FROM clean c LEFT JOIN known k ON k.id = c.encounter_id AND k.code = c.code
  WHERE k.id IS NULL GROUP BY 1) w ON w.id = encounter_id"""


def patient_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Every index stay with its patient's earlier stays, returns and diagnoses, free of later knowledge."""
    return history_features(index_encounters(read_table(spark, root, "encounters")), read_table(spark, root, "diagnoses"))
