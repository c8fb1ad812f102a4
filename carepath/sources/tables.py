"""The three raw clinical tables: schemas and readers.

Each raw table is a flat Parquet table. Reads select only the needed columns so
the scan reads just those (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

ENCOUNTERS_SCHEMA = StructType([
    StructField("encounter_id", StringType(), False),
    StructField("patient_key", StringType(), False),
    StructField("encounter_type", StringType(), False),
    StructField("admission_type", StringType(), False),
    StructField("admission_date", TimestampNTZType(), False),
    StructField("discharge_date", TimestampNTZType(), True),
])

DIAGNOSES_SCHEMA = StructType([
    StructField("diagnosis_id", StringType(), False),
    StructField("encounter_id", StringType(), False),
    StructField("patient_key", StringType(), False),
    StructField("diagnosis_code", StringType(), False),
    StructField("diagnosis_seq", LongType(), False),
    StructField("diagnosis_date", TimestampNTZType(), False),
])

VITALS_SCHEMA = StructType([
    StructField("vital_id", StringType(), False),
    StructField("encounter_id", StringType(), False),
    StructField("patient_key", StringType(), False),
    StructField("recorded_at", TimestampNTZType(), False),
    StructField("heart_rate", LongType(), True),
    StructField("sp_02", LongType(), True),
])

SCHEMAS = {"encounters": ENCOUNTERS_SCHEMA, "diagnoses": DIAGNOSES_SCHEMA, "vitals": VITALS_SCHEMA}

# Columns whose absence rejects a record; all others must be present.
NULLABLE = {"encounters": {"discharge_date"}, "diagnoses": set(), "vitals": {"heart_rate", "sp_02"}}

# The column giving a record's event time, used by late-delivery reports.
EVENT_TIME = {"encounters": "admission_date", "diagnoses": "diagnosis_date", "vitals": "recorded_at"}


class Clinical(NamedTuple):
    encounters: DataFrame
    diagnoses: DataFrame
    vitals: DataFrame


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``{root}/{name}.parquet``, columns in declared order."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if name in SCHEMAS:
        df = df.select(*SCHEMAS[name].fieldNames())
    return df


def read_clinical(spark: SparkSession, root: str) -> Clinical:
    return Clinical(*(read_table(spark, root, n) for n in ("encounters", "diagnoses", "vitals")))
