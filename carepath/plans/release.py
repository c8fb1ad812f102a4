"""Release of the analyst table to outside researchers, without anything that names a patient or a stay."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.timefns import day_diff
from carepath.operators.vitals import STAT_COLUMNS
from carepath.plans.mart import readmission_mart
from carepath.plans.readmission import BUILD_TIME, READMISSION_MART_SQL
from carepath.sources.store import publish
from carepath.sources.tables import read_clinical

EXTRACT_TABLE = "research_extract"
# What could single a patient out when few others share it.
COMBINATION = ["admission_year", "admission_type", "dx_count"]
MIN_PATIENTS = 5

# The extract but for its patient codes, which depend on the secret.
RELEASED_ROWS_SQL = f"""WITH m AS (SELECT *, year(admission_date) AS admission_year,
  datediff('day', min(admission_date) OVER (PARTITION BY patient_key), admission_date) AS days_since_first_stay,
  datediff('day', admission_date, discharge_date) AS length_of_stay_days FROM ({READMISSION_MART_SQL}))
SELECT admission_year, days_since_first_stay, length_of_stay_days, admission_type, dx_count, {", ".join(STAT_COLUMNS)}, is_readmitted, days_to_readmission
FROM m JOIN (SELECT {", ".join(COMBINATION)} FROM m GROUP BY ALL HAVING count(DISTINCT patient_key) >= {MIN_PATIENTS}) USING ({", ".join(COMBINATION)})"""


def keyed_code(rows: DataFrame, column: str, secret: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the HMAC-SHA256 of a text column under ``secret``, in hexadecimal.

    The key comes from a one-row table, so that neither query plans nor event logs show it.
    """
    key = secret.encode()
    if not key:
        raise ValueError("an empty secret protects nobody")
    key = hashlib.sha256(key).digest() if len(key) > 64 else key
    inner, outer = (bytearray(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    pads = rows.sparkSession.createDataFrame([(inner, outer)], "__inner binary, __outer binary")
    first = F.unhex(F.sha2(F.concat("__inner", F.encode(column, "UTF-8")), 256))
    return rows.crossJoin(F.broadcast(pads)).withColumn(name, F.sha2(F.concat("__outer", first), 256)).drop("__inner", "__outer")


def research_extract(mart: DataFrame, secret: str, k: int = MIN_PATIENTS) -> DataFrame:
    """The analyst table's rows without patient keys, stay ids and dates.

    Rows whose year, admission type and diagnosis count occur for fewer than
    ``k`` patients are withheld. Times count from the patient's first stay,
    withheld or not. Patient codes agree between releases with the same secret.
    """
    rows = mart.withColumn("admission_year", F.year("admission_date").cast("long"))
    common = rows.groupBy(*COMBINATION).agg(F.count_distinct("patient_key").alias("patients")).where(F.col("patients") >= k).drop("patients")
    patients = keyed_code(mart.groupBy("patient_key").agg(F.min("admission_date").alias("first_at")), "patient_key", secret, "patient_code")
    return rows.join(common, COMBINATION).join(patients, "patient_key").select(
        "patient_code", "admission_year", day_diff(F.col("first_at"), F.col("admission_date")).alias("days_since_first_stay"),
        day_diff(F.col("admission_date"), F.col("discharge_date")).alias("length_of_stay_days"),
        "admission_type", "dx_count", *STAT_COLUMNS, "is_readmitted", "days_to_readmission")


def release_research_extract(spark: SparkSession, root: str, secret: str | None = None, k: int = MIN_PATIENTS,
                             table: str = EXTRACT_TABLE, warehouse: str | None = None) -> DataFrame:
    """Build the analyst table and store its extract for researchers as a table of its own.

    Without a ``secret`` a random one is drawn and forgotten, so that this
    release's patient codes can't be linked with any other's.
    """
    mart = readmission_mart(*read_clinical(spark, root), BUILD_TIME).checkpoint()
    return publish(spark, research_extract(mart, secret or secrets.token_hex(32), k), table, warehouse)
