"""What follows a stay: episodes of care joined by transfers, and the time until patients return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.text import strip_upper
from carepath.functions.timefns import day_diff
from carepath.operators.chains import roots
from carepath.operators.encounters import index_encounters
from carepath.operators.returns import next_admissions, readmission_flags
from carepath.plans.readmission import INDEX_SQL
from carepath.sources.tables import read_table

TRANSFER_HOURS = 24

_ENDED_SQL = INDEX_SQL.replace("WITH enc", "WITH RECURSIVE enc", 1) + """,
ended AS (SELECT idx.*, upper(regexp_replace(disposition, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS how
  FROM idx LEFT JOIN dispositions USING (encounter_id))"""

EPISODE_READMISSIONS_SQL = _ENDED_SQL + f""",
link AS (SELECT e.encounter_id AS src, arg_min(n.encounter_id, (n.admission_date, n.encounter_id)) AS dst
  FROM ended e JOIN idx n ON n.patient_key = e.patient_key AND n.admission_date > e.admission_date
    AND n.admission_date BETWEEN e.discharge_date AND e.discharge_date + INTERVAL {TRANSFER_HOURS} HOUR
  WHERE how = 'TRANSFER' GROUP BY 1),
member AS (SELECT encounter_id AS final, encounter_id FROM idx WHERE encounter_id NOT IN (SELECT src FROM link)
  UNION ALL SELECT final, src FROM member JOIN link ON dst = encounter_id),
size AS (SELECT final, count(*) AS stays, min(admission_date) AS started_at FROM member JOIN idx USING (encounter_id) GROUP BY 1)
SELECT final AS final_encounter_id, patient_key, stays, started_at, discharge_date AS ended_at, coalesce(how = 'DIED', false) AS died,
  CASE WHEN how IS DISTINCT FROM 'DIED' THEN is_readmitted END AS is_readmitted,
  CASE WHEN how IS DISTINCT FROM 'DIED' THEN days_to_readmission END AS days_to_readmission
FROM size JOIN ended ON encounter_id = final JOIN flags USING (encounter_id)"""

TIME_TO_RETURN_CURVE_SQL = _ENDED_SQL + """,
h AS (SELECT max(admission_date) AS horizon FROM encounters),
subject AS (SELECT e.encounter_id, any_value(e.admission_type) AS admission_type, min(n.admission_date) AS back,
    datediff('day', any_value(e.discharge_date), coalesce(min(n.admission_date), any_value(horizon))) AS day
  FROM ended e CROSS JOIN h LEFT JOIN idx n ON n.patient_key = e.patient_key AND n.encounter_id <> e.encounter_id
    AND n.admission_date > e.discharge_date
  WHERE e.discharge_date <= horizon AND how IS DISTINCT FROM 'DIED' GROUP BY 1),
per_day AS (SELECT admission_type, day, count(*) AS n, count(back) AS returns FROM subject GROUP BY 1, 2),
risk AS (SELECT *, (sum(n) OVER (PARTITION BY admission_type ORDER BY day DESC))::BIGINT AS at_risk FROM per_day)
SELECT admission_type, day, at_risk, returns, product(1 - returns / at_risk) OVER (PARTITION BY admission_type ORDER BY day)
  AS share_without_return FROM risk WHERE returns > 0"""


def with_disposition(stays: DataFrame, dispositions: DataFrame) -> DataFrame:
    """The stays with ``how``, the upper-case disposition without white space around it; NULL if none is recorded."""
    return stays.join(dispositions.select("encounter_id", strip_upper(F.col("disposition")).alias("how")), "encounter_id", "left")


def episodes(encounters: DataFrame, diagnoses: DataFrame, dispositions: DataFrame, hours: int = TRANSFER_HOURS) -> DataFrame:
    """Episodes of care: stays joined by transfers, with the return after the last one.

    A transferred stay goes on in the patient's next stay if that begins within
    ``hours`` of the discharge. An episode has one row, named by its last stay.
    Patients who died have no readmission flag.
    """
    index = index_encounters(encounters)
    stays = with_disposition(index, dispositions)
    # The next stay may begin at the very moment of discharge, but not before this one.
    from_moment = F.greatest(F.col("discharge_date") - F.expr("INTERVAL 1 MICROSECOND"), F.col("admission_date"))
    moved = stays.where("how = 'TRANSFER' AND discharge_date IS NOT NULL")
    onward = next_admissions(moved.select("patient_key", from_moment.alias("t"), F.col("encounter_id").alias("self_id")), index)
    links = onward.join(moved.select(F.col("encounter_id").alias("self_id"), "discharge_date"), "self_id").where(
        F.col("ret.t") <= F.col("discharge_date") + F.make_dt_interval(F.lit(0), F.lit(hours)))
    last = roots(links.select(F.col("self_id").alias("src"), F.col("ret.id").alias("dst"))).select(
        F.col("node").alias("encounter_id"), "root")
    sizes = index.join(last, "encounter_id", "left").groupBy(F.coalesce("root", "encounter_id").alias("encounter_id")).agg(
        F.count(F.lit(1)).alias("stays"), F.min("admission_date").alias("started_at"))
    died = F.coalesce(F.col("how") == "DIED", F.lit(False))
    return sizes.join(stays.drop("admission_date"), "encounter_id").join(readmission_flags(index, diagnoses), "encounter_id").select(
        F.col("encounter_id").alias("final_encounter_id"), "patient_key", "stays", "started_at",
        F.col("discharge_date").alias("ended_at"), died.alias("died"),
        *(F.when(~died, F.col(c)).alias(c) for c in ("is_readmitted", "days_to_readmission")))


def return_curve(encounters: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Share of discharged patients still without a return, per admission type and day (Kaplan-Meier).

    Stays without a return count as followed until the newest admission in the
    data. Windows go over one row for each type and day.
    """
    index = index_encounters(encounters)
    horizon = encounters.agg(F.max("admission_date").alias("horizon"))  # one row
    subjects = with_disposition(index, dispositions).crossJoin(F.broadcast(horizon)).where(
        "discharge_date <= horizon AND NOT how <=> 'DIED'")
    back = next_admissions(subjects.select("patient_key", F.col("discharge_date").alias("t"), F.col("encounter_id").alias("self_id")), index)
    followed = subjects.join(back.select(F.col("self_id").alias("encounter_id"), F.col("ret.t").alias("back")), "encounter_id", "left")
    per_day = followed.groupBy("admission_type", day_diff(F.col("discharge_date"), F.coalesce("back", "horizon")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("back").alias("returns"))
    of_type = Window.partitionBy("admission_type")
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(of_type.orderBy(F.desc("day")))).where("returns > 0")
    share = F.product(1 - F.col("returns") / F.col("at_risk")).over(of_type.orderBy("day"))
    return at_risk.select("admission_type", "day", "at_risk", "returns", share.alias("share_without_return"))


def episode_readmissions(spark: SparkSession, root: str) -> DataFrame:
    """Every episode of care and whether the patient came back within 30 days of its end."""
    return episodes(*(read_table(spark, root, t) for t in ("encounters", "diagnoses", "dispositions")))


def time_to_return_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many discharged patients are still without a return after each number of days."""
    return return_curve(read_table(spark, root, "encounters"), read_table(spark, root, "dispositions"))
