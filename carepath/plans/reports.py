"""Readmission reports: rates by group, distributions, rankings and coverage.

Every report starts from the same per-stay flags (or the analyst table) and
ends in grouped aggregations with partial aggregation before the shuffle.
Per-patient measures (prior stays, first-year returns) are computed on
per-(patient, day) counts or per-patient minimums first, so no task holds a
whole patient's stays.
Rankings use ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a merge of those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.timefns import add_days, day_diff, hours_between, month_text
from carepath.operators import diagnoses as dx_ops
from carepath.operators import encounters as enc_ops
from carepath.operators import returns as ret_ops
from carepath.operators import vitals as vit_ops
from carepath.operators.timeline import order_stays, with_prior_stays
from carepath.plans import mart as mart_plan
from carepath.plans.readmission import BUILD_TIME, INDEX_SQL
from carepath.sources.tables import read_clinical, read_table


def _flagged_index(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    encounters = read_table(spark, root, "encounters")
    diagnoses = read_table(spark, root, "diagnoses")
    index = enc_ops.index_encounters(encounters)
    flags = index.join(ret_ops.earliest_returns(index, diagnoses), "encounter_id", "left").withColumn(
        "is_readmitted", F.col("days_to_readmission").isNotNull())
    return flags, diagnoses


def _mart(spark: SparkSession, root: str) -> DataFrame:
    t = read_clinical(spark, root)
    return mart_plan.readmission_mart(t.encounters, t.diagnoses, t.vitals, BUILD_TIME)


def rate_by(flags: DataFrame, *keys) -> DataFrame:
    """index_count, readmitted_count and their ratio per group of ``keys``."""
    return (flags.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("index_count"), F.count_if("is_readmitted").alias("readmitted_count"))
            .withColumn("readmission_rate", (F.col("readmitted_count") / F.col("index_count")).cast("double")))


def _rate_sql(key_expr: str, alias: str, source: str = "idx JOIN flags USING (encounter_id)") -> str:
    return INDEX_SQL + f"""SELECT {key_expr} AS {alias}, count(*) AS index_count,
  count(*) FILTER (WHERE is_readmitted) AS readmitted_count,
  (count(*) FILTER (WHERE is_readmitted))::DOUBLE / count(*) AS readmission_rate
FROM {source} GROUP BY 1"""


READMISSION_RATE_BY_MONTH_SQL = _rate_sql("strftime(admission_date, '%Y-%m')", "admission_month")
READMISSION_RATE_BY_ADMISSION_TYPE_SQL = _rate_sql("admission_type", "admission_type")
READMISSION_RATE_BY_DIAGNOSIS_CODE_SQL = _rate_sql(
    "diagnosis_code", "diagnosis_code", "flags JOIN codes USING (encounter_id)")
READMISSION_RATE_BY_DX_COUNT_SQL = _rate_sql("dx_count", "dx_count", "mart")
READMISSION_RATE_BY_MIN_SPO2_SQL = _rate_sql("min_spo2_final_24h", "min_spo2_final_24h", "mart")
READMISSION_RATE_BY_ENCOUNTER_TYPE_SQL = INDEX_SQL + """SELECT encounter_type, discharge_date IS NULL AS is_open,
  count(*) AS index_count, count(*) FILTER (WHERE is_readmitted) AS readmitted_count,
  (count(*) FILTER (WHERE is_readmitted))::DOUBLE / count(*) AS readmission_rate
FROM idx JOIN flags USING (encounter_id) GROUP BY 1, 2"""


def readmission_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per calendar month of admission."""
    flags, _ = _flagged_index(spark, root)
    return rate_by(flags, month_text(F.col("admission_date")).alias("admission_month"))


def readmission_rate_by_admission_type(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per admission type as stored (spelling variants apart)."""
    flags, _ = _flagged_index(spark, root)
    return rate_by(flags, "admission_type")


def readmission_rate_by_diagnosis_code(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate among index stays carrying each code (once per stay)."""
    flags, diagnoses = _flagged_index(spark, root)
    carried = flags.select("encounter_id", "is_readmitted").join(dx_ops.encounter_codes(diagnoses), "encounter_id")
    return rate_by(carried, "diagnosis_code")


def readmission_rate_by_dx_count(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per number of recorded diagnoses (0 when none)."""
    return rate_by(_mart(spark, root), "dx_count")


def readmission_rate_by_min_spo2(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per lowest final-24-hour SpO2; NULL groups stays without one."""
    return rate_by(_mart(spark, root), "min_spo2_final_24h")


def readmission_rate_by_encounter_type(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per encounter type as stored and open/discharged status."""
    flags, _ = _flagged_index(spark, root)
    return rate_by(flags, "encounter_type", F.col("discharge_date").isNull().alias("is_open"))


PRIOR_STAY_DAYS = 365


READMISSION_RATE_BY_PRIOR_STAYS_SQL = INDEX_SQL + f""", prior AS (
  SELECT i.encounter_id, count(p.encounter_id) AS prior_stays
  FROM idx i LEFT JOIN idx p ON p.patient_key = i.patient_key
   AND CAST(p.admission_date AS DATE) >= CAST(i.admission_date AS DATE) - {PRIOR_STAY_DAYS}
   AND CAST(p.admission_date AS DATE) < CAST(i.admission_date AS DATE)
  GROUP BY i.encounter_id)
SELECT prior_stays, count(*) AS index_count, count(*) FILTER (WHERE is_readmitted) AS readmitted_count,
  (count(*) FILTER (WHERE is_readmitted))::DOUBLE / count(*) AS readmission_rate
FROM flags JOIN prior USING (encounter_id) GROUP BY 1"""


def readmission_rate_by_prior_stays(spark: SparkSession, root: str, days: int = PRIOR_STAY_DAYS) -> DataFrame:
    """Readmission rate by how many index stays the patient had in the year before admission.

    Columns: prior_stays, index_count, readmitted_count, readmission_rate.
    Frequent users of the hospital are the usual high-risk group; this shows
    how the rate climbs with the count.
    """
    flags, _ = _flagged_index(spark, root)
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    return rate_by(with_prior_stays(flags, index, days), "prior_stays")


FIRST_YEAR_DAYS = 365

FIRST_YEAR_RETURNS_BY_COHORT_SQL = INDEX_SQL + f""", p AS (
  SELECT patient_key, min(admission_date) AS first_at,
         min(admission_date) FILTER (WHERE is_readmitted) AS first_returned_at
  FROM idx JOIN flags USING (encounter_id)
  WHERE patient_key IS NOT NULL AND admission_date IS NOT NULL GROUP BY 1),
h AS (SELECT max(admission_date) AS horizon FROM encounters),
q AS (SELECT strftime(first_at, '%Y') || '-Q' || quarter(first_at) AS first_quarter,
  coalesce(first_returned_at <= first_at + INTERVAL {FIRST_YEAR_DAYS} DAY, false) AS returned,
  first_at + INTERVAL {FIRST_YEAR_DAYS + ret_ops.WINDOW_DAYS} DAY <= h.horizon AS followed
  FROM p, h)
SELECT first_quarter, count(*) AS patients, count(*) FILTER (WHERE returned) AS patients_with_return,
  (count(*) FILTER (WHERE returned))::DOUBLE / count(*) AS return_share,
  count(*) FILTER (WHERE followed) AS followed_patients,
  count(*) FILTER (WHERE followed AND returned) AS followed_with_return,
  CASE WHEN count(*) FILTER (WHERE followed) > 0 THEN
    (count(*) FILTER (WHERE followed AND returned))::DOUBLE / count(*) FILTER (WHERE followed) END
    AS followed_return_share
FROM q GROUP BY 1"""


def first_year_returns_by_cohort(spark: SparkSession, root: str, days: int = FIRST_YEAR_DAYS,
                                 window_days: int = ret_ops.WINDOW_DAYS) -> DataFrame:
    """Share of patients with a 30-day return in their first year, per quarter of first admission.

    A patient's first year runs from their first index admission to ``days``
    days later (time of day kept); the patient counts when an index stay
    admitted in it was followed by a return. Patient keys are taken as given;
    stays without one are left out. A patient is followed when the data
    (the newest admission of any stay) reach ``days + window_days`` days past
    the first admission, so recent quarters, still short of follow-up, can be
    told apart. Columns: first_quarter ('YYYY-Qn'), patients,
    patients_with_return, return_share, followed_patients,
    followed_with_return, followed_return_share (NULL without followed
    patients).

    Per patient this is two minimums (first admission, first admission of a
    stay with a return) in one grouped aggregation with partial aggregation,
    so a patient with a huge history adds no join and no hot task.
    """
    flags, _ = _flagged_index(spark, root)
    # A lazy scalar subquery: the newest admission of any stay.
    horizon = read_table(spark, root, "encounters").agg(F.max("admission_date")).scalar()
    admitted = F.col("admission_date")
    per_patient = (flags.where(F.col("patient_key").isNotNull() & admitted.isNotNull())
                   .groupBy("patient_key")
                   .agg(F.min(admitted).alias("first_at"),
                        F.min(F.when(F.col("is_readmitted"), admitted)).alias("first_returned_at")))
    first = F.col("first_at")
    quarter = F.concat(F.year(first).cast("string"), F.lit("-Q"), F.quarter(first).cast("string"))
    returned = F.coalesce(F.col("first_returned_at") <= add_days(first, days), F.lit(False))
    followed = F.coalesce(add_days(first, days + window_days) <= horizon, F.lit(False))
    counts = per_patient.groupBy(quarter.alias("first_quarter")).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(returned).alias("patients_with_return"),
        F.count_if(followed).alias("followed_patients"),
        F.count_if(followed & returned).alias("followed_with_return"))
    return counts.select(
        "first_quarter", "patients", "patients_with_return",
        (F.col("patients_with_return") / F.col("patients")).cast("double").alias("return_share"),
        "followed_patients", "followed_with_return",
        F.when(F.col("followed_patients") > 0, F.col("followed_with_return") / F.col("followed_patients"))
        .cast("double").alias("followed_return_share"))


READMISSION_RATE_BY_DISCHARGE_WEEKDAY_SQL = INDEX_SQL + """SELECT isodow(discharge_date) AS discharge_weekday,
  strftime(discharge_date, '%a') AS weekday_name, count(*) AS index_count,
  count(*) FILTER (WHERE is_readmitted) AS readmitted_count,
  (count(*) FILTER (WHERE is_readmitted))::DOUBLE / count(*) AS readmission_rate
FROM idx JOIN flags USING (encounter_id) WHERE discharge_date IS NOT NULL GROUP BY 1, 2"""


def readmission_rate_by_discharge_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of discharged index stays by the weekday of discharge.

    Columns: discharge_weekday (1 = Monday .. 7 = Sunday), weekday_name
    ('Mon' .. 'Sun'), index_count, readmitted_count, readmission_rate. Weekend
    discharges, with thinner follow-up staffing, are a common suspect.
    """
    flags, _ = _flagged_index(spark, root)
    discharged = F.col("discharge_date")
    iso_weekday = (F.dayofweek(discharged) + F.lit(5)) % F.lit(7) + F.lit(1)
    return rate_by(flags.where(discharged.isNotNull()), iso_weekday.alias("discharge_weekday"),
                   F.date_format(discharged, "EEE").alias("weekday_name"))


DAYS_TO_READMISSION_DISTRIBUTION_SQL = INDEX_SQL + """, d AS (SELECT range::BIGINT AS days FROM range(31)),
c AS (SELECT days_to_readmission AS days, count(*) AS n FROM flags WHERE is_readmitted GROUP BY 1)
SELECT d.days AS days_to_readmission, coalesce(c.n, 0)::BIGINT AS encounter_count,
  coalesce(c.n, 0)::DOUBLE / nullif((SELECT count(*) FROM flags WHERE is_readmitted), 0) AS share
FROM d LEFT JOIN c USING (days)"""


def days_to_readmission_distribution(spark: SparkSession, root: str, window_days: int = ret_ops.WINDOW_DAYS
                                     ) -> DataFrame:
    """Readmitted index stays per day count 0..window_days, with each day's share."""
    flags, _ = _flagged_index(spark, root)
    counts = flags.where("is_readmitted").groupBy("days_to_readmission").agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(window_days + 1).select(F.col("id").alias("days_to_readmission"))
    dist = days.join(counts, "days_to_readmission", "left").select(
        "days_to_readmission", F.coalesce("n", F.lit(0)).cast("long").alias("encounter_count"))
    total = F.sum("encounter_count").over(Window.partitionBy())  # over the 31-row result only
    return dist.withColumn("share", F.when(total > 0, F.col("encounter_count") / total).cast("double"))


PATIENT_READMISSION_SUMMARY_SQL = INDEX_SQL + """SELECT patient_key, count(*) AS index_count,
  count(*) FILTER (WHERE is_readmitted) AS readmitted_count, min(admission_date) AS first_admitted_at,
  max(admission_date) AS last_admitted_at, min(days_to_readmission) AS min_days_to_readmission
FROM idx JOIN flags USING (encounter_id) GROUP BY 1"""


def _patient_summary(flags: DataFrame) -> DataFrame:
    return flags.groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("index_count"), F.count_if("is_readmitted").alias("readmitted_count"),
        F.min("admission_date").alias("first_admitted_at"), F.max("admission_date").alias("last_admitted_at"),
        F.min("days_to_readmission").alias("min_days_to_readmission"))


def patient_readmission_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: index stays, readmitted ones, first/last admission and fastest return."""
    flags, _ = _flagged_index(spark, root)
    return _patient_summary(flags)


TOP_READMITTED_PATIENTS_SQL = INDEX_SQL + """, s AS (SELECT patient_key, count(*) AS index_count,
  count(*) FILTER (WHERE is_readmitted) AS readmitted_count FROM idx JOIN flags USING (encounter_id) GROUP BY 1)
SELECT row_number() OVER (ORDER BY readmitted_count DESC, index_count DESC, patient_key) AS rank_no,
  patient_key, readmitted_count, index_count FROM s WHERE readmitted_count >= 1
ORDER BY rank_no LIMIT 100"""


def _ranked(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with rank_no 1..k (top-k, then number the k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank_no"), *columns)


def top_readmitted_patients(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` patients with the most readmitted index stays."""
    flags, _ = _flagged_index(spark, root)
    summary = _patient_summary(flags).where(F.col("readmitted_count") >= 1)
    order = [F.col("readmitted_count").desc(), F.col("index_count").desc(), F.col("patient_key").asc()]
    return _ranked(summary, order, k, ["patient_key", "readmitted_count", "index_count"])


TOP_DIAGNOSIS_CODES_SQL = """WITH d AS (SELECT DISTINCT * FROM diagnoses),
s AS (SELECT diagnosis_code, count(DISTINCT encounter_id) AS encounter_count, count(*) AS diagnosis_rows
      FROM d GROUP BY 1)
SELECT row_number() OVER (ORDER BY encounter_count DESC, diagnosis_rows DESC, diagnosis_code) AS rank_no,
  diagnosis_code, encounter_count, diagnosis_rows FROM s ORDER BY rank_no LIMIT 50"""


def top_diagnosis_codes(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` codes recorded for the most encounters."""
    rows = dx_ops.distinct_diagnoses(read_table(spark, root, "diagnoses"))
    per_pair = rows.groupBy("diagnosis_code", "encounter_id").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_pair.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("encounter_count"), F.sum("n").cast("long").alias("diagnosis_rows"))
    order = [F.col("encounter_count").desc(), F.col("diagnosis_rows").desc(), F.col("diagnosis_code").asc()]
    return _ranked(per_code, order, k, ["diagnosis_code", "encounter_count", "diagnosis_rows"])


DIAGNOSIS_CODE_PAIRS_SQL = """WITH c AS (SELECT DISTINCT encounter_id, diagnosis_code FROM diagnoses)
SELECT a.diagnosis_code AS code_a, b.diagnosis_code AS code_b, count(*) AS encounter_count
FROM c a JOIN c b ON a.encounter_id = b.encounter_id AND a.diagnosis_code < b.diagnosis_code GROUP BY 1, 2"""


def diagnosis_code_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per unordered pair of different codes recorded together.

    The pairs of one encounter are exactly the output's contributions, so the
    work is bounded by the result; they are counted with partial aggregation.
    """
    codes = dx_ops.encounter_codes(read_table(spark, root, "diagnoses"))
    a = codes.select("encounter_id", F.col("diagnosis_code").alias("code_a"))
    b = codes.select("encounter_id", F.col("diagnosis_code").alias("code_b"))
    pairs = a.join(b, "encounter_id").where(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("encounter_count"))


RETURN_TYPE_MATRIX_SQL = INDEX_SQL + """SELECT i.admission_type AS index_admission_type,
  r.admission_type AS return_admission_type, count(*) AS pairs, count(DISTINCT p.index_encounter_id) AS index_encounters
FROM pairs p JOIN idx i ON i.encounter_id = p.index_encounter_id JOIN idx r ON r.encounter_id = p.return_encounter_id
GROUP BY 1, 2"""


def return_type_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying return pairs counted by index and return admission types; only open stays' returns are listed to count them."""
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    types = index.select("encounter_id", "admission_type")
    open_stay = ret_ops.open_stay_returns(index, read_table(spark, root, "diagnoses")).join(
        types.withColumnRenamed("encounter_id", "return_encounter_id"), "return_encounter_id").groupBy(
        F.col("index_encounter_id").alias("encounter_id"), "admission_type").agg(F.count(F.lit(1)).alias("n"))
    counts = ret_ops.count_later_stays(index.where("discharge_date IS NOT NULL"), index).unionByName(open_stay)
    typed = counts.withColumnRenamed("admission_type", "return_admission_type").join(
        types.withColumnRenamed("admission_type", "index_admission_type"), "encounter_id")
    return typed.groupBy("index_admission_type", "return_admission_type").agg(
        F.sum("n").cast("long").alias("pairs"), F.count(F.lit(1)).alias("index_encounters"))


PATIENT_STAY_TIMELINE_SQL = INDEX_SQL + """, o AS (SELECT *,
  row_number() OVER w AS stay_number, count(*) OVER (PARTITION BY patient_key) AS stay_count,
  lag(encounter_id) OVER w AS previous_encounter_id, lag(discharge_date) OVER w AS prev_discharge
  FROM ok WINDOW w AS (PARTITION BY patient_key ORDER BY admission_date, encounter_id))
SELECT encounter_id, patient_key, stay_number, stay_count, previous_encounter_id,
  epoch_us(admission_date - prev_discharge) / 3.6e9 AS hours_since_previous_discharge FROM o"""


def patient_stay_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each stay's position in its patient's history and the gap since the previous discharge."""
    stays = enc_ops.unambiguous_encounters(read_table(spark, root, "encounters"))
    ordered = order_stays(stays)
    return ordered.select(
        "encounter_id", "patient_key", "stay_number", "stay_count",
        F.col("prev.encounter_id").alias("previous_encounter_id"),
        hours_between(F.col("prev.discharge_date"), F.col("admission_date")).alias("hours_since_previous_discharge"))


FEATURE_MEANS_BY_OUTCOME_SQL = INDEX_SQL + """SELECT is_readmitted, count(*) AS index_count,
  avg(dx_count) AS mean_dx_count, avg(avg_heart_rate_final_24h) AS mean_avg_heart_rate,
  avg(avg_spo2_final_24h) AS mean_avg_spo2, avg(min_spo2_final_24h) AS mean_min_spo2,
  count(*) FILTER (WHERE avg_heart_rate_final_24h IS NOT NULL OR var_heart_rate_final_24h IS NOT NULL
    OR avg_spo2_final_24h IS NOT NULL OR var_spo2_final_24h IS NOT NULL OR min_spo2_final_24h IS NOT NULL)
    AS with_vitals
FROM mart GROUP BY 1"""


def feature_means_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Average risk features of readmitted versus not readmitted index stays."""
    mart = _mart(spark, root)
    any_vitals = F.coalesce(*[F.col(c).cast("double") for c in vit_ops.STAT_COLUMNS]).isNotNull()
    return mart.groupBy("is_readmitted").agg(
        F.count(F.lit(1)).alias("index_count"), F.avg("dx_count").alias("mean_dx_count"),
        F.avg("avg_heart_rate_final_24h").alias("mean_avg_heart_rate"),
        F.avg("avg_spo2_final_24h").alias("mean_avg_spo2"), F.avg("min_spo2_final_24h").alias("mean_min_spo2"),
        F.count_if(any_vitals).alias("with_vitals"))


OPEN_STAY_CODE_MATCH_SQL = INDEX_SQL + """, o AS (SELECT * FROM idx WHERE discharge_date IS NULL),
cand AS (SELECT o.encounter_id AS i, r.encounter_id AS r FROM o JOIN idx r ON r.patient_key = o.patient_key
  AND r.encounter_id <> o.encounter_id AND r.admission_date > o.admission_date
  AND r.admission_date <= o.admission_date + INTERVAL 30 DAY),
m AS (SELECT DISTINCT cand.i, cand.r FROM cand JOIN codes a ON a.encounter_id = cand.i
  JOIN codes b ON b.encounter_id = cand.r AND b.diagnosis_code = a.diagnosis_code)
SELECT o.encounter_id, o.patient_key,
  (SELECT count(*) FROM codes c WHERE c.encounter_id = o.encounter_id) AS index_codes,
  (SELECT count(*) FROM cand WHERE cand.i = o.encounter_id) AS candidates,
  (SELECT count(*) FROM m WHERE m.i = o.encounter_id) AS matched
FROM o"""


def open_stay_code_match(spark: SparkSession, root: str, window_days: int = ret_ops.WINDOW_DAYS) -> DataFrame:
    """Per open index stay: later stays in its window, and how many share a code."""
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    diagnoses = read_table(spark, root, "diagnoses")
    open_stays = enc_ops.discharge_split(index).where(F.col("is_open"))
    cands = ret_ops.count_later_stays(index.where("discharge_date IS NULL"), index, window_days).groupBy("encounter_id").agg(
        F.sum("n").alias("candidates"))
    matched = ret_ops.open_stay_returns(index, diagnoses, window_days).groupBy("index_encounter_id").agg(
        F.count(F.lit(1)).alias("matched"))
    n_codes = dx_ops.encounter_codes(diagnoses).groupBy("encounter_id").agg(F.count(F.lit(1)).alias("index_codes"))
    return (open_stays.select("encounter_id", "patient_key")
            .join(n_codes, "encounter_id", "left")
            .join(cands, "encounter_id", "left")
            .join(matched.withColumnRenamed("index_encounter_id", "encounter_id"), "encounter_id", "left")
            .select("encounter_id", "patient_key",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("index_codes", "candidates", "matched")]))


VITALS_DAILY_SUMMARY_SQL = """SELECT encounter_id, CAST(recorded_at AS DATE) AS reading_date, count(*) AS readings,
  avg(heart_rate) AS heart_rate_mean, max(heart_rate) AS heart_rate_max, min(sp_02) AS sp_02_min
FROM (SELECT DISTINCT * FROM vitals) GROUP BY 1, 2"""


def vitals_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings per stay and calendar day: count, mean and max heart rate, lowest SpO2."""
    vitals = read_table(spark, root, "vitals").distinct()
    return vitals.groupBy("encounter_id", F.col("recorded_at").cast("date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("heart_rate").alias("heart_rate_mean"),
        F.max("heart_rate").alias("heart_rate_max"), F.min("sp_02").alias("sp_02_min"))


VITALS_TREND_FINAL_24H_SQL = INDEX_SQL + f"""SELECT encounter_id,
  regr_slope(heart_rate, x) AS heart_rate_slope_per_hour, count(heart_rate) AS heart_rate_readings,
  regr_slope(sp_02, x) AS spo2_slope_per_hour, count(sp_02) AS spo2_readings
FROM (SELECT *, epoch_us(recorded_at - TIMESTAMP '{vit_ops.TREND_ORIGIN}') / 3.6e9 AS x FROM win)
GROUP BY encounter_id"""


def vitals_trend_final_24h(spark: SparkSession, root: str) -> DataFrame:
    """Per index stay with readings, how heart rate and SpO2 moved over the final 24 hours.

    The least-squares slope per hour of each measure over the distinct
    readings in the window, with the number of readings behind it; a falling
    SpO2 or climbing heart rate just before discharge flags an unstable
    patient. Columns: encounter_id, heart_rate_slope_per_hour,
    heart_rate_readings, spo2_slope_per_hour, spo2_readings.
    """
    vitals = read_table(spark, root, "vitals")
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    return vit_ops.window_trends(vit_ops.vitals_in_window(vit_ops.encounter_end(index, vitals), vitals))


FINAL_WINDOW_COVERAGE_SQL = INDEX_SQL + """, wc AS (SELECT encounter_id, count(*) AS n,
  count(heart_rate) AS hr, count(sp_02) AS sp FROM win GROUP BY 1)
SELECT strftime(idx.admission_date, '%Y-%m') AS admission_month, count(*) AS index_count,
  count(*) FILTER (WHERE e.end_of_encounter IS NOT NULL) AS with_end,
  count(*) FILTER (WHERE wc.n > 0) AS with_readings, count(*) FILTER (WHERE wc.hr > 0) AS with_heart_rate,
  count(*) FILTER (WHERE wc.sp > 0) AS with_spo2
FROM idx JOIN ends e USING (encounter_id) LEFT JOIN wc USING (encounter_id) GROUP BY 1"""


def final_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per admission month: index stays with an end, with window readings, with each measure."""
    index = enc_ops.index_encounters(read_table(spark, root, "encounters"))
    vitals = read_table(spark, root, "vitals")
    ends = vit_ops.encounter_end(index, vitals)
    counts = vit_ops.vitals_in_window(ends, vitals).groupBy("encounter_id").agg(
        F.count("heart_rate").alias("hr"), F.count("sp_02").alias("sp"))
    rows = (index.select("encounter_id", month_text(F.col("admission_date")).alias("admission_month"))
            .join(ends, "encounter_id", "left").join(counts, "encounter_id", "left"))
    return rows.groupBy("admission_month").agg(
        F.count(F.lit(1)).alias("index_count"), F.count_if(F.col("end_of_encounter").isNotNull()).alias("with_end"),
        F.count_if(F.col("hr").isNotNull()).alias("with_readings"),
        F.count_if(F.col("hr") > 0).alias("with_heart_rate"), F.count_if(F.col("sp") > 0).alias("with_spo2"))


FOLLOW_UP_CENSORING_SQL = INDEX_SQL + """, h AS (SELECT max(admission_date) AS horizon FROM encounters)
SELECT idx.encounter_id, coalesce(discharge_date, admission_date) AS anchor_at,
  CAST(datediff('day', coalesce(discharge_date, admission_date), h.horizon) AS BIGINT) AS follow_up_days,
  (NOT f.is_readmitted) AND coalesce(discharge_date, admission_date) + INTERVAL 30 DAY > h.horizon AS censored
FROM idx JOIN flags f USING (encounter_id), h"""


def follow_up_censoring(spark: SparkSession, root: str, window_days: int = ret_ops.WINDOW_DAYS) -> DataFrame:
    """Index stays whose return window reaches past the newest admission in the data."""
    encounters = read_table(spark, root, "encounters")
    flags, _ = _flagged_index(spark, root)
    horizon = encounters.agg(F.max("admission_date")).scalar()
    anchor = F.coalesce("discharge_date", "admission_date")
    return flags.select(
        "encounter_id", anchor.alias("anchor_at"),
        day_diff(anchor, horizon).alias("follow_up_days"),
        (~F.col("is_readmitted") & (add_days(anchor, window_days) > horizon)).alias("censored"))
