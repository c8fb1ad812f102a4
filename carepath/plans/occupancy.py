"""Bed occupancy and low-oxygen episodes: what happens during stays, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.operators.encounters import unambiguous_encounters
from carepath.operators.vitals import encounter_end
from carepath.sources.tables import read_table

LOW_OXYGEN = 90
PLAUSIBLE_OXYGEN = (50, 100)

DAILY_CENSUS_SQL = """WITH s AS (SELECT encounter_id, min(admission_date) AS a, min(discharge_date) AS d
  FROM (SELECT DISTINCT * FROM encounters) GROUP BY 1 HAVING count(*) = 1),
e AS (SELECT s.*, coalesce(d, last_at) AS z FROM s LEFT JOIN
  (SELECT encounter_id, max(recorded_at) AS last_at FROM vitals GROUP BY 1) USING (encounter_id)),
days AS (SELECT unnest(range(least(min(a), min(d))::DATE::TIMESTAMP, greatest(max(a), max(z))::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day FROM e),
m AS (SELECT day, count(*) AS n FROM days JOIN e ON a <= day AND day < z GROUP BY 1),
i AS (SELECT a::DATE::TIMESTAMP AS day, count(*) AS n FROM e GROUP BY 1),
o AS (SELECT d::DATE::TIMESTAMP AS day, count(*) AS n FROM e WHERE d IS NOT NULL GROUP BY 1)
SELECT day::DATE AS census_date, coalesce(m.n, 0) AS midnight_census, coalesce(i.n, 0) AS admissions, coalesce(o.n, 0) AS discharges
FROM days LEFT JOIN m USING (day) LEFT JOIN i USING (day) LEFT JOIN o USING (day)
WHERE coalesce(m.n, i.n, o.n) IS NOT NULL"""

LOW_OXYGEN_EPISODES_SQL = f"""WITH t AS (SELECT encounter_id, recorded_at, min(sp_02) AS v FROM vitals
  WHERE sp_02 BETWEEN {PLAUSIBLE_OXYGEN[0]} AND {PLAUSIBLE_OXYGEN[1]} GROUP BY 1, 2),
r AS (SELECT *, count(*) FILTER (WHERE v >= {LOW_OXYGEN}) OVER w AS run, lead(recorded_at) OVER w AS next_at FROM t
  WINDOW w AS (PARTITION BY encounter_id ORDER BY recorded_at))
SELECT encounter_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS low_times,
  min(v) AS lowest_sp_02, CASE WHEN max(next_at) > max(recorded_at) THEN max(next_at) END AS recovered_at
FROM r WHERE v < {LOW_OXYGEN} GROUP BY encounter_id, run"""


def _first_midnight(at: Column) -> Column:
    """The first date whose midnight is not before ``at``."""
    day = at.cast("date")
    return F.when(at == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def census(encounters: DataFrame, vitals: DataFrame) -> DataFrame:
    """Stays present at each midnight, with the day's admissions and discharges.

    A stay adds one on its first midnight and takes it off on the first one past
    its end, so only these changes are grouped by date, whatever the stays'
    lengths. The running total goes over one row per date.
    """
    stays = unambiguous_encounters(encounters)
    ends = stays.join(encounter_end(stays, vitals).select("encounter_id", "end_of_encounter"), "encounter_id")
    admitted, end = F.col("admission_date"), F.col("end_of_encounter")

    def change(day: Column, present: int, admissions: int = 0, discharges: int = 0) -> Column:
        return F.struct(day.alias("day"), F.lit(present).alias("present"), F.lit(admissions).alias("admissions"),
                        F.lit(discharges).alias("discharges"))

    counted = end >= admitted
    changes = ends.select(F.explode(F.array(
        F.when(counted, change(_first_midnight(admitted), 1)), F.when(counted, change(_first_midnight(end), -1)),
        change(admitted.cast("date"), 0, 1), change(F.col("discharge_date").cast("date"), 0, 0, 1))).alias("c")).select("c.*")
    per_day = changes.where("day IS NOT NULL").groupBy("day").agg(
        *(F.sum(c).alias(c) for c in ("present", "admissions", "discharges")))
    in_order = Window.orderBy("day")
    spans = per_day.withColumn("present", F.sum("present").over(in_order)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "day"))
    # Between two changes the census stays as it is.
    dates = spans.withColumn("census_date", F.explode(F.sequence("day", "until")))
    on_day = F.col("census_date") == F.col("day")
    return dates.select("census_date", F.col("present").alias("midnight_census"), *(
        F.when(on_day, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in ("admissions", "discharges"))).where(
        "midnight_census > 0 OR admissions > 0 OR discharges > 0")


def low_episodes(vitals: DataFrame, threshold: int = LOW_OXYGEN) -> DataFrame:
    """Each unbroken run of low saturation in a stay: its times, depth and recovery.

    Runs are found within each stay's days first. Only a day's first and last run
    can go on in another day, so at most two rows per stay and day are put in
    order for the whole stay, and a stay monitored for years doesn't pile up in
    one task.
    """
    low_value, high_value = PLAUSIBLE_OXYGEN
    times = vitals.where(F.col("sp_02").between(low_value, high_value)).groupBy("encounter_id", "recorded_at").agg(
        F.min("sp_02").alias("value")).withColumn("day", F.col("recorded_at").cast("date")).withColumn(
        "low", F.col("value") < threshold)
    day = Window.partitionBy("encounter_id", "day")
    turns = (~F.col("low").eqNullSafe(F.lag("low").over(day.orderBy("recorded_at")))).cast("int")
    runs = times.withColumn("turn", turns).withColumn("run", F.sum("turn").over(day.orderBy("recorded_at"))).groupBy(
        "encounter_id", "day", "run", "low").agg(
        F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"),
        F.count(F.lit(1)).alias("low_times"), F.min("value").alias("lowest_sp_02"))
    runs = runs.withColumn("recovered_at", F.lead("started_at").over(day.orderBy("run"))).withColumn(
        "at_edge", (F.col("run") == 1) | F.col("recovered_at").isNull())
    columns = ["encounter_id", "started_at", "ended_at", "low_times", "lowest_sp_02", "recovered_at"]

    stay = Window.partitionBy("encounter_id").orderBy("started_at")
    goes_on = (F.col("low") == F.lag("low").over(stay)) & (F.col("day") != F.lag("day").over(stay))
    edges = runs.where("at_edge").withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "recovered_at", F.coalesce("recovered_at", F.lead("started_at").over(stay))).withColumn(
        "episode", F.sum("begins").over(stay))
    joined = edges.where("low").groupBy("encounter_id", "episode").agg(
        F.min("started_at").alias("started_at"), F.max_by("recovered_at", "started_at").alias("recovered_at"),
        F.max("ended_at").alias("ended_at"), F.sum("low_times").alias("low_times"), F.min("lowest_sp_02").alias("lowest_sp_02"))
    return runs.where("low AND NOT at_edge").select(*columns).unionByName(joined.select(*columns))


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Stays in hospital at each midnight, and each day's admissions and discharges."""
    return census(read_table(spark, root, "encounters"), read_table(spark, root, "vitals"))


def low_oxygen_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every run of low oxygen saturation readings: how long, how deep, and when it recovered."""
    return low_episodes(read_table(spark, root, "vitals"))
