"""What was known about a patient at each admission: earlier stays, returns and diagnoses.

Every figure is a running total along the patient's timeline, read at the
moment of admission. An event enters the total when it could first be known, so
nothing from a later stay can reach an earlier row. Totals run within each of a
patient's days first and then over one row per day, so that no task holds the
whole history of a patient with very many stays, and no pairs of stays are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.text import strip_upper
from carepath.functions.timefns import add_days, hours_between
from carepath.operators.returns import WINDOW_DAYS
from carepath.operators.timeline import MOMENT, SEEN_AFTER, SEEN_AT_ONCE, totals_at

STAYS_DAYS = 365
EMERGENCY_DAYS = 180
EMERGENCY = "Emergency"


def _two_smallest(rows: DataFrame) -> DataFrame:
    """Add ``near``: the two smallest ``stay`` values up to each row of its patient, side and day, nulls for none."""
    order = Window.partitionBy("patient_key", "side", "day").orderBy("place", "tier")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("least", F.min("stay").over(before))
    # Of each stay and the smallest before it, the larger one; the second smallest is the least of these.
    larger = F.when(F.col("stay").isNotNull() & F.col("least").isNotNull(), F.greatest("stay", "least"))
    return rows.withColumn("larger", larger).withColumn("near", F.array(F.min("stay").over(so_far), F.min("larger").over(so_far)))


def returns_known(index: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """(patient_key, encounter_id, ``known_at``) of stays admitted within ``window_days`` after another stay's discharge.

    ``known_at`` is when both stays have been admitted. That is the return's own
    admission, unless the other stay's discharge is recorded before its admission.
    The window covers a part of its first and last day and the whole days
    between. From each part the two earliest admitted stays suffice, as one may be the return itself.
    """
    micros, stay = F.unix_micros(F.col("at").cast("timestamp")), F.struct("admission_date", F.col("encounter_id").alias("id"))
    # Side 1 runs forwards up to the admission, side -1 backwards to the window's start.
    ends = index.where("discharge_date IS NOT NULL").select(
        "patient_key", F.explode(F.array(F.lit(1), F.lit(-1))).alias("side"), F.col("discharge_date").alias("at"), stay.alias("stay"),
        F.lit(None).cast("string").alias("self_id"))
    starts = [index.select("patient_key", F.lit(side).alias("side"), at.alias("at"), F.lit(None).alias("stay"), F.col("encounter_id").alias("self_id"))
              for side, at in ((1, F.col("admission_date")), (-1, add_days(F.col("admission_date"), -window_days)))]
    is_moment = F.col("self_id").isNotNull()
    rows = _two_smallest(ends.unionByName(starts[0]).unionByName(starts[1]).select(
        "*", F.unix_date(F.col("at").cast("date")).alias("day"), (F.col("side") * micros).alias("place"),
        # A discharge at the very admission is outside the window, one at the window's start is inside.
        F.when(is_moment, MOMENT).when(F.col("side") == 1, SEEN_AFTER).otherwise(SEEN_AT_ONCE).alias("tier")))
    whole_days = Window.partitionBy("patient_key").orderBy("day").rangeBetween(1 - window_days, -1)
    days = rows.where("side = 1").groupBy("patient_key", "day").agg(F.min(F.col("near")[0]).alias("one"), F.min(F.col("near")[1]).alias("two"))
    between = days.select("patient_key", "day", F.flatten(F.collect_list(F.array("one", "two")).over(whole_days)).alias("between"))
    moments = rows.where(is_moment)
    parts = moments.where("side = 1").join(between, ["patient_key", "day"]).select(
        "patient_key", "self_id", F.concat("near", "between").alias("near")).unionByName(
        moments.where("side = -1").select("patient_key", "self_id", "near"))
    others = F.filter("near", lambda s: s["id"] != F.col("self_id"))
    first = parts.select("patient_key", F.col("self_id").alias("encounter_id"), F.array_min(others)["admission_date"].alias("other_at")).groupBy(
        "patient_key", "encounter_id").agg(F.min("other_at").alias("other_at")).where("other_at IS NOT NULL")
    return first.join(index.select("encounter_id", "admission_date"), "encounter_id").select(
        "patient_key", "encounter_id", F.greatest("other_at", "admission_date").alias("known_at"))


def history_features(index: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One row per index stay with the patient's history as known at its admission.

    ``stays_365d`` and ``emergency_stays_180d`` count earlier stays by their
    admission, ``past_returns`` those that came within 30 days of another one's
    discharge. ``hours_since_last_discharge`` is null before the first discharge.
    ``past_codes`` counts the different diagnosis codes of all earlier stays and ``new_codes`` this
    stay's codes that none of them has, without regard to case and surrounding white space.
    """
    admitted, left = F.col("admission_date"), F.col("discharge_date")
    codes = diagnoses.select("encounter_id", strip_upper(F.col("diagnosis_code")).alias("code")).distinct().join(
        index.select("encounter_id", "patient_key", "admission_date"), "encounter_id")
    first_seen = codes.groupBy("patient_key", "code").agg(F.min("admission_date").alias("first_at"))
    new_codes = codes.join(first_seen, ["patient_key", "code"]).where("first_at = admission_date").groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("new_codes"))

    after = F.lit(SEEN_AFTER).alias("tier")
    stays = index.select("patient_key", admitted.alias("at"), after, F.lit(1).alias("stay"),
                         (F.col("admission_type") == EMERGENCY).cast("int").alias("emergency"))
    # A discharge counts from its own moment, but not before its stay counts as an earlier one.
    discharges = index.where(left.isNotNull()).select(
        "patient_key", F.greatest(admitted, left).alias("at"), F.when(left > admitted, SEEN_AT_ONCE).otherwise(SEEN_AFTER).alias("tier"),
        left.alias("discharge"))
    returns = returns_known(index).select("patient_key", F.col("known_at").alias("at"), after, F.lit(1).alias("returned"))
    first_codes = first_seen.select("patient_key", F.col("first_at").alias("at"), after, F.lit(1).alias("code"))
    events = stays
    for more in (discharges, returns, first_codes):
        events = events.unionByName(more, allowMissingColumns=True)

    days_back = F.explode(F.array(F.lit(0), F.lit(EMERGENCY_DAYS), F.lit(STAYS_DAYS))).alias("days_back")
    moments = index.select("patient_key", "encounter_id", "admission_date", days_back).select(
        "patient_key", "encounter_id", "days_back", (admitted - F.make_dt_interval("days_back")).alias("at"), F.lit(MOMENT).alias("tier"))
    known = totals_at(moments, events, {
        "stays": F.sum("stay"), "emergencies": F.sum("emergency"), "returns": F.sum("returned"), "codes": F.sum("code"),
        "last_discharge": F.max("discharge")})

    def at(days: int, column: str) -> Column:
        return F.max(F.when(F.col("days_back") == days, F.col(column)))

    return known.groupBy("encounter_id").agg(
        (at(0, "stays") - at(STAYS_DAYS, "stays")).alias("stays_365d"),
        (at(0, "emergencies") - at(EMERGENCY_DAYS, "emergencies")).alias("emergency_stays_180d"),
        at(0, "returns").alias("past_returns"),
        hours_between(at(0, "last_discharge"), at(0, "at")).alias("hours_since_last_discharge"),
        at(0, "codes").alias("past_codes"),
    ).join(new_codes, "encounter_id", "left").withColumn("new_codes", F.coalesce("new_codes", F.lit(0)))
