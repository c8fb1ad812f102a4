"""Thirty-day returns: qualifying (index, return) pairs and per-stay flags.

A return is another index stay of the same patient admitted strictly after the
anchor (discharge, or admission for an open stay) and at most ``window_days``
later, time of day kept. An open stay's return must also share a diagnosis
code with it.

Scale: a patient's timeline is cut into calendar buckets ``window_days + 1``
days wide. An anchor in bucket b can only be matched by admissions in b or
b + 1, so each admission is offered to its own bucket and the one before, and
the pair joins are keyed on (patient, bucket). A patient with a very long
history (such as the placeholder key for unidentified patients) is spread over
many buckets instead of one task, and no pairs are formed across buckets.

Flags and counts do not form pairs at all: the earliest return after an anchor is the
nearest later admission on the patient's timeline, found with running windows
over each patient's day and over a few rows for each of the patient's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.timefns import add_days, day_bucket, day_diff
from carepath.operators.diagnoses import encounter_codes
from carepath.operators.encounters import discharge_split
from carepath.operators.timeline import MOMENT, SEEN_AT_ONCE, totals_at

WINDOW_DAYS = 30

PAIR_COLUMNS = ["index_encounter_id", "return_encounter_id", "patient_key", "anchor_at",
                "return_admitted_at", "days_to_readmission"]


def _admissions_by_bucket(index: DataFrame, width: int, *extra: str) -> DataFrame:
    """Each index admission offered to its own bucket and the previous one."""
    own = day_bucket(F.col("admission_date"), width)
    return index.select(
        F.col("encounter_id").alias("return_encounter_id"), "patient_key", *extra,
        F.col("admission_date").alias("return_admitted_at"),
        F.explode(F.array(own, own - 1)).alias("bucket"),
    )


def _pairs(anchors: DataFrame, index: DataFrame, window_days: int) -> DataFrame:
    """Pairs (anchor row, later index admission) inside the return window."""
    width = window_days + 1
    left = anchors.withColumn("bucket", day_bucket(F.col("anchor_at"), width))
    right = _admissions_by_bucket(index, width)
    joined = left.join(right, ["patient_key", "bucket"], "inner").where(
        (F.col("return_encounter_id") != F.col("index_encounter_id"))
        & (F.col("return_admitted_at") > F.col("anchor_at"))
        & (F.col("return_admitted_at") <= add_days(F.col("anchor_at"), window_days))
    )
    return joined.withColumn("days_to_readmission", day_diff(F.col("anchor_at"), F.col("return_admitted_at")))


def standard_returns(index: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """All (discharged index stay, return) pairs within ``window_days`` of discharge."""
    anchors = discharge_split(index).where(~F.col("is_open")).select(
        F.col("encounter_id").alias("index_encounter_id"), "patient_key", "anchor_at")
    return _pairs(anchors, index, window_days).select(*PAIR_COLUMNS)


def open_stay_returns(index: DataFrame, diagnoses: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """All (open index stay, return) pairs within the window sharing a code.

    Codes are compared as exact text; a side without diagnoses never matches.
    """
    code_sets = encounter_codes(diagnoses).groupBy("encounter_id").agg(
        F.collect_set("diagnosis_code").alias("codes"))
    anchors = (discharge_split(index).where(F.col("is_open"))
               .join(code_sets, "encounter_id", "inner")
               .select(F.col("encounter_id").alias("index_encounter_id"), "patient_key", "anchor_at",
                       F.col("codes").alias("index_codes")))
    pairs = _pairs(anchors, index, window_days)
    pairs = pairs.join(code_sets.withColumnRenamed("encounter_id", "return_encounter_id"),
                       "return_encounter_id", "inner")
    return pairs.where(F.arrays_overlap("index_codes", "codes")).select(*PAIR_COLUMNS)


def qualifying_returns(index: DataFrame, diagnoses: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Both rules' pairs together, with ``path`` naming the rule; disjoint by anchor."""
    standard = standard_returns(index, window_days).withColumn("path", F.lit("standard"))
    open_stay = open_stay_returns(index, diagnoses, window_days).withColumn("path", F.lit("open_stay"))
    return standard.unionByName(open_stay).select("path", *PAIR_COLUMNS)


def count_later_stays(stays: DataFrame, index: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """(encounter_id, admission_type, ``n``): each stay's later stays in its window, counted by their admission type.

    ``stays`` are some of the ``index`` stays. No pairs are formed: the count is the difference between
    the patient's admissions up to the window's end and up to its start. Types without a later stay are left out.
    """
    start, keys = F.coalesce("discharge_date", "admission_date"), ("patient_key", "admission_type")
    # A stay discharged before its admission would otherwise be its own return.
    own = (F.col("admission_date") > start) & (F.col("admission_date") <= add_days(start, window_days))
    types = index.select(*keys).distinct()
    ends = F.explode(F.array(F.struct(start.alias("at"), F.lit(-1).alias("sign")),
                             F.struct(add_days(start, window_days).alias("at"), F.lit(1).alias("sign"))))
    moments = stays.select("patient_key", "encounter_id", F.when(own, F.col("admission_type")).alias("own_type"), ends.alias("end")).join(
        types, "patient_key").select(*keys, "encounter_id", "own_type", "end.*", F.lit(MOMENT).alias("tier"))
    admissions = index.select(*keys, F.col("admission_date").alias("at"), F.lit(SEEN_AT_ONCE).alias("tier"), F.lit(1).alias("stay"))
    counts = totals_at(moments, admissions, {"stays": F.sum("stay")}, keys).groupBy("encounter_id", "admission_type").agg(
        (F.sum(F.col("sign") * F.col("stays")) - F.max(F.when(F.col("own_type") == F.col("admission_type"), 1).otherwise(0))).alias("n"))
    return counts.where("n > 0")


def _two_later(anchors: DataFrame, admissions: DataFrame, keys: list[str]) -> DataFrame:
    """For each anchor row, the two nearest admissions strictly after it on the same keys, as ``later``.

    Both inputs carry ``keys``, ``t`` and an id (``self_id`` for anchors,
    ``ret_id`` for admissions). Sorting each key group by time descending,
    the nearest later admission is the last admission before the anchor, a
    running (unbounded preceding) frame that Spark evaluates in one pass. At
    equal times anchors sort first, so an admission at the anchor time is not
    "later".
    """
    rows = (anchors.select(*keys, "t", "self_id", F.lit(None).cast("string").alias("ret_id"), F.lit(0).alias("kind"))
            .unionByName(admissions.select(*keys, "t", F.lit(None).cast("string").alias("self_id"), "ret_id",
                                           F.lit(1).alias("kind"))))
    frame = (Window.partitionBy(*keys)
             .orderBy(F.col("t").desc(), F.col("kind").asc(), F.col("ret_id").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    is_adm = F.col("kind") == 1
    admission = F.struct("t", F.col("ret_id").alias("id"))
    rows = rows.withColumn("after", F.last(F.when(is_adm, admission), True).over(frame))
    rows = rows.withColumn("first", F.last(F.when(is_adm, F.struct(admission.alias("it"), "after")), True).over(frame))
    return rows.where(F.col("kind") == 0).select(*keys, "t", "self_id", F.array("first.it", "first.after").alias("later"))


def nearest_later(anchors: DataFrame, admissions: DataFrame, keys: list[str]) -> DataFrame:
    """For each anchor row, the nearest other admission strictly after it on the same keys, as ``ret`` (t, id).

    Inputs as in ``_two_later``; anchors with no later admission are left out.
    The search runs within each day first. For the days after, an anchor's day
    looks at the first two admissions of every later day, one of which may be
    the anchor's own. So no task orders more than one day of a key's rows, or
    three rows for each of its days.
    """
    day = F.col("t").cast("date")
    anchors, admissions = anchors.withColumn("day", day), admissions.withColumn("day", day)
    same_day = _two_later(anchors, admissions, [*keys, "day"])
    place = F.row_number().over(Window.partitionBy(*keys, "day").orderBy("t", "ret_id"))
    first_two = admissions.withColumn("place", place).where("place <= 2")
    last_moment = F.date_add("day", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
    day_ends = anchors.select(*keys, "day").distinct().select(*keys, last_moment.alias("t"), F.lit("").alias("self_id"))
    next_days = _two_later(day_ends, first_two, keys).select(*keys, day.alias("day"), F.col("later").alias("next_days"))
    found = same_day.join(next_days.hint("merge"), [*keys, "day"]).withColumn("ret", F.get(F.filter(
        F.concat("later", "next_days"), lambda a: a.isNotNull() & (a["id"] != F.col("self_id"))), F.lit(0)))
    return found.where("ret IS NOT NULL").select(*keys, "t", "self_id", "ret")


def next_admissions(anchors: DataFrame, index: DataFrame) -> DataFrame:
    """Each anchor's (patient_key, t, self_id) next admission of the patient in another index stay, however late."""
    return nearest_later(anchors, index.select(
        "patient_key", F.col("admission_date").alias("t"), F.col("encounter_id").alias("ret_id")), ["patient_key"])


def _searches(index: DataFrame, diagnoses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to search for returns: anchors (patient_key, match, t, self_id) and admissions (patient_key, match, t, ret_id).

    One search serves both rules. Discharged stays look for any later admission
    of the patient (``match`` is empty), open ones for one with the same code
    (``match`` is '=' and the code). Only patients with an open stay have
    their admissions listed by code. The joins go by sorted keys, as broadcast
    tables would pass through the driver.
    """
    codes = encounter_codes(diagnoses).select("encounter_id", F.concat(F.lit("="), "diagnosis_code").alias("match"))
    anchor, admission = ([F.col(time).alias("t"), F.col("encounter_id").alias(name)]
                         for time, name in (("anchor_at", "self_id"), ("admission_date", "ret_id")))
    split = discharge_split(index)
    anchors = split.where(~F.col("is_open")).select("patient_key", F.lit("").alias("match"), *anchor).unionByName(
        split.where("is_open").join(codes.hint("merge"), "encounter_id").select("patient_key", "match", *anchor))
    open_patients = split.where("is_open").select("patient_key").distinct()
    by_code = index.join(open_patients.hint("merge"), "patient_key", "left_semi").join(codes.hint("merge"), "encounter_id")
    return anchors, index.select("patient_key", F.lit("").alias("match"), *admission).unionByName(
        by_code.select("patient_key", "match", *admission))


def earliest_return_links(index: DataFrame, diagnoses: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Each readmitted index stay's earliest qualifying return.

    Columns: encounter_id, return_encounter_id, return_admitted_at,
    days_to_readmission. The earliest return has the smallest day count; ties
    go to the earlier admission, then the smaller return id.
    """
    hits = nearest_later(*_searches(index, diagnoses), ["patient_key", "match"]).where(
        F.col("ret.t") <= add_days(F.col("t"), window_days))
    # The earliest return over all shared codes; at equal times the smaller id.
    best = hits.groupBy("self_id").agg(F.min("ret").alias("ret"), F.first("t").alias("t"))
    return best.select(F.col("self_id").alias("encounter_id"), F.col("ret.id").alias("return_encounter_id"),
                       F.col("ret.t").alias("return_admitted_at"), day_diff(F.col("t"), F.col("ret.t")).alias("days_to_readmission"))


def earliest_returns(index: DataFrame, diagnoses: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """(encounter_id, days_to_readmission) for index stays with a qualifying return.

    Counting days doesn't need the return itself. An anchor meets its own day's
    last two admissions and the first two of each day in the window, one of which may be its own.
    """
    anchors, admissions = _searches(index, diagnoses)
    day, keys = F.col("t").cast("date").alias("day"), ["patient_key", "match", "day"]
    stays = admissions.select("patient_key", "match", day, F.struct("t", F.col("ret_id").alias("id")).alias("stay"))
    days = stays.unionByName(anchors.select("patient_key", "match", day, F.lit(None).alias("stay"))).groupBy(*keys).agg(
        F.array_sort(F.collect_list("stay")).alias("stays"))   # leaves out the anchors' nulls
    following = Window.partitionBy("patient_key", "match").orderBy(F.unix_date("day")).rangeBetween(1, window_days)
    near = days.select(*keys, F.concat(F.slice(F.reverse("stays"), 1, 2), F.flatten(
        F.collect_list(F.slice("stays", 1, 2)).over(following))).alias("near"))
    t = F.col("t")
    returns = F.filter("near", lambda s: (s["id"] != F.col("self_id")) & (s["t"] > t) & (s["t"] <= add_days(t, window_days)))
    found = anchors.withColumn("day", day).join(near, keys).select(
        F.col("self_id").alias("encounter_id"), F.array_min(F.transform(returns, lambda s: day_diff(t, s["t"]))).alias("days"))
    return found.where("days IS NOT NULL").groupBy("encounter_id").agg(F.min("days").alias("days_to_readmission"))


def readmission_flags(index: DataFrame, diagnoses: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """One row per index stay: ``is_readmitted`` and the smallest day count.

    ``days_to_readmission`` is NULL exactly when ``is_readmitted`` is false.
    """
    earliest = earliest_returns(index, diagnoses, window_days)
    return (index.select("encounter_id").join(earliest, "encounter_id", "left")
            .select("encounter_id", F.col("days_to_readmission").isNotNull().alias("is_readmitted"),
                    "days_to_readmission"))


def readmission_flags_from_pairs(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """The same flags by collapsing explicit pairs; kept as a cross-check."""
    earliest = pairs.groupBy(F.col("index_encounter_id").alias("encounter_id")).agg(
        F.min("days_to_readmission").alias("days_to_readmission"))
    return (index.select("encounter_id").join(earliest, "encounter_id", "left")
            .select("encounter_id", F.col("days_to_readmission").isNotNull().alias("is_readmitted"),
                    "days_to_readmission"))
