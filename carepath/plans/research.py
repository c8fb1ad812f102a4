"""Statistics that researchers ask of the clinical tables: how illnesses progress, and what drives readmission."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import strip_upper
from carepath.functions.timefns import add_days, day_diff
from carepath.operators.encounters import unambiguous_encounters
from carepath.operators.quality import out_of_range
from carepath.operators.returns import WINDOW_DAYS
from carepath.plans.checks import RANGE_BOUNDS
from carepath.plans.mart import readmission_mart
from carepath.plans.readmission import BUILD_TIME
from carepath.sources.tables import read_clinical, read_table

DIAGNOSIS_PROGRESSIONS_SQL = """WITH e AS (SELECT encounter_id, any_value(patient_key) AS patient_key, any_value(admission_date) AS admission_date
  FROM (SELECT DISTINCT * FROM encounters) GROUP BY 1 HAVING count(*) = 1),
f AS (SELECT e.patient_key, upper(regexp_replace(diagnosis_code, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS code, min(admission_date) AS t
  FROM diagnoses d JOIN e ON d.encounter_id = e.encounter_id GROUP BY ALL),
n AS (SELECT code, count(*) AS n FROM f GROUP BY 1),
p AS (SELECT a.code AS from_code, b.code AS to_code, count(*) AS patients FROM f a JOIN f b ON a.patient_key = b.patient_key AND a.t < b.t GROUP BY ALL)
SELECT p.from_code, p.to_code, p.patients, coalesce(r.patients, 0) AS reverse_patients,
  p.patients / x.n / (y.n / (SELECT count(DISTINCT patient_key) FROM f)) AS lift
FROM p LEFT JOIN p r ON r.from_code = p.to_code AND r.to_code = p.from_code JOIN n x ON x.code = p.from_code JOIN n y ON y.code = p.to_code"""

TERMS = ["intercept", "dx_count", "length_of_stay_days", "emergency", "avg_heart_rate_final_24h", "min_spo2_final_24h"]


def code_progressions(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """(from_code, to_code, ``patients``, ``reverse_patients``, ``lift``) of codes that start one after the other.

    A code starts for a patient at the earliest admission with it. Each patient
    is first reduced to one row per code, so the pairs of even the busiest
    patient are bounded by the code list, and they are counted where they arise.
    ``lift`` compares the patients with from_code who go on to to_code with what
    to_code's share among all patients would give.
    """
    stays = unambiguous_encounters(encounters).select("encounter_id", "patient_key", "admission_date")
    codes = diagnoses.select("encounter_id", strip_upper(F.col("diagnosis_code")).alias("code"))
    starts = codes.join(stays, "encounter_id").groupBy("patient_key", "code").agg(F.min("admission_date").alias("at")).checkpoint()
    one, other = (starts.select("patient_key", F.col("code").alias(f"{name}_code"), F.col("at").alias(f"{name}_at")) for name in ("from", "to"))
    pairs = one.join(other, "patient_key").where("from_at < to_at").groupBy("from_code", "to_code").agg(F.count(F.lit(1)).alias("patients"))
    back = pairs.select(F.col("from_code").alias("to_code"), F.col("to_code").alias("from_code"), F.col("patients").alias("reverse"))
    having = starts.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    everyone = starts.select("patient_key").distinct().agg(F.count(F.lit(1))).scalar()
    return pairs.join(back, ["from_code", "to_code"], "left").join(
        having.select(F.col("code").alias("from_code"), F.col("n").alias("n_from")), "from_code").join(
        having.select(F.col("code").alias("to_code"), F.col("n").alias("n_to")), "to_code").select(
        "from_code", "to_code", "patients", F.coalesce("reverse", F.lit(0)).alias("reverse_patients"),
        (F.col("patients") / F.col("n_from") / (F.col("n_to") / everyone)).alias("lift"))


def diagnosis_progressions(spark: SparkSession, root: str) -> DataFrame:
    """Which diagnoses tend to be followed by which others in patients' later stays."""
    return code_progressions(read_table(spark, root, "encounters"), read_table(spark, root, "diagnoses"))


def effect_rows(encounters: DataFrame, mart: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """The analyst table's fully followed stays with plausible vitals, as ``TERMS`` and the outcome ``y``."""
    newest = encounters.agg(F.max("admission_date")).scalar()
    used = add_days(F.col("discharge_date"), window_days) <= newest
    for column, bounds in RANGE_BOUNDS.items():
        used = used & F.col(column).isNotNull() & ~out_of_range(F.col(column), *bounds)
    terms = {"intercept": F.lit(1), "length_of_stay_days": day_diff(F.col("admission_date"), F.col("discharge_date")),
             "emergency": (F.col("admission_type") == "Emergency").cast("int")}
    return mart.where(used).select(*(terms.get(t, F.col(t)).cast("double").alias(t) for t in TERMS), F.col("is_readmitted").cast("double").alias("y"))


def logistic_fit(rows: DataFrame, terms: list[str], outcome: str = "y", rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood coefficients of a logistic model and their standard errors, by Newton's method.

    The first term is the constant. Each round is one aggregation that returns
    the slope and the information matrix, a few numbers whatever the table's
    size. Terms are centred and scaled meanwhile, so that the matrix is well conditioned.
    """
    size = len(terms)
    moments = rows.agg(*(f(t) for t in terms for f in (F.avg, F.stddev_pop))).first()
    mean, scale = np.array([m or 0.0 for m in moments[::2]]), np.array([s or 1.0 for s in moments[1::2]])
    mean[0], scale[0] = 0.0, 1.0
    x = [((F.col(t) - float(m)) / float(s)) for t, m, s in zip(terms, mean, scale)]
    at, information = np.zeros(size), np.eye(size)
    for _ in range(rounds):
        log_odds = sum((value * float(b) for value, b in zip(x, at)), F.lit(0.0))
        chance = rows.select(*(value.alias(f"x{n}") for n, value in enumerate(x)), F.col(outcome).alias("y"),
                             (1 / (1 + F.exp(-log_odds))).alias("p"))
        pairs = [(i, j) for i in range(size) for j in range(i + 1)]
        sums = chance.agg(*(F.sum(F.col(f"x{i}") * (F.col("y") - F.col("p"))) for i in range(size)),
                          *(F.sum(F.col(f"x{i}") * F.col(f"x{j}") * F.col("p") * (1 - F.col("p"))) for i, j in pairs)).first()
        values = np.array([s or 0.0 for s in sums])
        for (i, j), value in zip(pairs, values[size:]):
            information[i, j] = information[j, i] = value
        step = np.linalg.pinv(information) @ values[:size]
        at = at + step
        if np.abs(step).max() < 1e-10:
            break
    # Back to the terms' own units: the constant takes up the centring.
    back = np.diag(1 / scale)
    back[0, 1:] = -(mean / scale)[1:]
    return back @ at, np.sqrt(np.diag(back @ np.linalg.pinv(information) @ back.T))


def adjusted_readmission_effects(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each risk feature is tied to readmission when the others are held equal."""
    tables = read_clinical(spark, root)
    rows = effect_rows(tables.encounters, readmission_mart(*tables, BUILD_TIME)).checkpoint()
    coefficients, errors = logistic_fit(rows, TERMS)
    return spark.createDataFrame([(t, float(c), float(e), float(np.exp(c))) for t, c, e in zip(TERMS, coefficients, errors)],
                                 "term string, coefficient double, standard_error double, odds_ratio double")
