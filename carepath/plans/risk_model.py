"""A readmission risk score trained on earlier index stays and applied to later ones.

Labels are the 30-day readmission flags. Index stays admitted before the
75th percentile of admission times train the model; those from the 75th up
to the 97th percentile are scored (the last stretch lacks follow-up).
Features come only from the scored stay's own analyst-table columns and the
patient's earlier stays: how many there were and how long ago the previous
one ended. Training and scoring are Spark ML jobs; the model and the scores
are stored under a version name.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.timefns import hours_between
from carepath.operators import encounters as enc_ops
from carepath.operators.timeline import order_stays
from carepath.plans import mart as mart_plan
from carepath.plans.readmission import BUILD_TIME
from carepath.session import run_id
from carepath.sources.store import default_root
from carepath.sources.tables import read_clinical

TRAIN_QUANTILE = 0.75
SCORE_QUANTILE = 0.97
# Percentile sketch accuracy; the split is exact while index stays number fewer.
SPLIT_ACCURACY = 1_000_000
MODEL_TABLE_FOLDER = "models/readmission_risk"
SCORES_TABLE = "readmission_risk_scores"

FEATURES = ["dx_count", "avg_hr", "var_hr", "avg_spo2", "var_spo2", "min_spo2", "has_vitals", "is_open",
            "stay_hours", "is_emergency", "is_urgent", "prior_stays", "hours_since_previous"]



def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _filled(column: str, alias: str):
    return F.coalesce(F.col(column).cast("double"), F.lit(-1.0)).alias(alias)


def risk_features(encounters: DataFrame, diagnoses: DataFrame, vitals: DataFrame) -> DataFrame:
    """One row per index stay: label, admission time in microseconds and the feature columns."""
    mart = mart_plan.readmission_mart(encounters, diagnoses, vitals, BUILD_TIME)
    history = order_stays(enc_ops.unambiguous_encounters(encounters)).select(
        "encounter_id", (F.col("stay_number") - 1).alias("prior_stays"),
        hours_between(F.col("prev.discharge_date"), F.col("admission_date")).alias("hours_since_previous"))
    rows = mart.join(history, "encounter_id", "inner")
    return rows.select(
        "encounter_id", F.col("is_readmitted").cast("double").alias("label"),
        F.timestamp_diff("MICROSECOND", _epoch(), F.col("admission_date")).alias("admitted_us"),
        F.col("dx_count").cast("double").alias("dx_count"),
        _filled("avg_heart_rate_final_24h", "avg_hr"), _filled("var_heart_rate_final_24h", "var_hr"),
        _filled("avg_spo2_final_24h", "avg_spo2"), _filled("var_spo2_final_24h", "var_spo2"),
        _filled("min_spo2_final_24h", "min_spo2"),
        F.col("avg_heart_rate_final_24h").isNotNull().cast("double").alias("has_vitals"),
        F.col("discharge_date").isNull().cast("double").alias("is_open"),
        F.coalesce(hours_between(F.col("admission_date"), F.col("discharge_date")), F.lit(-1.0)).alias("stay_hours"),
        (F.col("admission_type") == "Emergency").cast("double").alias("is_emergency"),
        (F.col("admission_type") == "Urgent").cast("double").alias("is_urgent"),
        F.col("prior_stays").cast("double").alias("prior_stays"),
        F.coalesce(F.col("hours_since_previous"), F.lit(-1.0)).alias("hours_since_previous"),
    )


def train_and_score(spark: SparkSession, features: DataFrame, root: str | None = None,
                    version: str | None = None) -> DataFrame:
    """Fit on the early stays, score the later ones, store model and scores; return the scores."""
    # Stored first, so that the split doesn't compute the features a second time.
    features = features.checkpoint()
    q = features.agg(F.percentile_approx("admitted_us", [TRAIN_QUANTILE, SCORE_QUANTILE], SPLIT_ACCURACY)
                     .alias("q")).collect()[0]["q"]
    train = features.where(F.col("admitted_us") < q[0])
    scored = features.where((F.col("admitted_us") >= q[0]) & (F.col("admitted_us") < q[1]))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=7),
    ])
    model = pipeline.fit(train)
    version = version or f"gbt-{run_id()}"
    base = root or default_root(spark)
    model.write().overwrite().save(f"{base}/{MODEL_TABLE_FOLDER}/{version}")
    scores = model.transform(scored).select(
        "encounter_id", vector_to_array("probability")[1].alias("risk_score"),
        F.lit(version).alias("model_version"))
    path = f"{base}/{SCORES_TABLE}"
    (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_version").parquet(path))
    stored = spark.read.schema(scores.schema).parquet(path).where(F.col("model_version") == version)
    return stored.select("encounter_id", "risk_score")


def readmission_risk_model(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Train the risk score on early index stays and return scores for the later ones."""
    t = read_clinical(spark, root)
    return train_and_score(spark, risk_features(t.encounters, t.diagnoses, t.vitals), warehouse)
