"""The package's jobs over stored tables: their columns, thresholds and held-out folds."""

import os

import pytest
from pyspark.sql import functions as F

from carepath.llm import queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job,label,folds,fold,threshold", [
    (queries.document_quality, "quality", 4, 2, 0.7), (queries.document_toxicity, "toxic", 5, 0, 0.5)])
def test_held_out_labels_change_no_score(spark, tmp_path, job, label, folds, fold, threshold):
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    found = []
    for name, change in (("given", F.lit(False)), ("turned", held_out)):
        os.makedirs(tmp_path / name)
        os.symlink(f"{FOLDER}/documents.parquet", tmp_path / name / "documents.parquet")
        labels.withColumn(label, F.when(change, 1 - F.col(label)).otherwise(F.col(label))).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found.append({r.doc_id: (r.score, r.predicted, r.held_out) for r in job(spark, f"{tmp_path}/{name}").collect()})
    assert found[0].keys() == found[1].keys()
    for doc_id, (score, predicted, _) in found[0].items():
        assert score == pytest.approx(found[1][doc_id][0]) and predicted == int(score >= threshold)
    expected = {r[0] for r in spark.read.parquet(f"{FOLDER}/documents.parquet").where(held_out).select("doc_id").collect()}
    assert {doc_id for doc_id, (_, _, out) in found[0].items() if out} == expected and expected


@pytest.mark.parametrize("job,columns", [
    (queries.whitened_embeddings, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"),
    (queries.personal_data, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"),
    (queries.clustered_embeddings, "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")])
def test_columns(spark, job, columns):
    found = job(spark, FOLDER)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema) == columns and found.count() > 0
