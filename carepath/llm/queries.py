"""The package's jobs over stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.clustering import centroid_clusters
from carepath.llm.embeddings import embedding_groups
from carepath.llm.html_text import main_text, train
from carepath.llm.labelled_pages import labelled_pages
from carepath.llm.mixing import mix_sources
from carepath.llm.packing import pack_documents
from carepath.llm.private_data import KINDS, personal_spans, span_text
from carepath.llm.quality import quality_scores
from carepath.llm.simhash import simhash_groups
from carepath.llm.token_counts import token_counts
from carepath.llm.topk import top_products
from carepath.llm.toxicity import toxicity_scores
from carepath.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to vectors of cosine 0.95 or more, its group, and whether it stays."""
    return embedding_groups(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 4,096 words."""
    return pack_documents(_table(spark, folder, "documents"))


def _learnt(spark: SparkSession, folder: str, folds: int, held_out: int) -> tuple[DataFrame, DataFrame]:
    """The labels outside the held-out fold, and that fold as a column of every document."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    labels = _table(spark, folder, "labels")
    return labels.where(fold != held_out), fold == held_out


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside the held-out fourth."""
    labels, held_out = _learnt(spark, folder, 4, 2)
    return quality_scores(_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and nearest examples, learnt from the labels outside the held-out fifth."""
    labels, held_out = _learnt(spark, folder, 5, 0)
    return toxicity_scores(_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text(_table(spark, folder, "pages"), train(labelled_pages())).select("page_id", "url", "text", "n_chars")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, under the multilingual vocabulary in the folder TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_counts(_table(spark, folder, "documents"), ranks)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four leading components of the distinct vectors' covariance, at unit variance.

    ``deviation`` is null where its exact value doesn't fit a long.
    """
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or words that give it away, with counts and a digest per document."""
    found = personal_spans(_table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among 40, after five rounds of moving the centroids."""
    return centroid_clusters(_table(spark, folder, "embeddings"))
