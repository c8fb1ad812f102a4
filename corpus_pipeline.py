"""From raw documents to packed training sequences, in stages that each write and reread their result.

Run it with ``run(spark, folder)``, where the folder holds documents.parquet and
labels.parquet. Every stage takes (spark, docs, folder) and returns the
documents it keeps; the last returns the sequences' pieces with their text.

Every stage takes null and empty texts, null and repeated ids and empty tables.
Rows repeating an id are one document wherever a stage drops documents or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.line_dedup import without_repeated_lines
from carepath.llm.mixing import mixed_documents
from carepath.llm.packing import pack_documents
from carepath.llm.shared import stored
from carepath.llm.simhash import one_of_each_group
from carepath.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that labelled toxic examples speak against. Those without text or id stay."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without lines that an earlier document has too; ``n_chars`` follows the text. Null texts stay null."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; all without words are one group. Null ids stay."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the source mix takes it; those without words are left out."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its text and its place in the training sequences."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
