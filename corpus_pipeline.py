"""From raw documents to piece ids: a corpus in five stages, each written before the next one reads it.

Toxic documents go, one document of each group of near duplicates stays, secrets are masked, sources
are mixed to their weights, and the texts are encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playseg.llm import jaccard_join, jobs, mixing, pieces, secret_scan, toxicity
from playseg.session import scratch_table, shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likelier toxic than ordinary; all of them where the labels can't tell."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_ordinary(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, a null id last.

    Rows are told apart by a key of their own, so rows without an id count, and of repeated rows one
    stays.  Rows without words are no duplicates of each other and all stay.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row"))
    keyed = scratch_table(keyed, "keyed_documents")
    groups = jaccard_join.similar_documents(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    ids = keyed.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")
    kept = groups.withColumnRenamed("doc_id", "key").join(ids, "key").groupBy("component_id").agg(first)
    return keyed.join(kept.select("first.key"), "key", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ids of their pieces."""
    return pieces.encode(docs, jobs.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; every run writes to a folder of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
