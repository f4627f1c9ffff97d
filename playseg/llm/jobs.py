"""The corpus operators over a folder of tables (``documents``, ``labels``), one job each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playseg.llm import (
    centroid_clusters,
    inner_products,
    jaccard_join,
    mixing,
    pieces,
    quality_rules,
    quality_trees,
    secret_scan,
    sharding,
    toxicity,
    word_model,
)
from playseg.llm.vectors import integer_vectors, matrix
from playseg.session import scratch_table

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int, part: int) -> Column:
    """Documents kept apart from what a model learns, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def default_vocabulary(path: str | None = None) -> pieces.Vocabulary:
    """The vocabulary at ``path``, or the 32,000 pieces in the folder that TOKENIZER_DIR names."""
    return pieces.read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to the same text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode(docs, default_vocabulary(model_path)).drop("text")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    rows = quality_rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "badness"
    )


def document_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a word model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    model = word_model.train(docs.where(~_fold(7, 2)))
    return word_model.score(docs, model).select(
        "doc_id", _fold(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def _classified(scores: DataFrame, held_out: Column, predicted: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by trees that learn from two thirds of the labels."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3, 1)
    trees = quality_trees.train(docs, _table(spark, folder, "labels").where(~held_out))
    return _classified(quality_trees.score(docs, trees), held_out, F.col("score") >= 0.5)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that near-duplicate links connect."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known form in every document, and the places of all."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))

    def number_of(s: Column, kind: str) -> Column:
        return F.size(F.filter(s, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def row(s: Column) -> Column:
        counts = [number_of(s, kind) for kind in ("assign", "access", "hex")]
        base = F.sha2(_listed(F.filter(s, lambda x: x["kind"] != "random")), 256)
        return F.struct(*counts, base.alias("base_sha256"), _listed(s).alias("spans"))

    return found.select("doc_id", F.inline(F.transform(F.array("spans"), row)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by models that learn from four fifths of the labels."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5, 0)
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return _classified(toxicity.score(docs, model), held_out, F.col("score") >= 0.5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with near equal bytes in all shards."""
    rows = sharding.shard(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, folder: str, clusters: int = 40, rounds: int = 5) -> DataFrame:
    """Cluster of every embedding of 64 components, and how close the clusters are.

    The first centroids are the vectors whose ids have the smallest hashes.
    """
    vectors = integer_vectors(_table(spark, folder, "embeddings"), 256, 64)
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.orderBy(F.asc_nulls_last(order), "vector").limit(clusters).select("vector").toArrow()
    found, centroids = centroid_clusters.cluster_vectors(vectors, matrix(starts.column("vector")), rounds)
    found = scratch_table(found, "vector_clusters")
    hashes = [(i, hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest()) for i, c in enumerate(centroids)]
    hashes = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(hashes, "cluster")
    # One row for each cluster.
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, for every twentieth id."""
    vectors = integer_vectors(_table(spark, folder, "embeddings"), 64)
    return inner_products.largest_products(vectors, F.col("vec_id") % 20 == 0, 20)
