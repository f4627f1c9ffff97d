"""Exact search for the largest inner products, with vectors grouped by length.

The vectors are dealt by descending length to parts of about equal size, and within a part to buckets.
An inner product is at most the product of both lengths, so a query that already knows ``k`` products
needs only parts and buckets whose longest vector can reach the smallest of them.  In a bucket, that
smallest product stands for a least cosine.  Where it is high, the vectors must lie close to the query
in its largest coordinates, and only those that do are multiplied; elsewhere the vectors that are long
enough are.

Queries come in blocks, and each pair of a block and a part is one group of a shuffle, so no task holds
more than one of each.  A first round against the longest vectors gives every query its first products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playseg.llm.vectors import matrix
from playseg.session import scratch_table

PART_ROWS, BLOCK_ROWS, BUCKET_ROWS = 16_384, 4_096, 2_048
#: From this least cosine on, a bucket is searched by coordinates, and by how many.
STEEP, COORDINATES = 0.8, 4
_NONE = np.int64(-(1 << 62))


def _close(query: np.ndarray, cosine: float, directions: np.ndarray) -> np.ndarray:
    """Which directions can have the cosine with the query, judged by its largest coordinates.

    Two directions whose angle is at most a have, with every axis, angles that differ by at most a.
    """
    chosen = np.argsort(-abs(query))[:COORDINATES]
    angle, reach = np.arccos(np.clip(query[chosen], -1, 1)), np.arccos(min(cosine, 1)) + 1e-6
    low, high = np.cos(np.minimum(angle + reach, np.pi)), np.cos(np.maximum(angle - reach, 0))
    return ((directions[:, chosen] >= low) & (directions[:, chosen] <= high)).all(1)


def _products(queries: np.ndarray, lengths: np.ndarray, floors: np.ndarray, rows: np.ndarray, row_lengths: np.ndarray) -> np.ndarray:
    """Inner products of all queries and rows, or _NONE where they are below the query's floor anyway."""
    found = np.full((len(queries), len(rows)), _NONE)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(floors > 0, floors / lengths * (1 - 1e-9), 0)
    cosine = needed / max(row_lengths.max(), 1e-300)
    directions = rows / np.maximum(row_lengths, 1e-300)[:, None]
    for i in np.flatnonzero((cosine >= STEEP) & (cosine <= 1)):
        near = _close(queries[i] / lengths[i], cosine[i], directions)
        found[i, near] = rows[near] @ queries[i]
    flat = np.flatnonzero(cosine < STEEP)
    if len(flat):
        long = row_lengths >= needed[flat].min()
        found[np.ix_(flat, long)] = queries[flat] @ rows[long].T
    return found


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` largest products of each query among the rows, the smaller id first of two that are equal."""
    ids, at, lengths = queries.column("vec_id").to_numpy(), matrix(queries.column("vector")), queries.column("length").to_numpy()
    floors = queries.column("floor").to_numpy().astype(float)
    rows = rows.sort_by([("length", "descending")])
    top = np.full((len(ids), k), _NONE)
    top_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
    for first in range(0, rows.num_rows, BUCKET_ROWS):
        bucket = rows.slice(first, BUCKET_ROWS).sort_by("vec_id")
        own, full = bucket.column("vec_id").to_numpy(), matrix(bucket.column("vector"))
        width = min(at.shape[1], full.shape[1])
        products = _products(at[:, :width], lengths, floors, full[:, :width], bucket.column("length").to_numpy())
        products[ids[:, None] == own] = _NONE
        # Earlier columns have smaller ids; with their places added, no two products of a query are equal.
        n = len(own)
        order = np.maximum(products, _NONE // n) * n + np.arange(n)[::-1]
        best = np.argpartition(-order, min(k, n) - 1, axis=1)[:, :k]
        scores = np.concatenate([top, np.take_along_axis(products, best, 1)], 1)
        found = np.concatenate([top_ids, own[best]], 1)
        first_k = np.lexsort((found, -scores), axis=1)[:, :k]
        top, top_ids = np.take_along_axis(scores, first_k, 1), np.take_along_axis(found, first_k, 1)
        floors = np.maximum(floors, top[:, -1])
    query, place = np.nonzero((top > _NONE) & (top >= floors[:, None]))
    return pa.table({"query_id": ids[query], "vec_id": top_ids[query, place], "score": top[query, place]})


def _searched(queries: DataFrame, rows: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    asked = queries.join(pairs, "block")
    # Both sides come from one table, so the second one's columns need identities of their own.
    stored = rows.join(pairs, "part").select(*(F.col(c).alias(c) for c in ("block", "part", "vec_id", "vector", "length")))
    return asked.groupBy("block", "part").cogroup(stored.groupBy("block", "part")).applyInArrow(
        lambda left, right: _best(left, right, k), "query_id long, vec_id long, score long"
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` vectors with the largest inner product.

    ``vectors`` has vec_id and vector, as ``integer_vectors`` returns them.  ``is_query`` is a condition
    that picks the queries; a query isn't compared with itself.  Of equal products the smaller id comes
    first.  Rows without an id are left out, and of rows with one id the least vector counts.  Shorter
    vectors count as ending in zeros.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", length)
    parts = -(-vectors.count() // PART_ROWS) or 1
    rows = rows.repartitionByRange(parts, F.desc("length"), "vec_id").withColumn("range", F.spark_partition_id())
    rows = scratch_table(rows, "vectors_by_length")
    # Ranges that turned out small share a part.  There is one row for each range here.
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    ranges = rows.groupBy("range").agg(F.count("*").alias("n")).select("range", F.floor(before / PART_ROWS).cast("int").alias("part"))
    rows = rows.join(ranges, "range").drop("range")

    queries = rows.where(is_query)
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    queries = queries.drop("part").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    parts = rows.groupBy("part").agg(F.max("length").alias("longest"))
    longest = parts.agg(F.min("part").alias("part"))
    every = queries.select("block").distinct()
    start = _searched(queries.withColumn("floor", F.lit(float(_NONE))), rows, every.join(longest), k)
    start = scratch_table(start, "first_products")

    # A query with fewer than k products so far has no floor yet.
    known = _ranked(start, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    queries = scratch_table(queries.join(known, "vec_id", "left").fillna(float(_NONE), "floor"), "queries")
    needed = F.min(F.when(F.col("floor") > 0, F.col("floor") / F.col("length") * (1 - 1e-9)).otherwise(0.0))
    reachable = queries.groupBy("block").agg(needed.alias("needed")).join(parts, F.col("longest") >= F.col("needed"))
    pairs = reachable.join(longest, "part", "left_anti").select("block", "part")
    found = _ranked(start.union(_searched(queries, rows, pairs, k)), k)
    return found.select("query_id", "rank", "vec_id", "score")
