"""Dealing documents to shards with about equal bytes, words and rows.

Equal texts form a group and go to one shard, unless a group is larger than a shard; such a group is cut
into pieces by a hash of the ids.  Small groups are bundled by a hash of the
text, so that the number of things to place is bounded whatever the number of documents.  Each is
placed, largest first, on the shard where the dot product of its size and the residual capacity is
highest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playseg.llm.words import word_count
from playseg.session import scratch_table

BUNDLES = 1 << 14
#: Pieces that a group larger than a shard is cut into, for each shard that it would fill.
PIECES = 4
_SIZES = ("bytes", "words", "rows")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``sizes`` (bytes, words, rows)."""
    parts = sizes / np.maximum(sizes.sum(0), 1)
    free = np.full((shards, parts.shape[1]), 1 / shards)
    chosen = np.zeros(len(parts), np.int32)
    for i in np.argsort(-parts.max(1), kind="stable"):
        chosen[i] = np.argmax(free @ parts[i])
        free[chosen[i]] -= parts[i]
    return chosen


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, bytes, text_crc32, shard, slot of every document (``doc_id``, ``text``).

    ``bytes`` is the UTF-8 length and 8 more; a null text counts as empty.  ``slot`` numbers the rows
    of a shard from 0 without gaps.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("bytes"),
        word_count(text).alias("words"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    rows = scratch_table(rows, "shard_sizes").withColumn("rows", F.lit(1))
    sums = [F.sum(c).alias(c) for c in _SIZES]
    total = rows.agg(*sums).first()
    share = F.greatest(*(F.col(c) * float(shards) / max(total[c] or 0, 1) for c in _SIZES))
    groups = rows.groupBy("group").agg(*sums).where(share > 1)
    # At most 3 * shards groups are that large.
    large = groups.select("group", F.ceil(share * PIECES).cast("int").alias("pieces")).orderBy("group").toArrow()
    pieces = large.column("pieces").to_numpy()
    large = large.append_column("first", pa.array(BUNDLES + np.cumsum(pieces) - pieces, pa.int64()))
    large = spark.createDataFrame(large.to_pylist(), "group long, pieces int, first long")

    piece = F.col("first") + F.pmod(F.xxhash64("doc_id"), "pieces")
    item = F.coalesce(piece, F.pmod("group", F.lit(BUNDLES)))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("item", item)
    items = rows.groupBy("item").agg(*sums).orderBy("item").toArrow()
    sizes = np.column_stack([items.column(c).to_numpy().astype(float) for c in _SIZES])
    chosen = place(sizes, shards)
    first = np.zeros(len(chosen), np.int64)
    for s in range(shards):
        own = sizes[chosen == s, 2].astype(np.int64)
        first[chosen == s] = np.cumsum(own) - own
    placed = pa.table({"item": items.column("item"), "shard": pa.array(chosen), "before": pa.array(first)})
    placed = spark.createDataFrame(placed.to_pylist(), "item long, shard int, before long")
    slot = F.col("before") + F.row_number().over(Window.partitionBy("item").orderBy("doc_id")) - 1
    return rows.join(F.broadcast(placed), "item").select("doc_id", "bytes", "text_crc32", "shard", slot.alias("slot"))
