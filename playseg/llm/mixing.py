"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is taken whole as often as it fits.  The rest of the target is
filled by Efraimidis-Spirakis sampling: each document draws an exponential key, divided by its quality
weight, and the smallest keys are taken until their sizes reach the rest.  Draws are hashes of the
document's id and the seed, so a rerun takes the same documents.

The running sums don't sort a source in one task: keys are cut into slices, the slices' sizes are summed
first, and only the documents of a slice are ordered among themselves.  Slices grow with the key, so that
whatever the quality weights are, a slice has at most about one in 2,800 of a source's documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playseg.llm.words import count_of, word_count
from playseg.session import scratch_table

#: Slices for each factor e between keys.
SLICES = 1024


def text_quality(text: Column) -> Column:
    """A weight up to 1 that falls with the share of symbols: one for every ten words halves it."""
    symbols = count_of(F.coalesce(text, F.lit("")), "#*$%&|<>")
    return 1 / (1 + 10 * symbols / F.greatest(word_count(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], factor: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with target.

    Sources in code point order, null last, have the weights in turn and share ``factor`` times the
    total.  A target stops at ``most`` times its source's size; what is left over goes to the others by
    weight.  That gives every source the smaller of its limit and its weight times one common level.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    ranked = sizes.withColumns({"place": place, "weight": weight, "limit": limit})
    ranked = ranked.withColumns(
        {
            "total": factor * F.sum("source_size").over(everything),
            "full": F.sum("limit").over(full_first) - F.col("limit"),
            "open": F.sum("weight").over(everything) - F.sum("weight").over(full_first) + F.col("weight"),
        }
    ).withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    # The first source that the level doesn't fill, in order of limit by weight, sets it for all that follow.
    holds = F.col("level") * F.col("weight") <= F.col("limit")
    ranked = ranked.withColumn("common", F.min(F.when(holds, F.struct(F.col("limit") / F.col("weight"), "place", "level"))).over(everything))
    target = F.least("limit", F.coalesce(F.col("common.level") * F.col("weight"), F.col("limit")))
    return ranked.select("place", "source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), factor: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """doc_id, size, source_size, target, copies, taken of every document (``doc_id``, ``source``, ``text``).

    ``size`` counts words, 0 for null; ``copies`` says how often the mix has the document, and ``taken``
    how many words that makes.  A source's taken words miss its target by at most half a document.
    """
    bits = F.xxhash64(F.lit(seed), "doc_id").cast("double")
    draw = (bits + 2.0**63 + 1) / (2.0**64 + 4096)
    text = F.col("text")
    rows = docs.select("doc_id", "source", word_count(text).alias("size"), (-F.log(draw) / text_quality(text)).alias("key"))
    rows = scratch_table(rows.withColumn("slice", F.floor(F.log("key") * SLICES)), "mix_sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, factor, most)
    sources = scratch_table(sources, "mix_targets").withColumnRenamed("source", "name")

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    slices = slices.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("before", before)
    slices = slices.select("place", "source_size", "target", "before", F.col("source").alias("name"), F.col("slice").alias("part"))
    joined = rows.join(slices, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("part")))
    in_slice = Window.partitionBy("place", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    middle = F.col("before") + F.sum("size").over(in_slice) - F.col("size") / 2
    copies = whole + F.when(middle < F.col("target") - whole * F.col("source_size"), 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every document as often as the mix has it.  Repeated ids share one decision.

    Documents without an id are told apart by a hash of their text.
    """
    known = F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id")
    copies = mix(docs.select(known, "source", "text"), **options)
    copies = copies.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    chosen = docs.select(known, F.struct("*").alias("row")).join(copies, "doc_id")
    return chosen.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
