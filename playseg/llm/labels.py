"""A bounded sample of labelled documents, to fit classifiers on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _classes(labels: DataFrame, label: str) -> DataFrame:
    return labels.select("doc_id", F.col(label).cast("int").alias("y")).distinct()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text, y: up to ``most`` labelled documents of either class, chosen by a hash of the id.

    Labels other than 0 and 1 don't count.  The sample's ids, at most ``2 * most`` numbers, are
    what is sent to the documents, so that no text is shuffled.
    """
    rows = _classes(labels, label)
    chosen = [rows.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


def sampling_shift(labels: DataFrame, label: str, most: int) -> float:
    """What to add to log-odds learnt from the sample, so that they hold for the classes' shares of all labels.

    The sample cuts each class to ``most`` on its own, so the larger class is rarer in it than among
    all labels.  The shift is 0 where nothing is cut.
    """
    sizes = _classes(labels, label).agg(*(F.count_if(F.col("y") == y) for y in (0, 1))).first()
    cut = [math.log(max(n / most, 1)) for n in sizes]
    return cut[1] - cut[0]


def in_part(key: str, parts: int, part: int):
    """Whether a document falls into one of ``parts`` equal parts, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit(parts), key), F.lit(parts)) == part
