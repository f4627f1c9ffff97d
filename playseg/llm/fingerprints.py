"""Document fingerprints: the smallest hashes of a text's word n-grams.

A fingerprint is a sorted array of at most ``size`` hashes.  Two of them estimate how alike two texts
are, how much of one the other holds, and how many different n-grams a text has; the fingerprint of a
whole is that of its parts' fingerprints.  All functions are column expressions.

A text with fewer words than an n-gram counts as one n-gram, a null, empty or blank text as none.
Texts that are equal have equal fingerprints, and so have texts that differ only in the kind and
number of spaces between words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playseg.llm.words import words

WIDTH = 5
SIZE = 128


def fingerprint(text: Column, width: int = WIDTH, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of the text's n-grams, in order."""
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    # Built once a text: the argument of the outer function is what its body sees as an element.
    shifted = F.transform(
        F.array(hashes),
        lambda h: F.transform(
            F.arrays_zip(*(F.slice(h, k + 1, F.greatest(F.size(h) - (width - 1), F.lit(1))).alias(f"w{k}") for k in range(width))),
            lambda gram: F.xxhash64(gram),
        ),
    )
    return F.slice(F.sort_array(F.array_distinct(F.element_at(shifted, 1))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_parts(parts: DataFrame, keys: list[str], column: str, size: int = SIZE) -> DataFrame:
    """``keys`` and ``column``: one fingerprint for each key from those of its parts.

    Every task passes on at most ``size`` hashes of a key, so a key with very many parts costs no more.
    """
    hashes = parts.select(*keys, F.explode(column).alias("_hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy("_hash")
    kept = hashes.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def distinct_ngrams(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different n-grams; exact below ``size``."""
    share = (F.element_at(a, size).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the n-grams of either text that both have; 1 for two texts without any."""
    whole = merged(a, b, size)
    both = F.size(F.array_intersect(whole, F.array_intersect(a, b)))
    return F.when(F.size(whole) == 0, 1.0).otherwise(both / F.size(whole))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's n-grams that the second has; 1 if the first has none."""
    whole = merged(a, b, size)
    own = F.array_intersect(whole, a)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.coalesce(F.try_divide(F.size(F.array_intersect(own, b)), F.size(own)), F.lit(0.0)))


def as_text(a: Column) -> Column:
    """The fingerprint as one string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
