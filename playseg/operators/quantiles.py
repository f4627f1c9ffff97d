"""Exact and approximate grouped medians that scale to very large groups.

Spark's built-in ``median`` keeps every distinct value of a group in one
task's memory.  Persona groups hold a quarter or more of all users, and one
title holds a tenth of all play rows, so at full scale that buffer is
unbounded.  ``exact_median`` instead:

1. counts the rows of each group and value (combined on the map side, then
   spread over all tasks by group *and* value);
2. adds these counts up in narrow ranges of values and finds the one or two
   ranges that hold the middle ranks;
3. ranks only the values of those ranges.

Raw rows are never exchanged, and no step needs a whole group in one task.

Group keys must be non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
_RANGES_PER_DOUBLING = 256
_SMALLEST_EXPONENT = 1075


def _value_range(x: Column) -> Column:
    """Number of the range that holds ``x``; grows with ``x``, and each range is about 0.3 % wide."""
    steps = F.rint(F.log2(F.abs(x)) * _RANGES_PER_DOUBLING) + _SMALLEST_EXPONENT * _RANGES_PER_DOUBLING
    return F.when(x == 0, F.lit(0.0)).otherwise(F.signum(x) * steps)


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str = "median", size: str | None = None) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values for even counts).

    Nulls are ignored; groups whose values are all null have no row.  ``size`` names a column for the
    number of values, which the median needs anyway.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    counts = rows.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c")).withColumn("_range", _value_range(F.col("_x")))

    low_rank = F.floor((F.col("_n") + 1) / 2)
    high_rank = F.floor(F.col("_n") / 2) + 1
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in"))
    ranges = ranges.withColumns({"_n": F.sum("_in").over(group), "_upto": F.sum("_in").over(upto)})
    middle = ranges.where((F.col("_upto") >= low_rank) & (F.col("_upto") - F.col("_in") < high_rank))
    middle = middle.select(*keys, "_range", "_n", (F.col("_upto") - F.col("_in")).alias("_before"))

    inside = Window.partitionBy(*keys, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, [*keys, "_range"]).withColumn("_end", F.col("_before") + F.sum("_c").over(inside))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") < rank) & (rank <= F.col("_end")), F.col("_x")))

    median = ((value_at(low_rank) + value_at(high_rank)) / 2).alias(alias)
    return ranked.groupBy(*keys).agg(median, *([F.max("_n").alias(size)] if size else []))


def approx_median(
    df: DataFrame,
    keys: list[str],
    value: str,
    alias: str = "median",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate median per group: a value of the group whose rank is within n/accuracy of the middle."""
    return df.groupBy(*keys).agg(F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(alias))


def _unpivot(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(keys, columns, "_feature", "_value")


def grouped_medians(
    df: DataFrame,
    keys: list[str],
    columns: list[str],
    prefix: str = "median_",
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Medians of several columns per group in one pass.

    The columns are unpivoted to ``(keys, feature, value)`` rows so one
    median job serves them all, then pivoted back with an explicit value
    list (a single small aggregation).  ``accuracy`` is that of inexact medians.
    """
    long = _unpivot(df, keys, columns)
    group = [*keys, "_feature"]
    if exact:
        med = exact_median(long, group, "_value", "_med")
    else:
        med = approx_median(long, group, "_value", "_med", accuracy)
    wide = med.groupBy(*keys).pivot("_feature", columns).agg(F.first("_med"))
    return wide.select(*keys, *[F.col(c).alias(prefix + c) for c in columns])
