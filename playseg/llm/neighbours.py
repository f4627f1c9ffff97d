"""Documents next to each other in the order of their ids, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROWS_IN_RANGE, MOST_RANGES = 2_000, 10_000


def in_ranges(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """``docs`` (``doc_id`` and others) with guest, and a window in which each row's next one follows it.

    Ids descend, null comes last, and after the last document comes the first.  The window runs over
    ranges of ids that hold about equal numbers of rows; the row after a range's last one is repeated
    there as a guest, to be dropped once the window has been used.
    """
    ranges = min(-(-docs.count() // ROWS_IN_RANGE), MOST_RANGES)
    inner = [i / ranges for i in range(1, ranges)]
    borders = docs.agg(F.percentile_approx("doc_id", inner, F.lit(10 * ranges))).first()[0] if inner else []
    block = F.size(F.filter(F.lit(borders or []).cast("array<bigint>"), lambda b: b <= F.col("doc_id")))
    rows = docs.withColumns({"block": block, "guest": F.lit(False)})
    # One row for each range.
    tops = docs.groupBy(block.alias("own")).agg(F.max("doc_id").alias("top"))
    above = F.coalesce(F.lead("own").over(Window.orderBy("own")), F.min("own").over(Window.partitionBy()))
    tops = tops.select("top", above.alias("block"))
    guests = docs.join(F.broadcast(tops), F.col("doc_id").eqNullSafe(F.col("top"))).drop("top").withColumn("guest", F.lit(True))
    return rows.unionByName(guests), Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"))
