"""How the persona of an account changed over its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Successive runs with one persona joined to one, within each group of ``keys``; ``run`` numbers them from 1."""
    order = Window.partitionBy(*keys).orderBy("start")
    changed = F.coalesce(F.lag("persona_id").over(order) != F.col("persona_id"), F.lit(True)).cast("int")
    numbered = runs.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    return numbered.groupBy(*keys, "run", "persona_id").agg(F.min("start").alias("start"), F.sum("requests").alias("requests"))


def persona_periods(requests: DataFrame) -> DataFrame:
    """Longest stretches of an account's requests with the same persona.

    ``requests`` has user_id, request_id, sent_at and persona_id; an account's requests are ordered by
    sent_at, then request_id.  Each hour's requests are joined first, so a busy account is spread over
    tasks, and only its hourly stretches meet.
    """
    start = F.struct("sent_at", "request_id").alias("start")
    single = requests.select("user_id", F.date_trunc("hour", "sent_at").alias("hour"), start, "persona_id", F.lit(1).cast("long").alias("requests"))
    periods = _joined_runs(_joined_runs(single, ["user_id", "hour"]).drop("run"), ["user_id"])
    following = F.lead("start.sent_at").over(Window.partitionBy("user_id").orderBy("run"))
    return periods.select(
        "user_id", F.col("run").cast("int").alias("period"), "persona_id",
        F.col("start.sent_at").alias("valid_from"), following.alias("valid_to"), "requests",
    )
