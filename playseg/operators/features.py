"""Per-user and per-title roll-ups of the typed log.

Input everywhere is the typed log (``user_id, game_name, behavior, value``)
with null users already removed.  ``value`` is hours on play rows.

The 26-feature table is built from one exchange by user with conditional
aggregates: play statistics, the distinct purchased-title count and the
twenty vocabulary slot sums are computed in the same pass, so the log is
shuffled once instead of once per partial table plus two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playseg.functions.columns import PLAY, PURCHASE, slot_column, slot_of
from playseg.operators.quantiles import exact_median
from playseg.session import keep_compiled


def _is_play():
    return F.col("behavior") == F.lit(PLAY)


def _is_purchase():
    return F.col("behavior") == F.lit(PURCHASE)


def play_rows(log: DataFrame) -> DataFrame:
    """Rows with behaviour exactly ``play``."""
    return log.where(_is_play())


def purchase_rows(log: DataFrame) -> DataFrame:
    """Rows with behaviour exactly ``purchase``."""
    return log.where(_is_purchase())


def play_stats(log: DataFrame) -> DataFrame:
    """Total, average and largest hours and the play-row count per playing user.

    Repeated rows, split sessions and null-title rows all count; a junk value
    counts as a row with 0 hours.
    """
    return (
        play_rows(log)
        .groupBy("user_id")
        .agg(
            F.sum("value").alias("total_play_hours"),
            F.avg("value").alias("average_play_hours"),
            F.max("value").alias("max_play_hours"),
            F.count(F.lit(1)).alias("play_rows"),
        )
    )


def purchase_counts(log: DataFrame) -> DataFrame:
    """Distinct non-null titles bought per user with at least one purchase row."""
    return (
        purchase_rows(log)
        .groupBy("user_id")
        .agg(F.count_distinct("game_name").alias("games_purchased"))
    )


def title_hour_totals(log: DataFrame) -> DataFrame:
    """Total play hours per non-null title (exact title comparison)."""
    return (
        play_rows(log)
        .where(F.col("game_name").isNotNull())
        .groupBy("game_name")
        .agg(F.sum("value").alias("total_hours"))
    )


def top_titles(log: DataFrame, n: int = 20) -> DataFrame:
    """The vocabulary: the ``n`` titles with most hours, ties by title (code points).

    ``slot`` is the 0-based rank.  The sort is a top-k (``TakeOrderedAndProject``),
    so only ``n`` rows per partition ever move.
    """
    order = [F.desc("total_hours"), F.asc("game_name")]
    kept = title_hour_totals(log).orderBy(*order).limit(n)
    return kept.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("slot"),
        "game_name",
        "total_hours",
    )


def user_title_hours(log: DataFrame, titles: list[str]) -> DataFrame:
    """Hours per user on each vocabulary title, one ``game_NN`` column per slot.

    Only users with a play row on some vocabulary title appear; a slot that
    nobody played still has its column (zeros).
    """
    slot = slot_of(F.col("game_name"), titles)
    rows = play_rows(log).select("user_id", "value", slot.alias("_slot")).where(F.col("_slot").isNotNull())
    return rows.groupBy("user_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_slot") == i, F.col("value"))), F.lit(0.0)).alias(slot_column(i))
            for i in range(len(titles))
        ]
    )


def feature_rows(log: DataFrame, titles: list[str]) -> DataFrame:
    """What the features need of each play and purchase row: user, hours played, title bought, slot played."""
    slot = slot_of(F.col("game_name"), titles)
    return log.where(_is_play() | _is_purchase()).select(
        "user_id",
        F.when(_is_play(), F.col("value")).alias("_hours"),
        F.when(_is_purchase(), F.col("game_name")).alias("_bought"),
        F.when(_is_play(), slot).alias("_slot"),
    )


def user_features(log: DataFrame, titles: list[str]) -> DataFrame:
    """The 6 base + ``len(titles)`` slot features of every user with a play row.

    * total/average/max play hours and ``unique_games_played`` (play rows,
      not distinct titles) over play rows;
    * ``games_purchased`` = distinct non-null titles over purchase rows, 0 if none;
    * ``play_to_purchase_ratio`` = play rows / max(purchases, 1);
    * ``game_NN`` = hours on slot NN's title, 0 if none.
    """
    return features_from_rows(feature_rows(log, titles), len(titles))


def features_from_rows(rows: DataFrame, n_slots: int) -> DataFrame:
    """The features of every user with a play row, from its ``feature_rows``.

    The rows are exchanged once, by user.  Each user's rows are first added up by bought title or played
    slot, so the wide sums are made of few rows.  Purchase-only users are dropped at the end.
    """
    keep_compiled(rows.sparkSession)
    parts = rows.repartition("user_id").groupBy("user_id", "_bought", "_slot").agg(
        F.sum("_hours").alias("_sum"), F.max("_hours").alias("_max"), F.count("_hours").alias("_plays")
    )
    aggregated = parts.groupBy("user_id").agg(
        F.sum("_sum").alias("total_play_hours"),
        F.max("_max").alias("max_play_hours"),
        F.sum("_plays").alias("unique_games_played"),
        F.count("_bought").alias("games_purchased"),
        *[F.sum(F.when(F.col("_slot") == i, F.col("_sum"))).alias(slot_column(i)) for i in range(n_slots)],
    )
    played = aggregated.where(F.col("unique_games_played") > 0)
    return played.select(
        "user_id",
        "total_play_hours",
        (F.col("total_play_hours") / F.col("unique_games_played")).alias("average_play_hours"),
        "max_play_hours",
        "unique_games_played",
        "games_purchased",
        (F.col("unique_games_played") / F.greatest(F.col("games_purchased"), F.lit(1))).alias(
            "play_to_purchase_ratio"
        ),
        *[F.coalesce(F.col(slot_column(i)), F.lit(0.0)).alias(slot_column(i)) for i in range(n_slots)],
    )


def title_play_stats(log: DataFrame) -> DataFrame:
    """Exact median hours and play-row count per non-null title."""
    rows = play_rows(log).where(F.col("game_name").isNotNull())
    return exact_median(rows, ["game_name"], "value", "median_hours", "player_count")
