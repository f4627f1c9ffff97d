"""Franchise analysis: how the players of one title family spread over personas.

A title belongs to the franchise when a case-sensitive regular-expression
search for the pattern finds a match anywhere in it; a null title never
matches.  Only play rows count.

Plans aggregate before they join: franchise rows are filtered at the scan,
rolled up per user (map-side partial aggregation), and only then joined to
the per-user persona table.  Raw play rows are joined to personas only where
a report really needs row-level values (the per-title medians of one persona).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playseg.functions.columns import franchise_match, round_half_even
from playseg.operators.features import play_rows
from playseg.operators.quantiles import DEFAULT_ACCURACY, approx_median, exact_median, grouped_medians
from playseg.operators.reports import rank_titles, share_of_total, title_stats
from playseg.session import scratch_table

DEFAULT_PATTERN = "Pitch Gaffer"
SPECIALIST_PERSONA = 2


def franchise_plays(log: DataFrame, pattern: str) -> DataFrame:
    """Play rows of franchise titles: user_id, game_name, hours."""
    plays = play_rows(log).where(franchise_match(F.col("game_name"), pattern))
    return plays.select("user_id", "game_name", F.col("value").alias("hours"))


def franchise_user_stats(log: DataFrame, scored: DataFrame, pattern: str) -> DataFrame:
    """One row per franchise player: persona_id, franchise hours and distinct editions played."""
    per_user = (
        franchise_plays(log, pattern)
        .groupBy("user_id")
        .agg(F.sum("hours").alias("franchise_hours"), F.count_distinct("game_name").alias("editions"))
    )
    return per_user.join(scored.select("user_id", "persona_id"), "user_id")


def franchise_users(log: DataFrame, scored: DataFrame, pattern: str) -> DataFrame:
    return franchise_user_stats(log, scored, pattern).select("user_id", "persona_id")


def enrich_franchise_plays(log: DataFrame, users: DataFrame, pattern: str) -> DataFrame:
    """Franchise play rows with the player's persona, total hours and purchases (repeats kept)."""
    info = users.select("user_id", "persona_id", "total_play_hours", "games_purchased")
    return franchise_plays(log, pattern).join(info, "user_id").select(
        "user_id", "game_name", "hours", "persona_id", "total_play_hours", "games_purchased"
    )


def franchise_distribution(stats: DataFrame) -> DataFrame:
    """Franchise players per persona and their share of all franchise players."""
    counts = stats.groupBy("persona_id").agg(F.count(F.lit(1)).alias("users"))
    return share_of_total(counts, "users", "pct_of_franchise_users")


def franchise_penetration(stats: DataFrame, scored: DataFrame) -> DataFrame:
    """Franchise players, all playing users and the franchise share (one row).

    Both counts are global aggregates; their single rows are combined by a
    union and a second aggregate rather than a join.
    """
    fr = stats.agg(F.count(F.lit(1)).alias("franchise_users")).select(
        "franchise_users", F.lit(None).cast("long").alias("playing_users")
    )
    everyone = scored.agg(F.count(F.lit(1)).alias("playing_users")).select(
        F.lit(None).cast("long").alias("franchise_users"), "playing_users"
    )
    both = fr.unionByName(everyone).agg(
        F.max("franchise_users").alias("franchise_users"), F.max("playing_users").alias("playing_users")
    )
    return both.select(
        "franchise_users",
        "playing_users",
        (F.lit(100.0) * F.col("franchise_users") / F.col("playing_users")).alias("pct_of_playing_users"),
    )


def _spread(stats: DataFrame, column: str, names: tuple[str, str, str], exact: bool, accuracy: int) -> DataFrame:
    median_name, mean_name, max_name = names
    moments = stats.groupBy("persona_id").agg(
        F.avg(column).alias(mean_name), F.max(column).cast("double").alias(max_name), F.count(F.lit(1)).alias("_users")
    )
    if exact:
        medians = exact_median(stats, ["persona_id"], column, median_name)
    else:
        medians = approx_median(stats, ["persona_id"], column, median_name, accuracy)
    return moments.join(medians, "persona_id")


def franchise_hours(stats: DataFrame, exact: bool = True, digits: int | None = 1,
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per persona: median, mean and max of per-player franchise hours, and the player count."""
    names = ("median_franchise_hours", "mean_franchise_hours", "max_franchise_hours")
    spread = _spread(stats, "franchise_hours", names, exact, accuracy)
    cols = [round_half_even(F.col(n), digits).alias(n) if digits is not None else F.col(n) for n in names]
    return spread.select("persona_id", *cols, F.col("_users").alias("player_count"))


def franchise_editions(stats: DataFrame, digits: int = 2) -> DataFrame:
    """Per persona: median, mean and max of distinct franchise titles played per player."""
    names = ("median_editions_played", "mean_editions_played", "max_editions_played")
    spread = _spread(stats, "editions", names, True, DEFAULT_ACCURACY)
    return spread.select("persona_id", *[round_half_even(F.col(n), digits).alias(n) for n in names])


def editions_bought_and_played(log: DataFrame, scored: DataFrame, pattern: str, digits: int = 2) -> DataFrame:
    """Per persona: users with any edition, editions bought and played per user, and bought ones never played."""
    rows = log.where(franchise_match(F.col("game_name"), pattern) & F.col("behavior").isin("play", "purchase"))
    bought, played = (F.max(F.col("behavior") == b) for b in ("purchase", "play"))
    titles = rows.groupBy("user_id", "game_name").agg(bought.alias("bought"), played.alias("played"))
    counts = titles.groupBy("user_id").agg(
        F.count_if("bought").alias("editions_bought"), F.count_if("played").alias("editions_played"),
        F.count_if(F.col("bought") & ~F.col("played")).alias("unplayed"),
    )
    # Read for the medians and for the sums.
    users = scratch_table(counts.join(scored.select("user_id", "persona_id"), "user_id"), "editions_per_user")
    columns = ["editions_bought", "editions_played"]
    sums = users.groupBy("persona_id").agg(
        F.count("*").alias("users"), *(F.avg(c).alias(f"mean_{c}") for c in columns), F.sum("unplayed").alias("unplayed_editions")
    )
    spread = [round_half_even(F.col(f"{kind}_{c}"), digits).alias(f"{kind}_{c}") for c in columns for kind in ("median", "mean")]
    return sums.join(grouped_medians(users, ["persona_id"], columns), "persona_id").select("persona_id", "users", *spread, "unplayed_editions")


def segment_play_split(log: DataFrame, scored: DataFrame, persona_id: int, pattern: str) -> DataFrame:
    """Per user of one persona: franchise/other play flags and hours (null titles count as other)."""
    fr = franchise_match(F.col("game_name"), pattern)
    per_user = (
        play_rows(log)
        .groupBy("user_id")
        .agg(
            F.bool_or(fr).alias("has_franchise"),
            F.bool_or(~fr).alias("has_other"),
            F.sum(F.when(fr, F.col("value"))).alias("franchise_hours"),
            F.sum(F.when(~fr, F.col("value"))).alias("other_hours"),
        )
    )
    members = scored.where(F.col("persona_id") == persona_id).select("user_id")
    return members.join(per_user, "user_id")


def segment_franchise_users(split: DataFrame, persona_id: int) -> DataFrame:
    """Users of the persona, those with a franchise play row and those with any other play row."""
    return split.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("has_franchise").alias("users_with_franchise"),
        F.count_if("has_other").alias("users_with_other"),
    ).select(F.lit(persona_id).alias("persona_id"), "users", "users_with_franchise", "users_with_other")


def segment_franchise_share(split: DataFrame, persona_id: int) -> DataFrame:
    """Franchise hours against all other hours within the persona (percent null when no hours)."""
    totals = split.agg(
        F.coalesce(F.sum("franchise_hours"), F.lit(0.0)).alias("franchise_hours"),
        F.coalesce(F.sum("other_hours"), F.lit(0.0)).alias("other_hours"),
    )
    total = F.col("franchise_hours") + F.col("other_hours")
    return totals.select(
        F.lit(persona_id).alias("persona_id"),
        "franchise_hours",
        "other_hours",
        F.when(total != 0, F.lit(100.0) * F.col("franchise_hours") / total).alias("franchise_pct"),
    )


def top_other_titles(log: DataFrame, scored: DataFrame, persona_id: int, pattern: str,
                     k: int = 10, min_players: int = 3) -> DataFrame:
    """The persona's non-franchise titles with the highest median hours (support filter first)."""
    members = scored.where(F.col("persona_id") == persona_id).select("user_id")
    plays = play_rows(log).where(
        F.col("game_name").isNotNull() & ~franchise_match(F.col("game_name"), pattern)
    )
    rows = plays.join(members, "user_id", "left_semi").select("game_name", F.col("value").alias("hours"))
    stats = title_stats(rows, [])
    return rank_titles(stats, [], k, min_players)
