"""Persona and cluster reports over scored users and labelled play rows.

* scored users: one row per playing user with ``cluster``/``persona_id`` and
  any features a report needs;
* labelled play rows: every play row with its user's ``persona_id`` - the
  fact table behind the per-title reports.

Percentages are computed on already-aggregated rows (one per persona), so
the un-partitioned window they use never sees more than a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playseg.functions.columns import round_half_even
from playseg.operators.features import play_rows
from playseg.operators.quantiles import DEFAULT_ACCURACY, approx_median, exact_median, grouped_medians

PROFILE_FEATURES = ("total_play_hours", "games_purchased", "max_play_hours", "play_to_purchase_ratio")


def share_of_total(counts: DataFrame, count_col: str, alias: str) -> DataFrame:
    """Each row's count as a percentage of the column total (unrounded)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(alias, F.lit(100.0) * F.col(count_col) / total)


def persona_sizes(scored: DataFrame) -> DataFrame:
    """Users per persona and their share of all scored users."""
    counts = scored.groupBy("persona_id").agg(F.count(F.lit(1)).alias("users"))
    return share_of_total(counts, "users", "pct_users")


def labelled_plays(log: DataFrame, scored: DataFrame) -> DataFrame:
    """Every play row with its user's persona.

    Scored users come from the same play rows, so every row finds its user.
    Both sides are keyed by user; the adaptive planner picks the join
    strategy from measured sizes and splits skewed users.
    """
    plays = play_rows(log).select("user_id", "game_name", F.col("value").alias("hours"))
    return plays.join(scored.select("user_id", "persona_id"), "user_id", "inner").select(
        "user_id", "game_name", "hours", "persona_id"
    )


def title_stats(rows: DataFrame, by: list[str], exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Median hours and play-row count per group and non-null title."""
    titled = rows.where(F.col("game_name").isNotNull())
    keys = [*by, "game_name"]
    if exact:
        return exact_median(titled, keys, "hours", "median_hours", "player_count")
    counts = titled.groupBy(*keys).agg(F.count(F.lit(1)).alias("player_count"))
    return approx_median(titled, keys, "hours", "median_hours", accuracy).join(counts, keys).select(*keys, "median_hours", "player_count")


def rank_titles(stats: DataFrame, by: list[str], k: int, min_players: int) -> DataFrame:
    """Titles with at least ``min_players`` play rows, best ``k`` by median hours per group.

    The support filter comes before ranking; ties go to the title in code-point order.
    """
    order = Window.partitionBy(*by).orderBy(F.desc("median_hours"), F.asc("game_name"))
    supported = stats.where(F.col("player_count") >= min_players)
    ranked = supported.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "game_name", "median_hours", "player_count")


def base_feature_medians(scored: DataFrame, by: list[str], columns: list[str], exact: bool = True) -> DataFrame:
    """Median of each column per group, named ``median_<column>``."""
    return grouped_medians(scored, by, columns, "median_", exact=exact)


def rounded(df: DataFrame, columns: list[str], digits: int) -> DataFrame:
    return df.select(*[round_half_even(F.col(c), digits).alias(c) if c in columns else F.col(c) for c in df.columns])


def cluster_profiles(scored: DataFrame, exact: bool = True) -> DataFrame:
    """Users and medians of raw total hours, purchases, largest hours and ratio per cluster."""
    counts = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))
    medians = base_feature_medians(scored, ["cluster"], list(PROFILE_FEATURES), exact)
    return counts.join(medians, "cluster").select(
        "cluster", "users", *[f"median_{c}" for c in PROFILE_FEATURES]
    )


def persona_rule(profiles: list[dict], n_personas: int = 4) -> dict[int, int]:
    """Name clusters by the business rules.

    Among clusters not yet taken: persona 0 to the largest product of median
    hours and median purchases (a product of medians), persona 1 to the most
    median purchases, persona 2 to the largest median of max hours, persona 3
    to the one left.  Ties go to the lower cluster id.  The ratio is unused.
    """
    if len(profiles) != n_personas or any(p["users"] <= 0 for p in profiles):
        raise ValueError(f"persona rules need exactly {n_personas} non-empty clusters, got {len(profiles)}")
    remaining = {p["cluster"]: p for p in profiles}
    rules = [
        lambda p: p["median_total_play_hours"] * p["median_games_purchased"],
        lambda p: p["median_games_purchased"],
        lambda p: p["median_max_play_hours"],
    ]
    mapping = {}
    for persona_id, rule in enumerate(rules):
        chosen = max(remaining, key=lambda c: (rule(remaining[c]), -c))
        mapping[chosen] = persona_id
        del remaining[chosen]
    (last,) = remaining
    mapping[last] = len(rules)
    return mapping


def derive_persona_map(profiles: DataFrame, n_personas: int = 4) -> DataFrame:
    """Cluster profiles with the persona id the business rules give each cluster.

    The profile table has one row per cluster (four), so the rule runs on the
    driver over those rows, and the plan behind them runs once.
    """
    rows = [r.asDict() for r in profiles.collect()]
    mapping = persona_rule(rows, n_personas)
    names = ("users", "median_total_play_hours", "median_games_purchased", "median_max_play_hours")
    kinds = dict(profiles.dtypes)
    schema = ", ".join(["cluster " + kinds["cluster"], "persona_id int", *(f"{n} {kinds[n]}" for n in names)])
    named = [(r["cluster"], mapping[r["cluster"]], *(r[n] for n in names)) for r in rows]
    return profiles.sparkSession.createDataFrame(named, schema)
