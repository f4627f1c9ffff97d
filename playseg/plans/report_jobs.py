"""Persona and cluster reports of the log scored with the saved model.

The log is scored once per job (``score_log``'s rules); reports are then
plain aggregations of the scored users and of the play rows labelled with
their user's persona.  Medians are exact unless the job name says
``approx`` - those use a bounded-memory sketch whose rank error is at most
1/10000 of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playseg.functions.columns import BASE_FEATURES
from playseg.operators import reports
from playseg.operators.scoring import persona_names
from playseg.plans.scoring_jobs import SCORED_CTES, model_dir_of, scored_users
from playseg.session import table_path, write_table
from playseg.sources.logs import read_typed_log
from playseg.sources.model_store import SegmentationModel, load_model

LABELLED_PLAY_ROWS_SQL = f"""
WITH {SCORED_CTES}
SELECT p.user_id, p.game_name, p.value AS hours, s.persona_id FROM plays p JOIN scored s USING (user_id)
"""

PERSONA_SIZES_SQL = f"""
WITH {SCORED_CTES}
SELECT persona_id, persona, CAST(count(*) AS BIGINT) AS users, 100.0 * count(*) / sum(count(*)) OVER () AS pct_users
FROM scored GROUP BY persona_id, persona
"""

_MEDIANS = ",\n       ".join(f"round_even(median(f.{c}), 1) AS median_{c}" for c in BASE_FEATURES)

PERSONA_MEDIANS_SQL = f"""
WITH {SCORED_CTES}
SELECT s.persona_id, s.persona,
       {_MEDIANS}
FROM scored s JOIN features f USING (user_id) GROUP BY s.persona_id, s.persona
"""

PERSONA_REPORT_SQL = f"""
WITH {SCORED_CTES}
SELECT s.persona_id, s.persona, CAST(count(*) AS BIGINT) AS users,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_users,
       {_MEDIANS}
FROM scored s JOIN features f USING (user_id) GROUP BY s.persona_id, s.persona
"""

PERSONA_TITLE_STATS_SQL = f"""
WITH {SCORED_CTES}
SELECT s.persona_id, p.game_name, median(p.value) AS median_hours, CAST(count(*) AS BIGINT) AS player_count
FROM plays p JOIN scored s USING (user_id) WHERE p.game_name IS NOT NULL GROUP BY s.persona_id, p.game_name
"""

TOP_TITLES_PER_PERSONA_SQL = f"""
WITH {SCORED_CTES},
title_stats AS (
  SELECT s.persona_id, p.game_name, median(p.value) AS median_hours, count(*) AS player_count
  FROM plays p JOIN scored s USING (user_id) WHERE p.game_name IS NOT NULL GROUP BY s.persona_id, p.game_name
  HAVING count(*) >= 10
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY persona_id ORDER BY median_hours DESC, game_name ASC) AS INTEGER) AS rank
  FROM title_stats
)
SELECT persona_id, rank, game_name, median_hours, CAST(player_count AS BIGINT) AS player_count FROM ranked WHERE rank <= 8
"""

CLUSTER_PROFILES_SQL = f"""
WITH {SCORED_CTES}
SELECT s.cluster, CAST(count(*) AS BIGINT) AS users, median(f.total_play_hours) AS median_total_play_hours,
       median(f.games_purchased) AS median_games_purchased, median(f.max_play_hours) AS median_max_play_hours,
       median(f.play_to_purchase_ratio) AS median_play_to_purchase_ratio
FROM scored s JOIN features f USING (user_id) GROUP BY s.cluster
"""


def _scored(spark: SparkSession, data_dir: str, model_dir: str | None, extra: list[str] | None = None):
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    return model, scored_users(spark, data_dir, model, extra)


def _with_persona_name(df: DataFrame, model: SegmentationModel) -> DataFrame:
    name, _ = persona_names(F.col("persona_id"), model)
    cols = [c for c in df.columns if c != "persona_id"]
    return df.select("persona_id", name.alias("persona"), *cols)


def _labelled(spark: SparkSession, data_dir: str, model: SegmentationModel, scored: DataFrame) -> DataFrame:
    return reports.labelled_plays(read_typed_log(spark, data_dir), scored)


def labelled_play_rows(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every play row with its user's persona, written as the fact table of the persona reports."""
    model, scored = _scored(spark, data_dir, model_dir)
    labelled = _labelled(spark, data_dir, model, scored)
    return write_table(labelled, table_path(spark, data_dir, "labelled_play_rows"))


def persona_sizes(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Users per persona and their share of all scored users."""
    model, scored = _scored(spark, data_dir, model_dir)
    return _with_persona_name(reports.persona_sizes(scored), model)


def persona_medians(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Exact median of each base feature per persona, rounded half-even to one decimal."""
    model, scored = _scored(spark, data_dir, model_dir, list(BASE_FEATURES))
    medians = reports.base_feature_medians(scored, ["persona_id"], list(BASE_FEATURES))
    names = [f"median_{c}" for c in BASE_FEATURES]
    return _with_persona_name(reports.rounded(medians, names, 1), model)


def persona_medians_approx(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Users and approximate (sketch) medians of the base features per persona, unrounded."""
    model, scored = _scored(spark, data_dir, model_dir, list(BASE_FEATURES))
    sizes = scored.groupBy("persona_id").agg(F.count(F.lit(1)).alias("users"))
    medians = reports.base_feature_medians(scored, ["persona_id"], list(BASE_FEATURES), exact=False)
    return _with_persona_name(sizes.join(medians, "persona_id"), model)


def persona_title_stats(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Exact median hours and play-row count of every title within every persona."""
    model, scored = _scored(spark, data_dir, model_dir)
    return reports.title_stats(_labelled(spark, data_dir, model, scored), ["persona_id"])


def persona_title_stats_approx(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Approximate median hours and exact play-row count of every title within every persona."""
    model, scored = _scored(spark, data_dir, model_dir)
    return reports.title_stats(_labelled(spark, data_dir, model, scored), ["persona_id"], exact=False)


def _top_titles(spark, data_dir, model, scored, k: int = 8, min_players: int = 10) -> DataFrame:
    stats = reports.title_stats(_labelled(spark, data_dir, model, scored), ["persona_id"])
    return reports.rank_titles(stats, ["persona_id"], k, min_players)


def top_titles_per_persona(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each persona's eight titles with the highest median hours among titles with 10+ play rows."""
    model, scored = _scored(spark, data_dir, model_dir)
    return _top_titles(spark, data_dir, model, scored)


def persona_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Cluster report: persona sizes, shares and rounded base-feature medians.

    Also writes the per-persona top titles (k 8, at least 10 play rows).  The
    model is checked before the log is read; the log is scored once.
    """
    model, scored = _scored(spark, data_dir, model_dir, list(BASE_FEATURES))
    # Score once: every part of the report reads the written scored-user table.
    scored = write_table(scored, table_path(spark, data_dir, "persona_report_scored_users"))
    write_table(_top_titles(spark, data_dir, model, scored), table_path(spark, data_dir, "top_titles_per_persona"))
    sizes = reports.persona_sizes(scored)
    names = [f"median_{c}" for c in BASE_FEATURES]
    medians = reports.rounded(reports.base_feature_medians(scored, ["persona_id"], list(BASE_FEATURES)), names, 1)
    report = sizes.join(medians, "persona_id").select("persona_id", "users", "pct_users", *names)
    return write_table(_with_persona_name(report, model), table_path(spark, data_dir, "persona_report"))


def cluster_profiles(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Users and exact medians of raw behaviour per saved cluster."""
    _, scored = _scored(spark, data_dir, model_dir, list(reports.PROFILE_FEATURES))
    return reports.cluster_profiles(scored)


def cluster_profiles_approx(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Users and approximate medians of raw behaviour per saved cluster."""
    _, scored = _scored(spark, data_dir, model_dir, list(reports.PROFILE_FEATURES))
    return reports.cluster_profiles(scored, exact=False)


def derive_persona_map(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Name today's clusters as personas by the business rules applied to their profiles."""
    _, scored = _scored(spark, data_dir, model_dir, list(reports.PROFILE_FEATURES))
    return reports.derive_persona_map(reports.cluster_profiles(scored))
