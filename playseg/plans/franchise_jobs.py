"""Franchise deep-dive jobs: one title family across the personas of the saved model.

Every job takes an optional ``pattern`` (the franchise's regular
expression, case-sensitive search) and, where it studies one persona,
``persona_id`` (default 2, players focused on one title or franchise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playseg.operators import franchise as fr
from playseg.plans.report_jobs import _scored, _with_persona_name
from playseg.plans.scoring_jobs import SCORED_CTES
from playseg.session import scratch_table, table_path, write_table
from playseg.sources.logs import read_typed_log

DEFAULT_PATTERN = fr.DEFAULT_PATTERN
SPECIALIST_PERSONA = fr.SPECIALIST_PERSONA

# Franchise rows (the pattern as written in SQL), per-user franchise stats and the specialist split.
_FRANCHISE_CTES = f"""{SCORED_CTES},
fplays AS (SELECT * FROM plays WHERE coalesce(regexp_matches(game_name, 'Pitch Gaffer'), false)),
fusers AS (
  SELECT f.user_id, s.persona_id, s.persona, sum(f.value) AS hours, count(DISTINCT f.game_name) AS editions
  FROM fplays f JOIN scored s USING (user_id) GROUP BY f.user_id, s.persona_id, s.persona
),
splays AS (
  SELECT p.*, coalesce(regexp_matches(p.game_name, 'Pitch Gaffer'), false) AS is_fr
  FROM plays p JOIN scored s USING (user_id) WHERE s.persona_id = 2
)"""

FRANCHISE_USERS_SQL = f"WITH {_FRANCHISE_CTES} SELECT user_id, persona_id FROM fusers"

FRANCHISE_PLAY_ROWS_SQL = f"""
WITH {_FRANCHISE_CTES}
SELECT f.user_id, f.game_name, f.value AS hours, s.persona_id, x.total_play_hours, x.games_purchased
FROM fplays f JOIN scored s USING (user_id) JOIN features x USING (user_id)
"""

FRANCHISE_DISTRIBUTION_SQL = f"""
WITH {_FRANCHISE_CTES}
SELECT persona_id, persona, CAST(count(*) AS BIGINT) AS users,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_of_franchise_users
FROM fusers GROUP BY persona_id, persona
"""

FRANCHISE_PENETRATION_SQL = f"""
WITH {_FRANCHISE_CTES}
SELECT CAST((SELECT count(*) FROM fusers) AS BIGINT) AS franchise_users,
       CAST((SELECT count(*) FROM scored) AS BIGINT) AS playing_users,
       100.0 * (SELECT count(*) FROM fusers) / (SELECT count(*) FROM scored) AS pct_of_playing_users
"""

FRANCHISE_HOURS_BY_PERSONA_SQL = f"""
WITH {_FRANCHISE_CTES}
SELECT persona_id, persona, round_even(median(hours), 1) AS median_franchise_hours,
       round_even(avg(hours), 1) AS mean_franchise_hours, round_even(max(hours), 1) AS max_franchise_hours,
       CAST(count(*) AS BIGINT) AS player_count
FROM fusers GROUP BY persona_id, persona
"""

FRANCHISE_EDITIONS_BY_PERSONA_SQL = f"""
WITH {_FRANCHISE_CTES}
SELECT persona_id, persona, round_even(median(editions), 2) AS median_editions_played,
       round_even(avg(editions), 2) AS mean_editions_played,
       round_even(CAST(max(editions) AS DOUBLE), 2) AS max_editions_played
FROM fusers GROUP BY persona_id, persona
"""

FRANCHISE_EDITIONS_BOUGHT_VS_PLAYED_SQL = f"""
WITH {_FRANCHISE_CTES},
titles AS (SELECT user_id, game_name, bool_or(behavior = 'purchase') AS bought, bool_or(behavior = 'play') AS played
           FROM typed_log WHERE behavior IN ('play', 'purchase') AND regexp_matches(game_name, 'Pitch Gaffer') GROUP BY ALL),
per_user AS (SELECT user_id, count_if(bought) AS b, count_if(played) AS p, count_if(bought AND NOT played) AS u
             FROM titles GROUP BY user_id)
SELECT persona_id, persona, count(*) AS users, round_even(median(b), 2) AS median_editions_bought,
       round_even(avg(b), 2) AS mean_editions_bought, round_even(median(p), 2) AS median_editions_played,
       round_even(avg(p), 2) AS mean_editions_played, CAST(sum(u) AS BIGINT) AS unplayed_editions
FROM per_user JOIN scored USING (user_id) GROUP BY persona_id, persona
"""

FRANCHISE_REPORT_SQL = f"""
WITH {_FRANCHISE_CTES}
SELECT persona_id, persona, CAST(count(*) AS BIGINT) AS franchise_users,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_of_franchise_users,
       round_even(median(hours), 1) AS median_franchise_hours,
       round_even(avg(hours), 1) AS mean_franchise_hours, round_even(max(hours), 1) AS max_franchise_hours,
       round_even(median(editions), 2) AS median_editions_played,
       round_even(avg(editions), 2) AS mean_editions_played,
       round_even(CAST(max(editions) AS DOUBLE), 2) AS max_editions_played
FROM fusers GROUP BY persona_id, persona
"""

SPECIALIST_FRANCHISE_USERS_SQL = f"""
WITH {_FRANCHISE_CTES}
SELECT 2 AS persona_id, CAST((SELECT count(*) FROM scored WHERE persona_id = 2) AS BIGINT) AS users,
       CAST(count(DISTINCT user_id) FILTER (WHERE is_fr) AS BIGINT) AS users_with_franchise,
       CAST(count(DISTINCT user_id) FILTER (WHERE NOT is_fr) AS BIGINT) AS users_with_other
FROM splays
"""

SPECIALIST_FRANCHISE_SHARE_SQL = f"""
WITH {_FRANCHISE_CTES},
t AS (SELECT coalesce(sum(value) FILTER (WHERE is_fr), 0.0) AS fh,
             coalesce(sum(value) FILTER (WHERE NOT is_fr), 0.0) AS oh FROM splays)
SELECT 2 AS persona_id, fh AS franchise_hours, oh AS other_hours,
       CASE WHEN fh + oh <> 0 THEN 100.0 * fh / (fh + oh) END AS franchise_pct FROM t
"""

TOP_OTHER_TITLES_SPECIALIST_SQL = f"""
WITH {_FRANCHISE_CTES},
t AS (SELECT game_name, median(value) AS median_hours, count(*) AS player_count
      FROM splays WHERE NOT is_fr AND game_name IS NOT NULL GROUP BY game_name HAVING count(*) >= 3)
SELECT CAST(row_number() OVER (ORDER BY median_hours DESC, game_name ASC) AS INTEGER) AS rank,
       game_name, median_hours, CAST(player_count AS BIGINT) AS player_count
FROM t QUALIFY rank <= 10
"""


def _inputs(spark, data_dir, model_dir, name, extra=None):
    """Model, scored users and the typed log of one job.

    The scored users are written once (a per-user table, far smaller than the
    log) so the several passes of a report - exact medians, semi joins - read
    them instead of re-running the feature aggregation and scoring.
    """
    model, scored = _scored(spark, data_dir, model_dir, extra)
    scored = write_table(scored, table_path(spark, data_dir, f"{name}_scored_users"))
    return model, scored, read_typed_log(spark, data_dir)


def franchise_users(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                    pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Users with at least one franchise play row, with their persona."""
    _, scored, log = _inputs(spark, data_dir, model_dir, "franchise_users")
    return fr.franchise_users(log, scored, pattern)


def franchise_play_rows(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Franchise play rows with the player's persona, total hours and purchases."""
    _, scored, log = _inputs(spark, data_dir, model_dir, "franchise_play_rows", ["total_play_hours", "games_purchased"])
    return fr.enrich_franchise_plays(log, scored, pattern)


def franchise_distribution(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Franchise players per persona and their share of all franchise players."""
    model, scored, log = _inputs(spark, data_dir, model_dir, "franchise_distribution")
    stats = fr.franchise_user_stats(log, scored, pattern)
    return _with_persona_name(fr.franchise_distribution(stats), model)


def franchise_penetration(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Share of all playing users who played the franchise."""
    _, scored, log = _inputs(spark, data_dir, model_dir, "franchise_penetration")
    return fr.franchise_penetration(fr.franchise_user_stats(log, scored, pattern), scored)


def franchise_hours_by_persona(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per persona: exact median, mean and max franchise hours per player (one decimal) and players."""
    model, scored, log = _inputs(spark, data_dir, model_dir, "franchise_hours_by_persona")
    return _with_persona_name(fr.franchise_hours(fr.franchise_user_stats(log, scored, pattern)), model)


def franchise_hours_approx(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """As franchise_hours_by_persona, unrounded, with a sketch median for very large player counts."""
    model, scored, log = _inputs(spark, data_dir, model_dir, "franchise_hours_approx")
    stats = fr.franchise_user_stats(log, scored, pattern)
    return _with_persona_name(fr.franchise_hours(stats, exact=False, digits=None), model)


def franchise_editions_by_persona(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                  pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per persona: median, mean and max distinct franchise editions played per player (two decimals)."""
    model, scored, log = _inputs(spark, data_dir, model_dir, "franchise_editions_by_persona")
    return _with_persona_name(fr.franchise_editions(fr.franchise_user_stats(log, scored, pattern)), model)


def franchise_editions_bought_vs_played(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                        pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per persona: franchise editions bought against editions played, to tell collectors from players."""
    model, scored, log = _inputs(spark, data_dir, model_dir, "franchise_editions_bought_vs_played")
    return _with_persona_name(fr.editions_bought_and_played(log, scored, pattern), model)


def specialist_franchise_users(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               pattern: str = DEFAULT_PATTERN, persona_id: int = SPECIALIST_PERSONA) -> DataFrame:
    """Within one persona: its users, those playing the franchise and those playing anything else."""
    _, scored, log = _inputs(spark, data_dir, model_dir, "specialist_franchise_users")
    return fr.segment_franchise_users(fr.segment_play_split(log, scored, persona_id, pattern), persona_id)


def specialist_franchise_share(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               pattern: str = DEFAULT_PATTERN, persona_id: int = SPECIALIST_PERSONA) -> DataFrame:
    """Within one persona: franchise hours, other hours and the franchise percentage."""
    _, scored, log = _inputs(spark, data_dir, model_dir, "specialist_franchise_share")
    return fr.segment_franchise_share(fr.segment_play_split(log, scored, persona_id, pattern), persona_id)


def top_other_titles_specialist(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                pattern: str = DEFAULT_PATTERN, persona_id: int = SPECIALIST_PERSONA,
                                k: int = 10, min_players: int = 3) -> DataFrame:
    """One persona's top non-franchise titles by median hours among titles with enough play rows."""
    _, scored, log = _inputs(spark, data_dir, model_dir, "top_other_titles_specialist")
    return fr.top_other_titles(log, scored, persona_id, pattern, k, min_players)


def franchise_report(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                     pattern: str = DEFAULT_PATTERN, persona_id: int = SPECIALIST_PERSONA) -> DataFrame:
    """Franchise deep dive per persona: players, share, hours per player and editions played.

    Scores the log once (the side reports read the written scored users),
    writes the penetration, the specialist
    split and top other titles next to the report, and returns the report.
    """
    model, scored, log = _inputs(spark, data_dir, model_dir, "franchise_report")
    # Both are read by several of the reports below.
    stats = scratch_table(fr.franchise_user_stats(log, scored, pattern), "franchise_user_stats")
    split = scratch_table(fr.segment_play_split(log, scored, persona_id, pattern), "segment_play_split")
    side = {
        "franchise_penetration": fr.franchise_penetration(stats, scored),
        "specialist_franchise_users": fr.segment_franchise_users(split, persona_id),
        "specialist_franchise_share": fr.segment_franchise_share(split, persona_id),
        "top_other_titles_specialist": fr.top_other_titles(log, scored, persona_id, pattern),
    }
    for name, df in side.items():
        write_table(df.coalesce(1), table_path(spark, data_dir, name))
    dist = fr.franchise_distribution(stats).withColumnRenamed("users", "franchise_users")
    hours = fr.franchise_hours(stats).drop("player_count")
    editions = fr.franchise_editions(stats)
    report = dist.join(hours, "persona_id").join(editions, "persona_id")
    report = _with_persona_name(report, model)
    return write_table(report.coalesce(1), table_path(spark, data_dir, "franchise_report"))

