"""Offers for the users of one persona of the saved model: bundles, add-ons, reminders.

Personas by id: 1 buyers of many titles, 2 players focused on one title, 3 light players.  The users are
scored once per run and written, since each job reads them more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playseg.operators import audiences
from playseg.operators.franchise import DEFAULT_PATTERN
from playseg.plans.scoring_jobs import SCORED_CTES, model_dir_of, scored_users
from playseg.session import scratch_table
from playseg.sources.logs import read_typed_log
from playseg.sources.model_store import load_model

STARTER_BUNDLE_PAIRS_SQL = f"""
WITH {SCORED_CTES},
light AS (SELECT user_id FROM scored WHERE persona_id = 3),
owned AS (SELECT DISTINCT user_id, game_name FROM typed_log JOIN light USING (user_id)
          WHERE behavior = 'purchase' AND game_name IS NOT NULL),
buyers AS (SELECT game_name, count(*) AS n FROM owned GROUP BY game_name),
pairs AS (SELECT a.game_name AS title_a, b.game_name AS title_b, count(*) AS n
          FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.game_name < b.game_name GROUP BY 1, 2)
SELECT title_a, title_b, p.n AS users_both, a.n AS users_a, b.n AS users_b,
       p.n * (SELECT count(*) FROM light)::DOUBLE / (a.n * b.n) AS lift
FROM pairs p JOIN buyers a ON title_a = a.game_name JOIN buyers b ON title_b = b.game_name
"""

ANCHOR_TITLE_OFFERS_SQL = f"""
WITH {SCORED_CTES},
hours_of AS (SELECT user_id, game_name, sum(value) AS h FROM plays JOIN scored USING (user_id)
             WHERE persona_id = 2 AND game_name IS NOT NULL GROUP BY ALL),
most AS (SELECT user_id, max(h) AS top FROM hours_of GROUP BY user_id),
anchors AS (SELECT user_id, min(game_name) AS game_name FROM hours_of JOIN most USING (user_id)
            WHERE h >= top - 1e-9 * abs(top) GROUP BY user_id)
SELECT user_id, game_name, h AS anchor_hours,
       CASE WHEN total_play_hours <> 0 THEN 100 * h / total_play_hours END AS pct_of_hours
FROM anchors JOIN hours_of USING (user_id, game_name) JOIN stats USING (user_id)
"""

UNPLAYED_BACKLOG_REMINDERS_SQL = f"""
WITH {SCORED_CTES}
SELECT user_id, game_name FROM typed_log JOIN scored USING (user_id)
WHERE persona_id = 1 AND behavior = 'purchase' AND game_name IS NOT NULL
EXCEPT SELECT user_id, game_name FROM plays WHERE value > 0
"""

TITLE_PERSONA_LIFT_SQL = f"""
WITH {SCORED_CTES},
players AS (SELECT game_name, persona_id, count(DISTINCT user_id) AS n FROM plays JOIN scored USING (user_id)
            WHERE game_name IS NOT NULL GROUP BY ALL),
shares AS (SELECT persona_id, 100.0 * count(*) / (SELECT count(*) FROM scored) AS pct FROM scored GROUP BY persona_id),
titles AS (SELECT game_name, count(DISTINCT user_id) AS n FROM plays GROUP BY game_name)
SELECT game_name, persona_id, p.n AS players, t.n AS title_players, 100.0 * p.n / t.n AS pct_of_players,
       s.pct AS pct_of_users, 100.0 * p.n / t.n / s.pct AS lift
FROM players p JOIN titles t USING (game_name) JOIN shares s USING (persona_id)
"""

EDITION_UPGRADE_OFFERS_SQL = f"""
WITH {SCORED_CTES},
editions AS (SELECT user_id, game_name, behavior, CAST(right(game_name, 4) AS INTEGER) AS year FROM typed_log
             WHERE behavior IN ('play', 'purchase') AND regexp_matches(game_name, 'Pitch Gaffer')
               AND regexp_matches(game_name, ' [0-9]{{4}}\\z')),
newest AS (SELECT game_name, year FROM editions ORDER BY year DESC, game_name LIMIT 1)
SELECT user_id, e.game_name AS last_edition, e.year AS last_year, n.game_name AS offered_edition
FROM editions e JOIN scored USING (user_id), newest n
WHERE persona_id = 2 AND behavior = 'play'
  AND user_id NOT IN (SELECT user_id FROM editions WHERE year = (SELECT year FROM newest))
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY e.year DESC, e.game_name) = 1
"""


def _scored(spark: SparkSession, data_dir: str, model_dir: str | None) -> DataFrame:
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    return scratch_table(scored_users(spark, data_dir, model).select("user_id", "persona_id"), "audience")


def _users(spark: SparkSession, data_dir: str, model_dir: str | None, persona_id: int) -> DataFrame:
    return _scored(spark, data_dir, model_dir).where(f"persona_id = {persona_id}").select("user_id")


def starter_bundle_pairs(spark: SparkSession, data_dir: str, model_dir: str | None = None, persona_id: int = 3) -> DataFrame:
    """Titles that light players buy together, for starter bundles."""
    return audiences.title_pairs(read_typed_log(spark, data_dir), _users(spark, data_dir, model_dir, persona_id))


def anchor_title_offers(spark: SparkSession, data_dir: str, model_dir: str | None = None, persona_id: int = 2) -> DataFrame:
    """The title that each focused player plays most, to offer add-ons for it."""
    return audiences.anchor_titles(read_typed_log(spark, data_dir), _users(spark, data_dir, model_dir, persona_id))


def unplayed_backlog_reminders(spark: SparkSession, data_dir: str, model_dir: str | None = None, persona_id: int = 1) -> DataFrame:
    """Titles that buyers of many titles own but never played, for reminders."""
    return audiences.unplayed_titles(read_typed_log(spark, data_dir), _users(spark, data_dir, model_dir, persona_id))


def title_persona_lift(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Titles whose players belong to a persona more often than all users do."""
    return audiences.title_lift(read_typed_log(spark, data_dir), _scored(spark, data_dir, model_dir))


def edition_upgrade_offers(spark: SparkSession, data_dir: str, model_dir: str | None = None, persona_id: int = 2,
                           pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The newest edition of the franchise for focused players who have only older ones."""
    return audiences.edition_upgrades(read_typed_log(spark, data_dir), _users(spark, data_dir, model_dir, persona_id), pattern)
