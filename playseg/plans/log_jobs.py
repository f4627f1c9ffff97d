"""Jobs over the interaction log: ingest, quality report, per-user and per-title roll-ups.

Each job takes the Spark session and the folder holding the tables
(``play_log`` and, where a saved vocabulary is used, ``model_vocabulary``)
and returns a DataFrame.  Jobs whose result is meant for later jobs also
write it as a Parquet table under the session's output root and return the
written table.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(one view per table); the test-suite runs them in DuckDB as an independent
oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playseg.functions.columns import (
    DEFAULT_TOP_GAMES,
    PLAY,
    PURCHASE,
    coerce_hours,
    is_decimal_text,
    is_infinity_text,
)
from playseg.operators import features as feat
from playseg.operators.titles import title_spellings, with_merged_titles
from playseg.session import scratch_table, table_path, write_table
from playseg.sources.logs import read_raw_log, read_typed_log, table_file
from playseg.sources.model_store import load_vocabulary, model_table_path

# Hours coercion and the typed log in SQL: trimmed decimal text -> number (overflow -> infinity),
# infinity spellings -> infinity, anything else -> 0.
TYPED_LOG_SQL = r"""
typed_log AS (
  SELECT user_id, game_name, behavior,
    CASE
      WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN coalesce(TRY_CAST(t AS DOUBLE),
                      CASE WHEN t LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END)
      WHEN regexp_full_match(lower(t), '[+-]?(inf|infinity)')
        THEN CASE WHEN t LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
      ELSE 0.0
    END AS value
  FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM play_log)
  WHERE user_id IS NOT NULL
),
plays AS (SELECT * FROM typed_log WHERE behavior = 'play')
"""

INGEST_RAW_LOG_SQL = f"WITH {TYPED_LOG_SQL} SELECT user_id, game_name, behavior, value FROM typed_log"

USER_PLAY_STATS_SQL = f"""
WITH {TYPED_LOG_SQL}
SELECT user_id, sum(value) AS total_play_hours, avg(value) AS average_play_hours,
       max(value) AS max_play_hours, CAST(count(*) AS BIGINT) AS play_rows
FROM plays GROUP BY user_id
"""

USER_PURCHASE_COUNTS_SQL = f"""
WITH {TYPED_LOG_SQL}
SELECT user_id, CAST(count(DISTINCT game_name) AS BIGINT) AS games_purchased
FROM typed_log WHERE behavior = 'purchase' GROUP BY user_id
"""

TITLE_HOUR_TOTALS_SQL = f"""
WITH {TYPED_LOG_SQL}
SELECT game_name, sum(value) AS total_hours FROM plays WHERE game_name IS NOT NULL GROUP BY game_name
"""

TOP_TITLE_VOCABULARY_SQL = f"""
WITH {TYPED_LOG_SQL},
totals AS (SELECT game_name, sum(value) AS total_hours FROM plays WHERE game_name IS NOT NULL GROUP BY game_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_hours DESC, game_name ASC) AS rk FROM totals)
SELECT CAST(rk - 1 AS INTEGER) AS slot, game_name, total_hours FROM ranked WHERE rk <= 20
"""

TITLE_PLAY_STATS_SQL = f"""
WITH {TYPED_LOG_SQL}
SELECT game_name, median(value) AS median_hours, CAST(count(*) AS BIGINT) AS player_count
FROM plays WHERE game_name IS NOT NULL GROUP BY game_name
"""


def _slot_sums_sql(vocabulary: str) -> str:
    slots = ",\n".join(
        f"  coalesce(sum(CASE WHEN v.slot = {i} THEN p.value END), 0.0) AS game_{i:02d}" for i in range(20)
    )
    return f"""
SELECT p.user_id,
{slots}
FROM plays p JOIN {vocabulary} v ON p.game_name = v.game_name
GROUP BY p.user_id
"""


USER_TITLE_HOURS_SQL = f"WITH {TYPED_LOG_SQL} {_slot_sums_sql('model_vocabulary')}"


def _features_sql(vocabulary_cte: str, vocabulary: str) -> str:
    slot_cols = ", ".join(f"coalesce(h.game_{i:02d}, 0.0) AS game_{i:02d}" for i in range(20))
    return f"""
WITH {TYPED_LOG_SQL}{vocabulary_cte},
stats AS (SELECT user_id, sum(value) AS total_play_hours, avg(value) AS average_play_hours,
                 max(value) AS max_play_hours, count(*) AS unique_games_played
          FROM plays GROUP BY user_id),
bought AS (SELECT user_id, count(DISTINCT game_name) AS games_purchased
           FROM typed_log WHERE behavior = 'purchase' GROUP BY user_id),
hours AS ({_slot_sums_sql(vocabulary)})
SELECT s.user_id, s.total_play_hours, s.average_play_hours, s.max_play_hours,
       CAST(s.unique_games_played AS BIGINT) AS unique_games_played,
       CAST(coalesce(b.games_purchased, 0) AS BIGINT) AS games_purchased,
       s.unique_games_played / greatest(coalesce(b.games_purchased, 0), 1) AS play_to_purchase_ratio,
       {slot_cols}
FROM stats s LEFT JOIN bought b USING (user_id) LEFT JOIN hours h USING (user_id)
"""


USER_FEATURES_MODEL_VOCABULARY_SQL = _features_sql("", "model_vocabulary")

USER_FEATURES_SQL = _features_sql(
    """,
totals AS (SELECT game_name, sum(value) AS total_hours FROM plays WHERE game_name IS NOT NULL GROUP BY game_name),
learned AS (SELECT game_name, CAST(row_number() OVER (ORDER BY total_hours DESC, game_name ASC) - 1 AS INTEGER) AS slot
            FROM totals QUALIFY slot < 20)""",
    "learned",
)

VOCABULARY_DRIFT_SQL = f"""
WITH {TYPED_LOG_SQL},
totals AS (SELECT game_name, sum(value) AS total_hours FROM plays WHERE game_name IS NOT NULL GROUP BY game_name),
current AS (SELECT game_name, CAST(row_number() OVER (ORDER BY total_hours DESC, game_name ASC) - 1 AS INTEGER) AS slot
            FROM totals QUALIFY slot < 20),
names AS (SELECT game_name FROM model_vocabulary UNION SELECT game_name FROM current)
SELECT n.game_name, m.slot AS model_slot, c.slot AS current_slot, coalesce(t.total_hours, 0.0) AS current_total_hours
FROM names n LEFT JOIN model_vocabulary m USING (game_name) LEFT JOIN current c USING (game_name)
LEFT JOIN totals t USING (game_name)
"""

LOG_QUALITY_SUMMARY_SQL = r"""
WITH r AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM play_log),
flags AS (
  SELECT *,
    regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_num,
    regexp_full_match(lower(t), '[+-]?(inf|infinity)') AS is_inf
  FROM r
),
dup AS (SELECT count(*) - 1 AS extra FROM play_log GROUP BY user_id, game_name, behavior, value, extra),
users AS (SELECT user_id, bool_or(behavior = 'purchase') AS buys, bool_or(behavior = 'play') AS plays
          FROM play_log WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT 'null_user' AS issue, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS rows FROM play_log
UNION ALL SELECT 'null_title', CAST(count(*) FILTER (WHERE game_name IS NULL) AS BIGINT) FROM play_log
UNION ALL SELECT 'unknown_behavior',
  CAST(count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('play', 'purchase')) AS BIGINT) FROM play_log
UNION ALL SELECT 'bad_value',
  CAST(count(*) FILTER (WHERE value IS NULL OR NOT (coalesce(is_num, false) OR coalesce(is_inf, false))) AS BIGINT)
  FROM flags
UNION ALL SELECT 'negative_value',
  CAST(count(*) FILTER (WHERE (is_num AND TRY_CAST(t AS DOUBLE) < 0) OR (is_num AND TRY_CAST(t AS DOUBLE) IS NULL
        AND t LIKE '-%') OR (is_inf AND t LIKE '-%')) AS BIGINT) FROM flags
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(extra), 0) AS BIGINT) FROM dup
UNION ALL SELECT 'purchase_only_user', CAST(count(*) FILTER (WHERE buys AND NOT plays) AS BIGINT) FROM users
"""


def ingest_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log table: explicit five-field schema, null users dropped, hours coerced; written for later jobs."""
    log = read_typed_log(spark, data_dir)
    return write_table(log, table_path(spark, data_dir, "typed_log"))


def merge_title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of a title and the name it goes under; also writes the typed log with the merged names."""
    log = read_typed_log(spark, data_dir)
    spellings = scratch_table(title_spellings(log), "title_spellings")
    write_table(with_merged_titles(log, spellings), table_path(spark, data_dir, "merged_title_log"))
    return spellings


def log_quality(raw: DataFrame) -> DataFrame:
    """Count of each kind of dirty row in the raw log.

    Seven issues, always all present.  One aggregation counts raw rows, another
    distinct rows and users, and the single-row results are stacked with a union.
    """
    value = F.col("value")
    parses = F.coalesce(is_decimal_text(value) | is_infinity_text(value), F.lit(False))
    row_issues = {
        "null_user": F.col("user_id").isNull(),
        "null_title": F.col("game_name").isNull(),
        "unknown_behavior": ~F.coalesce(F.col("behavior").isin(PLAY, PURCHASE), F.lit(False)),
        "bad_value": ~parses,
        "negative_value": parses & (coerce_hours(value) < 0),
    }
    counts = raw.agg(*[F.count_if(cond).alias(name) for name, cond in row_issues.items()])
    per_row = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).alias("rows")) for n in row_issues])
        ).alias("i")
    ).select("i.issue", "i.rows")
    # All but the user as one text, which takes less room than four; lengths keep different rows different.
    fields = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in raw.columns[1:]]
    buys, plays = (F.coalesce(F.col("behavior") == kind, F.lit(False)) for kind in (PURCHASE, PLAY))
    rows = raw.select("user_id", F.concat(*fields).alias("fields"), F.when(buys, 1).when(plays, 2).otherwise(0).alias("kind"))
    # One exchange by user serves both distinct rows and users; rows without a user would all meet in one task there.
    users = (
        rows.where(F.col("user_id").isNotNull())
        .repartition("user_id")
        .groupBy("user_id", "fields", "kind")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum(F.col("count") - 1).alias("again"),
            F.bool_or(F.col("kind") == 1).alias("buys"),
            F.bool_or(F.col("kind") == 2).alias("plays"),
        )
        .agg(
            F.sum("again").alias("repeated_row"),
            F.count_if(F.col("buys") & ~F.col("plays")).alias("purchase_only_user"),
        )
    )
    nameless = rows.where(F.col("user_id").isNull()).groupBy("fields").count().agg(F.sum(F.col("count") - 1).alias("repeated_row"))
    per_user = (
        users.unionByName(nameless, allowMissingColumns=True)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("repeated_row", "purchase_only_user")])
        .unpivot([], ["repeated_row", "purchase_only_user"], "issue", "rows")
    )
    report = per_row.unionByName(per_user)
    return report.select("issue", F.col("rows").cast("long").alias("rows"))


def log_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each kind of dirty row in the raw log; written next to the typed log."""
    report = log_quality(read_raw_log(spark, table_file(data_dir, "play_log")))
    return write_table(report.coalesce(1), table_path(spark, data_dir, "log_quality_summary"))


def user_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, average and largest hours and the play-row count per playing user."""
    return feat.play_stats(read_typed_log(spark, data_dir))


def user_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles bought per user."""
    return feat.purchase_counts(read_typed_log(spark, data_dir))


def title_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours played per title."""
    return feat.title_hour_totals(read_typed_log(spark, data_dir))


def learn_vocabulary(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_GAMES) -> DataFrame:
    """The ``n`` most-played titles of the log, written as the vocabulary table."""
    vocabulary = feat.top_titles(read_typed_log(spark, data_dir), n)
    return write_table(vocabulary.coalesce(1), table_path(spark, data_dir, "vocabulary"))


def top_title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the vocabulary (20 titles with most hours) and freeze it as a table."""
    return learn_vocabulary(spark, data_dir, DEFAULT_TOP_GAMES)


def titles_of(vocabulary: DataFrame) -> list[str]:
    """Titles by slot of a vocabulary table (at most ``n_top_games`` rows)."""
    return [r["game_name"] for r in vocabulary.orderBy("slot").collect()]


def user_title_hours(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per-user hours on the saved model's vocabulary titles, one column per slot."""
    titles = load_vocabulary(spark, model_dir or data_dir)
    return feat.user_title_hours(read_typed_log(spark, data_dir), titles)


def model_vocabulary_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The 26 features per playing user against the saved vocabulary (not written)."""
    titles = load_vocabulary(spark, model_dir or data_dir)
    return feat.user_features(read_typed_log(spark, data_dir), titles)


def user_features_model_vocabulary(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The 26 features per playing user against the saved vocabulary, written as the feature table."""
    features = model_vocabulary_features(spark, data_dir, model_dir)
    return write_table(features, table_path(spark, data_dir, "user_features_model_vocabulary"))


def user_features(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_GAMES) -> DataFrame:
    """Learn the vocabulary from the log, write it, then build and write the 26 features per user."""
    vocabulary = learn_vocabulary(spark, data_dir, n)
    titles = titles_of(vocabulary)
    features = feat.user_features(read_typed_log(spark, data_dir), titles)
    return write_table(features, table_path(spark, data_dir, "user_features"))


def title_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median hours and play-row count per title."""
    return feat.title_play_stats(read_typed_log(spark, data_dir))


def vocabulary_drift(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Saved vocabulary against today's top titles: slots in each and today's hours.

    All three inputs are per-title tables (bounded by the title catalogue);
    the adaptive planner broadcasts them by their measured size.
    """
    log = read_typed_log(spark, data_dir)
    totals = feat.title_hour_totals(log)
    current = feat.top_titles(log, DEFAULT_TOP_GAMES).select("game_name", F.col("slot").alias("current_slot"))
    model = spark.read.parquet(model_table_path(model_dir or data_dir, "model_vocabulary")).select(
        "game_name", F.col("slot").alias("model_slot")
    )
    names = model.select("game_name").union(current.select("game_name")).distinct()
    return (
        names.join(model, "game_name", "left")
        .join(current, "game_name", "left")
        .join(totals, "game_name", "left")
        .select(
            "game_name",
            "model_slot",
            "current_slot",
            F.coalesce(F.col("total_hours"), F.lit(0.0)).alias("current_total_hours"),
        )
    )
