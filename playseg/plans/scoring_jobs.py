"""Scoring the log with the saved model, and the stages of that scoring.

``score_log`` gives every playing user a cluster and persona.  The stage
jobs (transform, standardise, project, nearest centroid) expose the same
pipeline step by step for inspection, and ``cluster_cohesion`` measures how
well today's users fit the saved centroids.

The model is checked before anything is read from the log: a missing table
or an inconsistent model stops the job (``ModelError``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playseg.functions.columns import BASE_FEATURES, slot_column
from playseg.operators import features as feat
from playseg.operators import scoring
from playseg.plans.log_jobs import USER_FEATURES_MODEL_VOCABULARY_SQL
from playseg.session import scratch_table, table_path, write_table
from playseg.sources.logs import read_raw_log, read_typed_log, typed_log
from playseg.sources.model_store import SegmentationModel, load_model, model_table_path
from playseg.sources.model_store import load_model_check as model_check
from playseg.streaming.tables import UpsertTable

# Features against the saved vocabulary, then the saved transform, projection and nearest centroid.
_FEATURE_BODY = USER_FEATURES_MODEL_VOCABULARY_SQL.strip()[len("WITH") :]
_FEATURE_CTES, _FEATURE_SELECT = _FEATURE_BODY.rsplit("\nSELECT", 1)
_FEATURE_COLUMNS = ", ".join(
    [
        "total_play_hours",
        "average_play_hours",
        "max_play_hours",
        "unique_games_played",
        "games_purchased",
        "play_to_purchase_ratio",
    ]
    + [f"game_{i:02d}" for i in range(20)]
)
SCORED_CTES = f"""{_FEATURE_CTES},
features AS (SELECT{_FEATURE_SELECT}),
long AS (
  UNPIVOT (SELECT user_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURE_COLUMNS.split(", "))}
           FROM features)
  ON {_FEATURE_COLUMNS} INTO NAME feature VALUE x
),
psi AS (
  SELECT l.user_id, m.position, m.mean, m.scale, m.pca_center,
    CASE WHEN l.x >= 0 THEN
           CASE WHEN abs(m.yj_lambda) < 2.220446049250313e-16 THEN ln(1 + l.x)
                ELSE (pow(1 + l.x, m.yj_lambda) - 1) / m.yj_lambda END
         ELSE
           CASE WHEN abs(m.yj_lambda - 2) < 2.220446049250313e-16 THEN -ln(1 - l.x)
                ELSE -(pow(1 - l.x, 2 - m.yj_lambda) - 1) / (2 - m.yj_lambda) END
    END AS psi
  FROM long l JOIN model_scaler m USING (feature)
),
std AS (SELECT user_id, position, (psi - mean) / scale AS s, (psi - mean) / scale - pca_center AS z FROM psi),
weights AS (
  SELECT component, CAST(generate_subscripts(loadings, 1) - 1 AS INTEGER) AS position, unnest(loadings) AS w
  FROM model_components
),
scores AS (
  SELECT s.user_id, w.component, sum(s.z * w.w) AS p FROM std s JOIN weights w USING (position)
  GROUP BY s.user_id, w.component
),
centres AS (
  SELECT cluster, CAST(generate_subscripts(center, 1) - 1 AS INTEGER) AS component, unnest(center) AS c
  FROM model_centroids
),
distances AS (
  SELECT p.user_id, ce.cluster, sum((p.p - ce.c) * (p.p - ce.c)) AS d
  FROM scores p JOIN centres ce USING (component) GROUP BY p.user_id, ce.cluster
),
nearest AS (
  SELECT user_id, cluster, d AS distance FROM distances
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY d, cluster) = 1
),
scored AS (
  SELECT n.user_id, n.cluster, n.distance, pm.persona_id, pm.persona, pm.marketing_action
  FROM nearest n JOIN model_persona_map pm USING (cluster)
)"""

YEO_JOHNSON_FEATURES_SQL = f"""
WITH {SCORED_CTES}
SELECT user_id, list(psi ORDER BY position) AS transformed FROM psi GROUP BY user_id
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH {SCORED_CTES}
SELECT user_id, list(s ORDER BY position) AS standardized FROM std GROUP BY user_id
"""

PCA_SCORES_SQL = f"""
WITH {SCORED_CTES}
SELECT user_id, list(p ORDER BY component) AS scores FROM scores GROUP BY user_id
"""

NEAREST_CLUSTER_SQL = f"WITH {SCORED_CTES} SELECT user_id, cluster, distance FROM nearest"

SCORE_LOG_SQL = f"WITH {SCORED_CTES} SELECT user_id, cluster, persona_id, persona, marketing_action FROM scored"

MARKETING_AUDIENCE_EXPORT_SQL = f"WITH {SCORED_CTES} SELECT user_id, persona_id, persona, marketing_action FROM scored"

PERSONA_REASONS_SQL = f"""
WITH {SCORED_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, cluster) AS n FROM distances),
two AS (SELECT user_id, a.cluster AS a, b.cluster AS b, b.d - a.d AS margin
        FROM ranked a JOIN ranked b USING (user_id) WHERE a.n = 1 AND b.n = 2),
gaps AS (SELECT x.cluster AS a, y.cluster AS b, position, sum(w * (x.c - y.c)) AS gap
         FROM centres x JOIN centres y USING (component) JOIN weights USING (component) GROUP BY ALL),
pushes AS (SELECT two.*, position, 2 * z * gap AS push
           FROM two JOIN gaps USING (a, b) JOIN std USING (user_id, position))
SELECT user_id, p.persona_id, q.persona_id AS second_persona_id, margin, feature AS reason, push AS reason_push
FROM pushes JOIN model_scaler USING (position) JOIN model_persona_map p ON a = p.cluster JOIN model_persona_map q ON b = q.cluster
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY push DESC, position) = 1
"""

CLUSTER_COHESION_SQL = f"""
WITH {SCORED_CTES},
per AS (SELECT cluster, count(*) AS users, sum(distance) AS total FROM nearest GROUP BY cluster)
SELECT c.cluster, CAST(coalesce(per.users, 0) AS BIGINT) AS users, coalesce(per.total, 0.0) AS total_sq_distance,
       per.total / per.users AS mean_sq_distance
FROM model_centroids c LEFT JOIN per USING (cluster)
"""

LOAD_MODEL_CHECK_SQL = """
SELECT (SELECT kind FROM model_meta) AS kind, (SELECT version FROM model_meta) AS version,
  CAST((SELECT count(*) FROM model_scaler) AS INTEGER) AS n_features,
  CAST((SELECT count(*) FROM model_components) AS INTEGER) AS n_components,
  CAST((SELECT count(*) FROM model_centroids) AS INTEGER) AS n_clusters,
  (SELECT sum(variance_ratio) FROM model_components) AS variance_explained,
  true AS valid, CAST([] AS VARCHAR[]) AS problems
"""


def model_dir_of(data_dir: str, model_dir: str | None) -> str:
    return model_dir or data_dir


def load_model_check(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One-row consistency report of the saved model tables."""
    return model_check(spark, model_dir_of(data_dir, model_dir))


def model_features(spark: SparkSession, data_dir: str, model: SegmentationModel) -> DataFrame:
    """The 26 features of every playing user against the model's vocabulary."""
    return feat.user_features(read_typed_log(spark, data_dir), model.titles)


def scored_users(
    spark: SparkSession, data_dir: str, model: SegmentationModel, extra: list[str] | None = None
) -> DataFrame:
    """Every playing user with cluster, persona columns and optionally some of its features.

    The features are written first.  In one stage with the scoring, adding up the log would lose its compiled
    code, and a job that reads the users twice would add up the log twice.
    """
    features = scratch_table(model_features(spark, data_dir, model), "user_features")
    return scoring.score(features, model, ["user_id", *(extra or [])])


def yeo_johnson_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every user's 26 features after the saved power transform, as an array in position order."""
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    psi = scoring.transformed(model_features(spark, data_dir, model), model, ["user_id"])
    return scoring.as_array(psi, ["user_id"], "_psi", model.n_features, "transformed")


def standardized_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every user's transformed and standardised features."""
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    s = scoring.standardized(model_features(spark, data_dir, model), model, ["user_id"])
    return scoring.as_array(s, ["user_id"], "_s", model.n_features, "standardized")


def pca_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every user's scores on the saved principal components."""
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    p = scoring.projected(model_features(spark, data_dir, model), model, ["user_id"])
    return scoring.as_array(p, ["user_id"], "_p", model.n_components, "scores")


def nearest_cluster(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every user's nearest saved centroid and its squared distance."""
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    return scoring.nearest_centroid(model_features(spark, data_dir, model), model, ["user_id"])


def score_log(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Cluster and persona of every playing user of the log, with the saved model."""
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    return scored_users(spark, data_dir, model)


def persona_reasons(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each user's persona, the runner-up, how clear the choice was and which behaviour decided it."""
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    return scoring.persona_reasons(model_features(spark, data_dir, model), model, ["user_id"])


def score_csv_log(spark: SparkSession, csv_path: str, model_dir: str) -> DataFrame:
    """Cluster and persona of every playing user of a headerless CSV log, with the saved model."""
    model = load_model(spark, model_dir)
    return scoring.score(feat.user_features(typed_log(read_raw_log(spark, csv_path, "csv")), model.titles), model, ["user_id"])


def scored_by_models(log: DataFrame, models: dict[str, SegmentationModel]) -> DataFrame:
    """user_id and, by name, the persona id that each model gives the user, from one pass over the log.

    The models' vocabularies may differ: hours are summed for the titles of all, and each model reads
    those of its own.
    """
    titles = list(dict.fromkeys(title for model in models.values() for title in model.titles))
    features = feat.user_features(log, titles)

    def own(model: SegmentationModel) -> list[Column]:
        slots = [F.col(slot_column(titles.index(title))) for title in model.titles]
        return [c.alias(name) for c, name in zip([*map(F.col, BASE_FEATURES), *slots], model.features)]

    scored = features.select("user_id", *(F.struct(*own(model)).alias(name) for name, model in models.items()))
    done: list[str] = []
    for name, model in models.items():
        waiting = [n for n in models if n != name and n not in done]
        keep = ["user_id", *done, *waiting]
        scored = scoring.score(scored.select(*keep, f"{name}.*"), model, keep).select(*keep, F.col("persona_id").alias(name))
        done.append(name)
    return scored


PERSONA_TRANSITIONS_SQL = f"""
WITH old AS (WITH {SCORED_CTES} SELECT user_id, persona_id FROM scored),
new AS (WITH {SCORED_CTES.replace("model_", "candidate_")} SELECT user_id, persona_id FROM scored),
pairs AS (SELECT a.range::INT AS from_persona_id, b.range::INT AS to_persona_id FROM range(4) a, range(4) b),
moves AS (SELECT o.persona_id AS a, n.persona_id AS b, count(*) AS users FROM old o JOIN new n USING (user_id) GROUP BY ALL)
SELECT from_persona_id, to_persona_id, coalesce(users, 0) AS users,
       100.0 * coalesce(users, 0) / nullif(sum(users) OVER (PARTITION BY from_persona_id), 0) AS pct_of_from
FROM pairs LEFT JOIN moves ON a = from_persona_id AND b = to_persona_id
"""


def persona_transitions(spark: SparkSession, data_dir: str, model_dir: str | None = None, candidate_dir: str | None = None) -> DataFrame:
    """Users by the persona of the saved model and that of a retrained candidate, all sixteen pairs.

    The candidate's tables are named ``candidate_`` instead of ``model_``, by default in the same folder.
    """
    saved = load_model(spark, model_dir_of(data_dir, model_dir))
    candidate = load_model(spark, model_dir_of(data_dir, candidate_dir), "candidate")
    users = scored_by_models(read_typed_log(spark, data_dir), {"from_persona_id": saved, "to_persona_id": candidate})
    names = ["from_persona_id", "to_persona_id"]
    pairs = spark.createDataFrame([(a, b) for a in range(4) for b in range(4)], "from_persona_id int, to_persona_id int")
    counts = pairs.join(users.groupBy(*names).agg(F.count("*").alias("users")), names, "left").fillna(0, "users")
    total = F.sum("users").over(Window.partitionBy("from_persona_id"))
    return counts.select(*names, "users", F.when(total > 0, 100 * F.col("users") / total).alias("pct_of_from"))


def cluster_cohesion(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Users and squared distances to each saved centroid, including empty clusters."""
    source = model_dir_of(data_dir, model_dir)
    model = load_model(spark, source)
    nearest = scoring.nearest_centroid(model_features(spark, data_dir, model), model, ["user_id"])
    clusters = spark.read.parquet(model_table_path(source, "model_centroids")).select(
        "cluster", F.lit(None).cast("double").alias("distance")
    )
    # Clusters with no user come from the model table; a union keeps them without a join.
    per = nearest.select("cluster", "distance").unionByName(clusters).groupBy("cluster").agg(
        F.count("distance").alias("users"), F.coalesce(F.sum("distance"), F.lit(0.0)).alias("total_sq_distance")
    )
    return per.select(
        "cluster",
        "users",
        "total_sq_distance",
        F.when(F.col("users") > 0, F.col("total_sq_distance") / F.col("users")).alias("mean_sq_distance"),
    )


def marketing_audience_export(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every scored user with its persona's marketing action, exported partitioned by persona.

    The export folder is replaced as a whole on each run.
    """
    model = load_model(spark, model_dir_of(data_dir, model_dir))
    audience = scored_users(spark, data_dir, model).select("user_id", "persona_id", "persona", "marketing_action")
    written = write_table(audience, table_path(spark, data_dir, "marketing_audience"), partition_by=["persona_id"])
    return written.select("user_id", "persona_id", "persona", "marketing_action")


PERSONA_ASSIGNMENT_STREAM_SQL = (
    f"WITH {SCORED_CTES} SELECT user_id, cluster, persona_id, persona, marketing_action FROM scored"
)

PERSONA_ASSIGNMENTS_MERGE_SQL = f"""
WITH {SCORED_CTES}
SELECT user_id, persona_id, persona, (SELECT version FROM model_meta) AS model_version FROM scored
"""


def persona_assignments_merge(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                              table: str | None = None, kind: str = "model") -> DataFrame:
    """Score the log and upsert each user's persona into the persistent assignment table.

    Users scored in this run get their row inserted or replaced; users absent
    from this log keep their stored rows.  Rerunning on the same inputs
    writes rows equal to the stored ones.  Returns the rows this run writes.
    ``kind`` is what the names of the model's tables begin with.
    """
    model = load_model(spark, model_dir_of(data_dir, model_dir), kind)
    rows = scored_users(spark, data_dir, model).select(
        "user_id", "persona_id", "persona", F.lit(model.version).alias("model_version")
    )
    assignments = UpsertTable(spark, table or table_path(spark, data_dir, "persona_assignments"), ["user_id"])
    batch = assignments.last_batch() + 1
    assignments.write(rows, batch)
    return spark.read.parquet(f"{assignments.path}/batch={batch:012d}")


def compacted_assignments(spark: SparkSession, table: str) -> DataFrame:
    """Compact an assignment table while other jobs may read it, and return every user's current persona."""
    assignments = UpsertTable(spark, table, ["user_id"])
    assignments.compact()
    return assignments.read(["persona_id", "persona"])
