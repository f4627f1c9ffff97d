"""The saved segmentation model as six small Parquet tables.

| table               | columns                                                                     |
|---------------------|-----------------------------------------------------------------------------|
| model_meta          | kind, version, n_top_games, n_clusters, pca_variance, n_init, random_state |
| model_vocabulary    | slot, game_name, total_hours                                                |
| model_scaler        | position, feature, yj_lambda, mean, scale, pca_center                       |
| model_components    | component, variance_ratio, loadings array<double>                           |
| model_centroids     | cluster, center array<double>                                               |
| model_persona_map   | cluster, persona_id, persona, marketing_action                              |

A model is a few hundred numbers, so it is read once on the driver, checked
for consistency, and turned into literals inside the scoring expressions -
every executor gets it inside the task closure, with no join and no
broadcast variable.  Row counts are guarded so that a corrupt model table
can never pull an unbounded amount of data to the driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from playseg.functions.columns import BASE_FEATURES

MODEL_KIND = "persona_segmentation"
MODEL_VERSION = 1
MODEL_TABLES = (
    "model_meta",
    "model_vocabulary",
    "model_scaler",
    "model_components",
    "model_centroids",
    "model_persona_map",
)
# Upper bound on rows read from any model table; real models have at most a few dozen.
MAX_MODEL_ROWS = 10_000

META_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("n_top_games", T.IntegerType()),
        T.StructField("n_clusters", T.IntegerType()),
        T.StructField("pca_variance", T.DoubleType()),
        T.StructField("n_init", T.IntegerType()),
        T.StructField("random_state", T.LongType()),
    ]
)
VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("total_hours", T.DoubleType()),
    ]
)
SCALER_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("yj_lambda", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("pca_center", T.DoubleType()),
    ]
)
COMPONENTS_SCHEMA = T.StructType(
    [
        T.StructField("component", T.IntegerType()),
        T.StructField("variance_ratio", T.DoubleType()),
        T.StructField("loadings", T.ArrayType(T.DoubleType())),
    ]
)
CENTROIDS_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))]
)
PERSONA_MAP_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("persona_id", T.IntegerType()),
        T.StructField("persona", T.StringType()),
        T.StructField("marketing_action", T.StringType()),
    ]
)
TABLE_SCHEMAS = {
    "model_meta": META_SCHEMA,
    "model_vocabulary": VOCABULARY_SCHEMA,
    "model_scaler": SCALER_SCHEMA,
    "model_components": COMPONENTS_SCHEMA,
    "model_centroids": CENTROIDS_SCHEMA,
    "model_persona_map": PERSONA_MAP_SCHEMA,
}

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("n_components", T.IntegerType()),
        T.StructField("n_clusters", T.IntegerType()),
        T.StructField("variance_explained", T.DoubleType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("problems", T.ArrayType(T.StringType())),
    ]
)


class ModelError(RuntimeError):
    """The model tables are missing or do not form one consistent model."""


@dataclass(frozen=True)
class SegmentationModel:
    """Parameters of a fitted segmentation model, in position/cluster order."""

    version: int
    n_top_games: int
    n_clusters: int
    pca_variance: float
    n_init: int
    random_state: int
    titles: list[str]
    title_hours: list[float]
    features: list[str]
    lambdas: list[float]
    means: list[float]
    scales: list[float]
    centers: list[float]
    components: list[list[float]]
    variance_ratios: list[float]
    clusters: list[int]
    centroids: list[list[float]]
    personas: dict[int, tuple[int, str, str]] = field(default_factory=dict)

    @property
    def fingerprint(self) -> str:
        """A short name for exactly these parameters, to keep apart what different models produced."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:12]

    @property
    def n_features(self) -> int:
        return len(self.features)

    @property
    def n_components(self) -> int:
        return len(self.components)


def model_table_path(model_dir: str, name: str, kind: str = "model") -> str:
    return f"{model_dir.rstrip('/')}/{kind}{name.removeprefix('model')}.parquet"


def read_model_tables(spark: SparkSession, model_dir: str, kind: str = "model") -> dict[str, DataFrame]:
    """The six model tables as DataFrames; a missing table raises ``ModelError``.

    ``kind`` is what the tables' file names begin with, for folders that hold several models.
    """
    tables = {}
    for name in MODEL_TABLES:
        path = model_table_path(model_dir, name, kind)
        try:
            tables[name] = spark.read.parquet(path)
        except AnalysisException as err:
            raise ModelError(f"model table {path} is missing") from err
    return tables


def _collect_bounded(df: DataFrame, name: str) -> list[Row]:
    rows = df.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ModelError(f"model table {name} has more than {MAX_MODEL_ROWS} rows")
    return rows


def collect_model_rows(spark: SparkSession, model_dir: str, kind: str = "model") -> dict[str, list[Row]]:
    return {name: _collect_bounded(df, name) for name, df in read_model_tables(spark, model_dir, kind).items()}


def check_model_rows(rows: dict[str, list[Row]]) -> dict:
    """Consistency checks of a model, in a fixed order; ``problems`` names the failed ones."""
    meta = rows["model_meta"][0] if rows["model_meta"] else None
    scaler = sorted(rows["model_scaler"], key=lambda r: (r["position"] is None, r["position"]))
    vocabulary = rows["model_vocabulary"]
    components = rows["model_components"]
    centroids = rows["model_centroids"]
    persona_map = rows["model_persona_map"]
    n_features = len(scaler)
    n_components = len(components)
    n_clusters = len(centroids)
    problems = []
    if meta is None or meta["kind"] != MODEL_KIND or meta["version"] != MODEL_VERSION:
        problems.append("kind")
    positions = [r["position"] for r in scaler]
    base = [r["feature"] for r in scaler[: len(BASE_FEATURES)]]
    if (
        positions != list(range(n_features))
        or base != list(BASE_FEATURES)
        or n_features != len(BASE_FEATURES) + len(vocabulary)
    ):
        problems.append("scaler")
    if sorted((r["slot"] for r in vocabulary), key=lambda s: (s is None, s)) != list(range(len(vocabulary))):
        problems.append("vocabulary")
    if any(r["loadings"] is None or len(r["loadings"]) != n_features for r in components):
        problems.append("loadings")
    if any(r["center"] is None or len(r["center"]) != n_components for r in centroids):
        problems.append("centers")
    map_clusters = sorted((r["cluster"] for r in persona_map), key=lambda c: (c is None, c))
    centroid_clusters = sorted((r["cluster"] for r in centroids), key=lambda c: (c is None, c))
    persona_ids = sorted((r["persona_id"] for r in persona_map), key=lambda p: (p is None, p))
    if map_clusters != centroid_clusters or persona_ids != [0, 1, 2, 3]:
        problems.append("personas")
    if meta is None or meta["n_clusters"] != n_clusters:
        problems.append("meta")
    ratios = [r["variance_ratio"] for r in components if r["variance_ratio"] is not None]
    return {
        "kind": meta["kind"] if meta is not None else None,
        "version": meta["version"] if meta is not None else None,
        "n_features": n_features,
        "n_components": n_components,
        "n_clusters": n_clusters,
        "variance_explained": float(sum(ratios)) if ratios else None,
        "valid": not problems,
        "problems": problems,
    }


def load_model_check(spark: SparkSession, model_dir: str) -> DataFrame:
    """One-row consistency report of the model tables in ``model_dir``."""
    report = check_model_rows(collect_model_rows(spark, model_dir))
    return spark.createDataFrame([report], CHECK_SCHEMA)


def model_from_rows(rows: dict[str, list[Row]]) -> SegmentationModel:
    report = check_model_rows(rows)
    if not report["valid"]:
        raise ModelError(f"model tables are inconsistent: {', '.join(report['problems'])}")
    meta = rows["model_meta"][0]
    vocabulary = sorted(rows["model_vocabulary"], key=lambda r: r["slot"])
    scaler = sorted(rows["model_scaler"], key=lambda r: r["position"])
    components = sorted(rows["model_components"], key=lambda r: r["component"])
    centroids = sorted(rows["model_centroids"], key=lambda r: r["cluster"])
    return SegmentationModel(
        version=int(meta["version"]),
        n_top_games=int(meta["n_top_games"]),
        n_clusters=int(meta["n_clusters"]),
        pca_variance=float(meta["pca_variance"]),
        n_init=int(meta["n_init"]),
        random_state=int(meta["random_state"]),
        titles=[r["game_name"] for r in vocabulary],
        title_hours=[float(r["total_hours"]) for r in vocabulary],
        features=[r["feature"] for r in scaler],
        lambdas=[float(r["yj_lambda"]) for r in scaler],
        means=[float(r["mean"]) for r in scaler],
        scales=[float(r["scale"]) for r in scaler],
        centers=[float(r["pca_center"]) for r in scaler],
        components=[[float(v) for v in r["loadings"]] for r in components],
        variance_ratios=[float(r["variance_ratio"]) for r in components],
        clusters=[int(r["cluster"]) for r in centroids],
        centroids=[[float(v) for v in r["center"]] for r in centroids],
        personas={
            int(r["cluster"]): (int(r["persona_id"]), r["persona"], r["marketing_action"])
            for r in rows["model_persona_map"]
        },
    )


def load_model(spark: SparkSession, model_dir: str, kind: str = "model") -> SegmentationModel:
    """Read and check the model; refuse (``ModelError``) when a table is missing or it is inconsistent."""
    return model_from_rows(collect_model_rows(spark, model_dir, kind))


def load_vocabulary(spark: SparkSession, model_dir: str) -> list[str]:
    """Just the saved vocabulary titles by slot (for feature building without a full model)."""
    try:
        df = spark.read.parquet(model_table_path(model_dir, "model_vocabulary"))
    except AnalysisException as err:
        raise ModelError(f"model table model_vocabulary is missing under {model_dir}") from err
    rows = sorted(_collect_bounded(df, "model_vocabulary"), key=lambda r: r["slot"])
    if [r["slot"] for r in rows] != list(range(len(rows))):
        raise ModelError("model_vocabulary slots are not 0..n-1")
    return [r["game_name"] for r in rows]


def model_tables_frames(spark: SparkSession, model: SegmentationModel) -> dict[str, DataFrame]:
    """The model as the six DataFrames that ``save_model`` writes."""
    meta = [
        (
            MODEL_KIND,
            model.version,
            model.n_top_games,
            model.n_clusters,
            model.pca_variance,
            model.n_init,
            model.random_state,
        )
    ]
    vocabulary = [(i, t, h) for i, (t, h) in enumerate(zip(model.titles, model.title_hours))]
    scaler = [
        (j, f, model.lambdas[j], model.means[j], model.scales[j], model.centers[j])
        for j, f in enumerate(model.features)
    ]
    components = [(k, model.variance_ratios[k], model.components[k]) for k in range(model.n_components)]
    centroids = [(c, model.centroids[i]) for i, c in enumerate(model.clusters)]
    personas = [(c, pid, name, action) for c, (pid, name, action) in sorted(model.personas.items())]
    data = {
        "model_meta": meta,
        "model_vocabulary": vocabulary,
        "model_scaler": scaler,
        "model_components": components,
        "model_centroids": centroids,
        "model_persona_map": personas,
    }
    return {name: spark.createDataFrame(data[name], TABLE_SCHEMAS[name]) for name in MODEL_TABLES}


def save_model(spark: SparkSession, model: SegmentationModel, model_dir: str) -> None:
    """Write the six model tables under ``model_dir``, which must not hold a model yet.

    To replace a model that other jobs read, publish it in a ``ModelReleases`` folder.
    """
    for name, df in model_tables_frames(spark, model).items():
        df.coalesce(1).write.parquet(model_table_path(model_dir, name))
