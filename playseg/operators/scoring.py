"""Scoring users (or requests) with a saved model, as plain column arithmetic.

feature x_j --Yeo-Johnson(lambda_j)--> psi_j --standardise--> s_j = (psi_j - mean_j) / scale_j
          --centre + project--> p_k = sum_j (s_j - center_j) * W[k][j]
          --nearest centroid--> cluster = argmin_c sum_k (p_k - C[c][k])^2   (ties: lower id)
          --persona map--> persona_id, persona, marketing_action

Every step is a ``select`` of built-in expressions with the model's numbers
as literals, so scoring is a narrow, shuffle-free, code-generated stage that
runs wherever the rows already are.  Each stage is its own projection so the
optimiser never duplicates an expensive sub-expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playseg.functions.columns import yeo_johnson
from playseg.session import keep_compiled
from playseg.sources.model_store import SegmentationModel


def _sum(terms: list[Column]) -> Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def _cols(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(n)]


def transformed(df: DataFrame, model: SegmentationModel, keep: list[str]) -> DataFrame:
    """Yeo-Johnson transform of every model feature: columns ``_psi0 .. _psi{d-1}``."""
    keep_compiled(df.sparkSession)
    return df.select(
        *keep,
        *[
            yeo_johnson(F.col(name).cast("double"), lam).alias(f"_psi{j}")
            for j, (name, lam) in enumerate(zip(model.features, model.lambdas))
        ],
    )


def standardized(df: DataFrame, model: SegmentationModel, keep: list[str]) -> DataFrame:
    """Transformed then standardised features: columns ``_s0 .. _s{d-1}``."""
    psi = transformed(df, model, keep)
    return psi.select(
        *keep,
        *[
            ((F.col(f"_psi{j}") - F.lit(model.means[j])) / F.lit(model.scales[j])).alias(f"_s{j}")
            for j in range(model.n_features)
        ],
    )


def projected(df: DataFrame, model: SegmentationModel, keep: list[str]) -> DataFrame:
    """Component scores (centred, not whitened): columns ``_p0 .. _p{k-1}``."""
    s = standardized(df, model, keep)
    centred = s.select(
        *keep, *[(F.col(f"_s{j}") - F.lit(model.centers[j])).alias(f"_z{j}") for j in range(model.n_features)]
    )
    return centred.select(
        *keep,
        *[
            _sum([F.col(f"_z{j}") * F.lit(w) for j, w in enumerate(loadings)]).alias(f"_p{k}")
            for k, loadings in enumerate(model.components)
        ],
    )


def nearest_centroid(df: DataFrame, model: SegmentationModel, keep: list[str]) -> DataFrame:
    """Nearest saved centroid of each row: ``cluster`` and its squared ``distance``."""
    p = projected(df, model, keep)
    dist = p.select(
        *keep,
        *[
            _sum([(F.col(f"_p{k}") - F.lit(c)) * (F.col(f"_p{k}") - F.lit(c)) for k, c in enumerate(center)]).alias(
                f"_d{i}"
            )
            for i, center in enumerate(model.centroids)
        ],
    )
    best = F.least(*[F.col(f"_d{i}") for i in range(len(model.clusters))])
    cluster = _case(
        [(F.col(f"_d{i}") == F.col("distance"), cid) for i, cid in enumerate(model.clusters)]
    )
    with_best = dist.select(*keep, *_cols("_d", len(model.clusters)), best.alias("distance"))
    return with_best.select(*keep, cluster.alias("cluster"), "distance")


def _case(branches: list[tuple[Column, object]]) -> Column:
    """CASE over ``branches`` whose last value is the ELSE branch.

    The result is never null.  That matters for the optimiser: a nullable key
    used in a join or filter gets an inferred ``isnotnull`` predicate that is
    pushed down through every projection, inlining the whole scoring
    expression into one enormous filter.
    """
    *head, (_, last) = branches
    expr = None
    for cond, value in head:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(last) if expr is None else expr.otherwise(F.lit(last))


def persona_columns(cluster: Column, model: SegmentationModel) -> list[Column]:
    """persona_id, persona and marketing_action of a raw cluster id, from the model's map."""
    items = sorted(model.personas.items())
    return [
        _case([(cluster == F.lit(c), v[0]) for c, v in items]).alias("persona_id"),
        _case([(cluster == F.lit(c), v[1]) for c, v in items]).alias("persona"),
        _case([(cluster == F.lit(c), v[2]) for c, v in items]).alias("marketing_action"),
    ]


def persona_names(persona_id: Column, model: SegmentationModel) -> tuple[Column, Column]:
    """Persona name and marketing action of a persona id."""
    items = sorted(model.personas.values())
    name = _case([(persona_id == F.lit(pid), persona) for pid, persona, _ in items])
    action = _case([(persona_id == F.lit(pid), marketing) for pid, _, marketing in items])
    return name, action


def folded_centroids(model: SegmentationModel) -> tuple[list[list[float]], list[float]]:
    """Centroids pulled back through the projection.

    With loadings W (k x d), centred features z and centroid c,
    |Wz - c|^2 = |Wz|^2 + |c|^2 - 2 (W^T c) . z, and |Wz|^2 is the same for
    every centroid.  So the nearest centroid minimises |c|^2 - 2 v_c . z with
    v_c = W^T c: one d-term dot product per centroid instead of a k x d
    projection followed by k-term distances.
    """
    d = model.n_features
    vectors, norms = [], []
    for center in model.centroids:
        vectors.append(
            [sum(model.components[k][j] * center[k] for k in range(model.n_components)) for j in range(d)]
        )
        norms.append(sum(c * c for c in center))
    return vectors, norms


def nearest_cluster_fast(df: DataFrame, model: SegmentationModel, keep: list[str]) -> DataFrame:
    """Nearest saved centroid by the folded form (no distance column)."""
    s = standardized(df, model, keep)
    vectors, norms = folded_centroids(model)
    z = [F.col(f"_s{j}") - F.lit(model.centers[j]) for j in range(model.n_features)]
    centred = s.select(*keep, *[zj.alias(f"_z{j}") for j, zj in enumerate(z)])
    keyed = centred.select(
        *keep,
        *[
            (F.lit(norms[i]) - F.lit(2.0) * _sum([F.col(f"_z{j}") * F.lit(v) for j, v in enumerate(vec)])).alias(
                f"_e{i}"
            )
            for i, vec in enumerate(vectors)
        ],
    )
    best = F.least(*[F.col(f"_e{i}") for i in range(len(model.clusters))])
    with_best = keyed.select(*keep, *_cols("_e", len(model.clusters)), best.alias("_best"))
    cluster = _case([(F.col(f"_e{i}") == F.col("_best"), cid) for i, cid in enumerate(model.clusters)])
    return with_best.select(*keep, cluster.alias("cluster"))


def score(df: DataFrame, model: SegmentationModel, keep: list[str]) -> DataFrame:
    """Cluster, persona id, persona and marketing action of every row."""
    nearest = nearest_cluster_fast(df, model, keep)
    return nearest.select(*keep, "cluster", *persona_columns(F.col("cluster"), model))


def persona_reasons(df: DataFrame, model: SegmentationModel, keep: list[str]) -> DataFrame:
    """Persona of each row, the second nearest, how much nearer the first is, and the feature that decided most.

    ``margin`` is the difference of the squared distances.  Each feature pushes it by its own part, and
    ``reason`` is the feature with the largest; equal pushes go to the first of the model's features.
    """
    s = standardized(df, model, keep)
    vectors, norms = folded_centroids(model)
    centred = s.select(*keep, F.array(*[F.col(f"_s{j}") - F.lit(c) for j, c in enumerate(model.centers)]).alias("_z"))
    near = [
        F.struct(
            (F.lit(norm) - F.lit(2.0) * _sum([F.col("_z")[j] * F.lit(v) for j, v in enumerate(vector)])).alias("distance"),
            F.lit(cluster).alias("cluster"),
            F.array(*map(F.lit, vector)).alias("vector"),
        )
        for norm, vector, cluster in zip(norms, vectors, model.clusters)
    ]
    ranked = centred.select(*keep, "_z", F.array_sort(F.array(*near)).alias("_near"))
    two = ranked.select(*keep, "_z", F.get("_near", F.lit(0)).alias("_a"), F.get("_near", F.lit(1)).alias("_b"))
    apart = F.zip_with("_a.vector", "_b.vector", lambda a, b: a - b)
    pushes = F.transform(
        F.zip_with("_z", apart, lambda z, gap: 2 * z * gap), lambda push, j: F.struct(push.alias("push"), (-j).alias("before"))
    )
    decided = two.select(*keep, "_a", "_b", F.array_max(pushes).alias("_most"))
    first, second = (persona_columns(F.col(f"{side}.cluster"), model)[0] for side in ("_a", "_b"))
    return decided.select(
        *keep, first, second.alias("second_persona_id"), (F.col("_b.distance") - F.col("_a.distance")).alias("margin"),
        F.get(F.array(*map(F.lit, model.features)), -F.col("_most.before")).alias("reason"), F.col("_most.push").alias("reason_push"),
    )


def as_array(df: DataFrame, keep: list[str], prefix: str, n: int, alias: str) -> DataFrame:
    return df.select(*keep, F.array(*[F.col(c) for c in _cols(prefix, n)]).alias(alias))
