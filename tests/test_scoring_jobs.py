"""Scoring with the saved model against the SQL oracle, and the model check."""

from __future__ import annotations

import pytest
from table_checks import assert_matches_sql, data_dir

from playseg.plans import scoring_jobs as jobs
from playseg.sources.model_store import ModelError, collect_model_rows, check_model_rows, load_model

CASES = [
    (jobs.load_model_check, jobs.LOAD_MODEL_CHECK_SQL),
    (jobs.yeo_johnson_features, jobs.YEO_JOHNSON_FEATURES_SQL),
    (jobs.standardized_features, jobs.STANDARDIZED_FEATURES_SQL),
    (jobs.pca_scores, jobs.PCA_SCORES_SQL),
    (jobs.nearest_cluster, jobs.NEAREST_CLUSTER_SQL),
    (jobs.score_log, jobs.SCORE_LOG_SQL),
    (jobs.cluster_cohesion, jobs.CLUSTER_COHESION_SQL),
    (jobs.marketing_audience_export, jobs.MARKETING_AUDIENCE_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    path = data_dir(folder)
    assert_matches_sql(job(spark, path), path, sql, rel=1e-7, abs_tol=1e-7)


def test_missing_model_table_refuses(spark, tmp_path):
    with pytest.raises(ModelError):
        load_model(spark, str(tmp_path))


def test_inconsistent_model_is_reported(spark, small):
    rows = collect_model_rows(spark, small)
    assert check_model_rows(rows)["valid"]
    broken = dict(rows)
    broken["model_centroids"] = rows["model_centroids"][:3]
    report = check_model_rows(broken)
    assert not report["valid"]
    assert report["problems"] == ["personas", "meta"]
    broken = dict(rows)
    broken["model_scaler"] = rows["model_scaler"][1:]
    assert check_model_rows(broken)["problems"][:1] == ["scaler"]


def test_scoring_keeps_generated_methods_small_enough_to_compile(spark, small):
    limit = "spark.sql.codegen.hugeMethodLimit"
    other = spark.newSession()
    jobs.score_log(other, small)
    assert other.conf.get(limit) == "8000"
    other.conf.set(limit, "20000")
    jobs.score_log(other, small)
    assert other.conf.get(limit) == "20000"


def test_scored_users_can_be_read_twice_without_adding_up_the_log_again(spark, small, capsys):
    scored = jobs.score_log(spark, small)
    scored.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan and "Aggregate" not in plan
