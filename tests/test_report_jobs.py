"""Persona and cluster reports against the SQL oracle; approximate medians within their rank bound."""

from __future__ import annotations

import math

import pytest
from table_checks import assert_matches_sql, data_dir

from playseg.operators.reports import persona_rule
from playseg.plans import report_jobs as jobs

ROUNDED = {jobs.persona_medians, jobs.persona_report}

CASES = [
    (jobs.labelled_play_rows, jobs.LABELLED_PLAY_ROWS_SQL),
    (jobs.persona_sizes, jobs.PERSONA_SIZES_SQL),
    (jobs.persona_medians, jobs.PERSONA_MEDIANS_SQL),
    (jobs.persona_report, jobs.PERSONA_REPORT_SQL),
    (jobs.persona_title_stats, jobs.PERSONA_TITLE_STATS_SQL),
    (jobs.top_titles_per_persona, jobs.TOP_TITLES_PER_PERSONA_SQL),
    (jobs.cluster_profiles, jobs.CLUSTER_PROFILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    path = data_dir(folder)
    # Rounded medians that sit on a half-way point (x.x5) may round either way.
    tolerance = 0.1 + 1e-9 if job in ROUNDED else 1e-7
    assert_matches_sql(job(spark, path), path, sql, rel=1e-7, abs_tol=tolerance)


def _rank_ok(values, approx, exact_rank_value):
    values = sorted(values)
    n = len(values)
    lo, hi = (n + 1) // 2, n // 2 + 1
    allowed = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == approx]
    return ranks and any(min(abs(r - lo), abs(r - hi)) <= allowed for r in ranks)


def test_approx_medians_within_rank_bound(spark, medium):
    approx = jobs.persona_medians_approx(spark, medium).collect()
    features = jobs._scored(spark, medium, None, ["total_play_hours", "games_purchased"])[1].collect()
    for row in approx:
        group = [f for f in features if f["persona_id"] == row["persona_id"]]
        assert row["users"] == len(group)
        for col in ("total_play_hours", "games_purchased"):
            assert _rank_ok([float(f[col]) for f in group], row[f"median_{col}"], None)


def test_persona_rule_picks_without_replacement():
    # Cluster 2 leads on purchases too, but it is already taken as persona 0.
    profiles = [
        {"cluster": 0, "users": 5, "median_total_play_hours": 3, "median_games_purchased": 1, "median_max_play_hours": 3},
        {"cluster": 1, "users": 5, "median_total_play_hours": 1200, "median_games_purchased": 4, "median_max_play_hours": 900},
        {"cluster": 2, "users": 5, "median_total_play_hours": 1000, "median_games_purchased": 44, "median_max_play_hours": 300},
        {"cluster": 3, "users": 5, "median_total_play_hours": 140, "median_games_purchased": 5, "median_max_play_hours": 100},
    ]
    assert persona_rule(profiles) == {0: 3, 1: 2, 2: 0, 3: 1}


def test_persona_rule_ties_go_to_lower_cluster():
    same = {"users": 1, "median_total_play_hours": 1, "median_games_purchased": 1, "median_max_play_hours": 1}
    assert persona_rule([{"cluster": c, **same} for c in (3, 1, 0, 2)]) == {0: 0, 1: 1, 2: 2, 3: 3}


def test_persona_rule_needs_four_clusters():
    same = {"users": 1, "median_total_play_hours": 1, "median_games_purchased": 1, "median_max_play_hours": 1}
    with pytest.raises(ValueError):
        persona_rule([{"cluster": c, **same} for c in (0, 1, 2)])
