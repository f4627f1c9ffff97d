"""Offers and persona moves against SQL, on clean tables and on tables with nulls and repeated rows."""

import itertools
from collections import Counter

import pytest
from table_checks import assert_matches_sql, data_dir, duck_rows

from playseg.operators import audiences
from playseg.plans import audience_jobs as jobs
from playseg.plans import franchise_jobs, scoring_jobs

CASES = [
    (jobs.starter_bundle_pairs, jobs.STARTER_BUNDLE_PAIRS_SQL),
    (jobs.anchor_title_offers, jobs.ANCHOR_TITLE_OFFERS_SQL),
    (jobs.unplayed_backlog_reminders, jobs.UNPLAYED_BACKLOG_REMINDERS_SQL),
    (jobs.title_persona_lift, jobs.TITLE_PERSONA_LIFT_SQL),
    (jobs.edition_upgrade_offers, jobs.EDITION_UPGRADE_OFFERS_SQL),
    (scoring_jobs.persona_reasons, scoring_jobs.PERSONA_REASONS_SQL),
    (franchise_jobs.franchise_editions_bought_vs_played, franchise_jobs.FRANCHISE_EDITIONS_BOUGHT_VS_PLAYED_SQL),
]
LOG = "user_id long, game_name string, behavior string, value double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_persona_transitions_match_sql(spark, folder):
    path = data_dir(folder)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in scoring_jobs.persona_transitions(spark, path).collect()}
    wanted = {r[:2]: r[2:] for r in duck_rows(path, scoring_jobs.PERSONA_TRANSITIONS_SQL)[1]}
    # One user with negative hours lies as far from all centroids of the candidate, up to rounding.
    assert found.keys() == wanted.keys() and sum(abs(found[p][0] - wanted[p][0]) for p in found) <= 2
    for start in range(4):
        total = sum(n for (a, _), (n, _) in found.items() if a == start)
        assert all(share == (100 * n / total if total else None) for (a, _), (n, share) in found.items() if a == start)


def test_every_pair_of_a_user_with_many_titles_counts(spark, monkeypatch):
    monkeypatch.setattr(audiences, "TITLES_TOGETHER", 7)
    owned = {1: [f"t{i:02d}" for i in range(40)], 2: ["t03", "t05", "T05", "t05 "], 3: ["t03"]}
    rows = [(u, t, "purchase", 1.0) for u, titles in owned.items() for t in titles] * 2 + [(1, None, "purchase", 1.0), (3, "t05", "play", 1.0)]
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 4)], "user_id long")
    found = audiences.title_pairs(spark.createDataFrame(rows, LOG), users).collect()
    pairs = Counter(p for titles in owned.values() for p in itertools.combinations(sorted(titles), 2))
    buyers = Counter(t for titles in owned.values() for t in titles)
    assert {tuple(r)[:5] for r in found} == {(a, b, n, buyers[a], buyers[b]) for (a, b), n in pairs.items()}
    assert len(found) == len(pairs)
    assert {r.lift for r in found if (r.title_a, r.title_b) == ("t03", "t05")} == {2 * 4 / (3 * 2)}


def test_anchors_allow_for_rounding(spark):
    rows = [(1, "b", "play", x) for x in (0.1, 0.2)] + [(1, "a", "play", 0.3), (1, None, "play", 9.4)]
    rows += [(2, None, "play", 5.0), (3, "z", "play", 0.0), (4, "q", "play", float("inf")), (4, "c", "play", 1.0)]
    users = spark.createDataFrame([(u,) for u in range(1, 5)], "user_id long")
    found = {r.user_id: tuple(r)[1:] for r in audiences.anchor_titles(spark.createDataFrame(rows, LOG), users).collect()}
    assert found[1] == ("a", 0.3, pytest.approx(3.0)) and found[3] == ("z", 0.0, None)
    assert found[4][0] == "q" and found.keys() == {1, 3, 4}


def test_equal_models_move_nobody(spark, small):
    rows = scoring_jobs.scored_by_models(
        scoring_jobs.read_typed_log(spark, small), {name: scoring_jobs.load_model(spark, small) for name in ("a", "b")}
    )
    assert rows.where("a <> b").isEmpty() and not rows.isEmpty()


def test_upgrades_go_to_players_of_older_editions(spark):
    played = [(1, "G 2012"), (1, "G 2013"), (1, "A G 2013"), (2, "G 2015"), (3, "G 2012"), (5, "G 20155"), (5, "G 2014\n"), (6, "G 2014")]
    rows = [(u, t, "play", 0.0) for u, t in played] + [(3, "G 2015", "purchase", 1.0), (4, "G 2012", "purchase", 1.0), (9, "B G 2015", "purchase", 1.0)]
    users = spark.createDataFrame([(u,) for u in range(1, 6)], "user_id long")
    log = spark.createDataFrame([*rows, (1, None, "play", 1.0), (1, "G 2099", "view", 1.0)], LOG)
    assert [tuple(r) for r in audiences.edition_upgrades(log, users, "G").collect()] == [(1, "A G 2013", 2013, "B G 2015")]
    assert audiences.edition_upgrades(log, users, "absent").count() == 0
