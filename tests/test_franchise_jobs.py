"""Franchise reports against the SQL oracle."""

from __future__ import annotations

import pytest
from table_checks import assert_matches_sql, data_dir

from playseg.plans import franchise_jobs as jobs

ROUNDED = {jobs.franchise_hours_by_persona, jobs.franchise_editions_by_persona, jobs.franchise_report}

CASES = [
    (jobs.franchise_users, jobs.FRANCHISE_USERS_SQL),
    (jobs.franchise_play_rows, jobs.FRANCHISE_PLAY_ROWS_SQL),
    (jobs.franchise_distribution, jobs.FRANCHISE_DISTRIBUTION_SQL),
    (jobs.franchise_penetration, jobs.FRANCHISE_PENETRATION_SQL),
    (jobs.franchise_hours_by_persona, jobs.FRANCHISE_HOURS_BY_PERSONA_SQL),
    (jobs.franchise_editions_by_persona, jobs.FRANCHISE_EDITIONS_BY_PERSONA_SQL),
    (jobs.specialist_franchise_users, jobs.SPECIALIST_FRANCHISE_USERS_SQL),
    (jobs.specialist_franchise_share, jobs.SPECIALIST_FRANCHISE_SHARE_SQL),
    (jobs.top_other_titles_specialist, jobs.TOP_OTHER_TITLES_SPECIALIST_SQL),
    (jobs.franchise_report, jobs.FRANCHISE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    path = data_dir(folder)
    # Rounded values on a half-way point may round either way.
    tolerance = 0.1 + 1e-9 if job in ROUNDED else 1e-7
    assert_matches_sql(job(spark, path), path, sql, rel=1e-7, abs_tol=tolerance)


def test_pattern_is_a_case_sensitive_search(spark):
    from playseg.functions.columns import franchise_match

    titles = ["Pitch Gaffer 2014", "Pitch Gaffer Fan Quiz", "PITCH GAFFER Classic", "Gaffer Pitch Stories", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(franchise_match(df.t, "Pitch Gaffer")).collect()]
    assert got == [True, True, False, False, False]
