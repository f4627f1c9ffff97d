"""Log ingest, quality report and feature roll-ups against the SQL oracle."""

from __future__ import annotations

import pytest
from table_checks import assert_matches_sql, data_dir

from playseg.plans import log_jobs as jobs
from playseg.sources.logs import RAW_LOG_SCHEMA

CASES = [
    (jobs.ingest_raw_log, jobs.INGEST_RAW_LOG_SQL),
    (jobs.log_quality_summary, jobs.LOG_QUALITY_SUMMARY_SQL),
    (jobs.user_play_stats, jobs.USER_PLAY_STATS_SQL),
    (jobs.user_purchase_counts, jobs.USER_PURCHASE_COUNTS_SQL),
    (jobs.title_hour_totals, jobs.TITLE_HOUR_TOTALS_SQL),
    (jobs.top_title_vocabulary, jobs.TOP_TITLE_VOCABULARY_SQL),
    (jobs.user_title_hours, jobs.USER_TITLE_HOURS_SQL),
    (jobs.user_features_model_vocabulary, jobs.USER_FEATURES_MODEL_VOCABULARY_SQL),
    (jobs.user_features, jobs.USER_FEATURES_SQL),
    (jobs.title_play_stats, jobs.TITLE_PLAY_STATS_SQL),
    (jobs.vocabulary_drift, jobs.VOCABULARY_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    path = data_dir(folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_features_exchange_the_log_once(spark, small, capsys):
    jobs.model_vocabulary_features(spark, small).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_log_quality_exchanges_users_rows_once(spark, capsys):
    rows = [  # made up for the test: fields that only their lengths or nulls tell apart
        (1, "a1:b", "purchase", "1", None), (1, "a", "purchase", "1", None), (1, "a", "purchase", "1", "-"), (1, "a", "purchase", "1", None),
        (2, "", "play", None, "0"), (2, None, "play", "", "0"), (2, None, "purchase", "", "0"),
        (None, "a", "play", "1", None), (None, "a", "play", "1", None), (None, "a", "play", "1", ""),
    ]
    report = jobs.log_quality(spark.createDataFrame(rows, RAW_LOG_SCHEMA))
    report.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(user_id") == 1
    found = dict(report.collect())
    assert len(found) == 7 and found["repeated_row"] == 2 and found["purchase_only_user"] == 1 and found["null_user"] == 3
