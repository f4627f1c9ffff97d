"""Streaming jobs end in the same state as the batch jobs, also across a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from table_checks import assert_same_rows

from playseg.operators.features import feature_rows, features_from_rows
from playseg.plans import log_jobs, scoring_jobs
from playseg.session import dataset_root
from playseg.sources.logs import read_typed_log
from playseg.sources.model_store import load_model
from playseg.streaming import log_streams


@pytest.fixture()
def split_folder(small, tmp_path):
    """A copy of the small tables with the log and requests split into three files each."""
    import pyarrow.parquet as pq

    out = tmp_path / "data"
    out.mkdir()
    for name in os.listdir(small):
        if name in ("play_log.parquet", "score_requests.parquet"):
            table = pq.read_table(os.path.join(small, name))
            folder = out / name
            folder.mkdir()
            step = (table.num_rows + 2) // 3
            for i in range(3):
                pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
        elif name.startswith("model_"):
            shutil.copy(os.path.join(small, name), out / name)
    return str(out)


def test_log_ingest_stream_equals_batch_after_restart(spark, split_folder):
    first = log_streams.log_ingest_stream(spark, split_folder, max_files_per_trigger=1).count()
    again = log_streams.log_ingest_stream(spark, split_folder, max_files_per_trigger=1)
    assert again.count() == first
    assert_same_rows(again.collect(), log_jobs.ingest_raw_log(spark, split_folder).collect())


def test_feature_stream_equals_batch(spark, split_folder):
    streamed = log_streams.user_features_stream(spark, split_folder, max_files_per_trigger=1)
    batch = log_jobs.model_vocabulary_features(spark, split_folder)
    assert_same_rows(streamed.select(*batch.columns).collect(), batch.collect(), rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name", ["user_features_stream", "persona_assignment_stream"])
def test_log_streams_hold_no_state(spark, small, name):
    getattr(log_streams, name)(spark, small)
    checkpoints = glob.glob(f"{dataset_root(spark, small)}/_streams/{name}-*")
    assert checkpoints and not any(os.path.exists(f"{c}/state") for c in checkpoints)


def test_log_streams_store_rows_without_an_exchange(spark, small, capsys):
    log = read_typed_log(spark, small)
    rows = feature_rows(log, ["Vortex Arena"])
    rows.explain()
    features_from_rows(rows, 1).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    log_streams.user_features_stream(spark, small)
    (stored,) = glob.glob(f"{dataset_root(spark, small)}/user_features_stream-*/rows")
    assert spark.read.parquet(stored).count() == log.where("behavior IN ('play', 'purchase')").count()


def test_persona_stream_equals_score_log(spark, split_folder):
    streamed = log_streams.persona_assignment_stream(spark, split_folder, max_files_per_trigger=2)
    assert_same_rows(streamed.collect(), scoring_jobs.score_log(spark, split_folder).collect())


def test_assignment_merge_is_idempotent(spark, small, tmp_path):
    table = str(tmp_path / "assignments")
    first = scoring_jobs.persona_assignments_merge(spark, small, table=table).collect()
    second = scoring_jobs.persona_assignments_merge(spark, small, table=table).collect()
    assert_same_rows(first, second)
    from playseg.streaming.tables import UpsertTable

    current = UpsertTable(spark, table, ["user_id"]).read().collect()
    assert_same_rows(current, first)
