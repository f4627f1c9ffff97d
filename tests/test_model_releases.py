"""Model releases and assignment tables stay readable through saves and compactions, finished or broken off."""

import dataclasses

import pytest

from playseg.plans.model_jobs import publish_models
from playseg.sources.model_releases import ModelReleases
from playseg.sources.model_store import ModelError, load_model, save_model
from playseg.streaming.tables import UpsertTable


def test_releases_switch_at_once(spark, small, tmp_path):
    saved, candidate = load_model(spark, small), load_model(spark, small, "candidate")
    store = ModelReleases(spark, str(tmp_path))
    with pytest.raises(ModelError):
        store.load()
    assert store.publish(saved) == 1
    held = store.model_dir()
    # A publish that broke off leaves some tables, or all but no entry in the list of releases.
    save_model(spark, candidate, f"{tmp_path}/models/broken")
    assert store.live() == 1 and store.load() == saved
    with pytest.raises(ModelError):
        store.publish(dataclasses.replace(candidate, centroids=candidate.centroids[:3], clusters=[0, 1, 2]))
    assert store.live() == 1
    assert store.publish(candidate) == 2
    assert store.load() == candidate and store.load(1) == saved == load_model(spark, held)


def test_a_saved_model_is_never_overwritten(spark, small, tmp_path):
    model = load_model(spark, small)
    save_model(spark, model, str(tmp_path))
    with pytest.raises(Exception, match="exists"):
        save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model


def test_models_with_problems_are_refused(spark, small, tmp_path):
    for name in ("meta", "vocabulary", "scaler", "components", "persona_map"):
        spark.read.parquet(f"{small}/model_{name}.parquet").write.parquet(f"{tmp_path}/bad_{name}.parquet")
    spark.read.parquet(f"{small}/model_centroids.parquet").limit(3).write.parquet(f"{tmp_path}/bad_centroids.parquet")
    rows = publish_models(spark, f"{tmp_path}/store", {"good": (small, "model"), "bad": (str(tmp_path), "bad")}).collect()
    assert [(r.source, r.release, r.live, r.problems) for r in rows] == [("good", 1, True, []), ("bad", None, False, ["personas", "meta"])]


def test_compaction_changes_no_row(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/t", ["k"])
    table.compact()
    assert table.read() is None and table.last_batch() == -1
    for batch in range(4):
        table.write(spark.createDataFrame([(k, batch) for k in range(batch, 50)], "k long, v long").repartition(4), batch)
    before, early = {tuple(r) for r in table.read().collect()}, table.read()
    files = len(early.inputFiles())
    # What a compaction that broke off leaves is never read.
    spark.createDataFrame([(1, 99)], "k long, v long").write.parquet(f"{tmp_path}/t/_compactions/broken")
    assert {tuple(r) for r in table.read().collect()} == before
    table.compact()
    after = table.read()
    assert {tuple(r) for r in after.collect()} == before == {tuple(r) for r in early.collect()}
    assert len(after.inputFiles()) < files and table.last_batch() == 3
    table.compact()
    assert sorted(table.read().inputFiles()) == sorted(after.inputFiles())
    table.write(spark.createDataFrame([(7, 70), (80, 80)], "k long, v long"), 4)
    later = dict(tuple(r) for r in table.read().collect())
    assert later == dict(before) | {7: 70, 80: 80}
    table.compact()
    assert dict(tuple(r) for r in table.read().collect()) == later


def test_other_read_errors_are_not_taken_for_an_empty_table(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        UpsertTable(spark, f"{tmp_path}/t", ["k"]).last_batch()
