"""Streaming jobs over the interaction log arriving as files.

* ``log_ingest_stream``: typed rows appended to the log table (file sink:
  exactly-once through the checkpoint).
* ``user_features_stream``: per-user features kept current.  Each micro-batch
  writes what the features need of its rows beside those of the batches before,
  and recomputes the features of just the users they belong to from all rows so
  far, with one exchange by user.  So nothing is held in the stream's state.
  Arrival order, late rows and repeats do not matter because every aggregate is
  order-free.
* ``persona_assignment_stream``: the same, plus scoring the changed users
  with the saved model (loaded and checked once, before the query starts).

Outputs and checkpoints carry a fingerprint of the model or vocabulary, so a new
one starts over and gives every user a new result.  All queries run with ``availableNow`` triggers and resume from their
checkpoints after a stop.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playseg.operators import scoring
from playseg.operators.features import feature_rows, features_from_rows
from playseg.session import stream_checkpoint, table_path
from playseg.sources.logs import read_raw_log_stream, table_file, typed_log
from playseg.sources.model_store import SegmentationModel, load_model, load_vocabulary
from playseg.streaming.tables import BATCH, UpsertTable


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def log_ingest_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the raw log as a file stream into the typed log table; restartable without loss or duplicates."""
    out = table_path(spark, data_dir, "typed_log_stream")
    stream = typed_log(read_raw_log_stream(spark, table_file(data_dir, "play_log"), max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", stream_checkpoint(spark, data_dir, "log_ingest"))
        .trigger(availableNow=True)
        .start(out)
    )
    _await(query)
    return spark.read.parquet(out)


def _run_feature_stream(spark: SparkSession, data_dir: str, name: str, titles: list[str],
                        model: SegmentationModel | None, max_files_per_trigger: int | None) -> str:
    # A name of its own: tables under other names hold sums by title, not rows.
    name = f"{name}-rows"
    root = table_path(spark, data_dir, name)
    history = f"{root}/rows"
    features = UpsertTable(spark, f"{root}/features", ["user_id"])
    personas = UpsertTable(spark, f"{root}/personas", ["user_id"])

    def upsert(log: DataFrame, batch_id: int) -> None:
        written = f"{history}/{BATCH}={batch_id:012d}"
        feature_rows(log, titles).write.mode("overwrite").parquet(written)
        mine = spark.read.parquet(written)
        if batch_id > 0:
            rows = spark.read.parquet(history).where(F.col(BATCH) <= batch_id)
            mine = rows.join(mine.select("user_id").distinct(), "user_id", "left_semi")
        features.write(features_from_rows(mine, len(titles)), batch_id)
        if model is not None:
            scored = scoring.score(spark.read.parquet(f"{features.path}/batch={batch_id:012d}"), model, ["user_id"])
            personas.write(scored, batch_id)

    stream = typed_log(read_raw_log_stream(spark, table_file(data_dir, "play_log"), max_files_per_trigger))
    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", stream_checkpoint(spark, data_dir, name))
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return root


def user_features_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user features kept current while the log arrives as files; restartable."""
    titles = load_vocabulary(spark, model_dir or data_dir)
    name = f"user_features_stream-{hashlib.sha256(repr(titles).encode()).hexdigest()[:12]}"
    root = _run_feature_stream(spark, data_dir, name, titles, None, max_files_per_trigger)
    return UpsertTable(spark, f"{root}/features", ["user_id"]).read()


def persona_assignment_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's persona kept current while the log arrives; users are rescored when their rows change."""
    model = load_model(spark, model_dir or data_dir)
    root = _run_feature_stream(spark, data_dir, f"persona_assignment_stream-{model.fingerprint}", model.titles, model,
                               max_files_per_trigger)
    current = UpsertTable(spark, f"{root}/personas", ["user_id"]).read()
    return current.select("user_id", "cluster", "persona_id", "persona", "marketing_action")
