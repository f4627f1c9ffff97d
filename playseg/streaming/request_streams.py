"""Streaming jobs over scoring requests arriving as files.

The model is loaded and checked once, before a query starts; scoring itself
is a stateless projection with the model's numbers as literals.  Outputs and
checkpoints carry the model's fingerprint, so after a change of model all
requests are scored anew, next to the old results.

* ``score_request_stream``: each micro-batch's valid rows are scored and
  written as one partition of the results table, rejected rows as one
  partition of the quarantine table.  A replayed batch rewrites its own
  partitions, so the outputs hold every request exactly once.
* ``request_stream_model_switch``: the same with two models, the second from a set time on.
* ``score_request_stream_dedup``: a streaming aggregation keeps, per
  request id, its earliest arrival; every changed id is (re)scored and
  upserted, so redeliveries and late copies never add rows.
* ``persona_counts_stream`` / ``request_persona_mix_hourly``: distinct valid
  request ids per persona (and per one-hour window of ``sent_at``).  There
  is deliberately no watermark: a request days late still counts in its own
  hour, which keeps deduplication state for every id seen.  Use the RocksDB
  state store for very large request volumes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playseg.plans.request_jobs import RESULT_COLUMNS, score_valid_requests
from playseg.session import stream_checkpoint, table_path
from playseg.sources import requests as req
from playseg.sources.logs import stream_glob, table_file
from playseg.sources.model_store import SegmentationModel, load_model
from playseg.streaming.tables import BATCH, UpsertTable

SWITCH_AT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
REQUEST_SCHEMA = "request_id bigint, sent_at timestamp, received_at timestamp, payload string"


def read_request_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(table_file(data_dir, "score_requests")))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, spark: SparkSession, data_dir: str, name: str, handler, mode: str = "append"):
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", stream_checkpoint(spark, data_dir, name))
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def _write_batch(batch: DataFrame, batch_id: int, root: str, scored: Callable[[DataFrame], DataFrame]) -> None:
    """One partition of rejected requests and one of results; a replayed batch rewrites its own."""
    judged = req.with_reasons(req.parse_requests(batch)).persist()
    valid, rejected = req.divided(judged, batch.columns)
    part = f"{BATCH}={batch_id:012d}"
    rejected.select("request_id", "received_at", "payload", "reasons").write.mode("overwrite").parquet(f"{root}/quarantine/{part}")
    scored(valid).write.mode("overwrite").parquet(f"{root}/results/{part}")
    judged.unpersist()


def score_request_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive, stateless per request; results and quarantine, restartable."""
    model = load_model(spark, model_dir or data_dir)
    root = table_path(spark, data_dir, f"score_request_stream-{model.fingerprint}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, root, lambda valid: score_valid_requests(valid, model, ["request_id", "received_at"]))

    _start(read_request_stream(spark, data_dir, max_files_per_trigger), spark, data_dir, f"score_request_stream-{model.fingerprint}", handle)
    return spark.read.parquet(f"{root}/results").select(*RESULT_COLUMNS)


def request_stream_model_switch(spark: SparkSession, data_dir: str, model_dir: str | None = None, candidate_dir: str | None = None,
                                switch_at: dt.datetime = SWITCH_AT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the request stream with the saved model, and what is received from ``switch_at`` on with the candidate.

    The time of receipt alone decides, so neither batches nor restarts change a result.  The candidate's
    tables are named ``candidate_`` instead of ``model_``, by default in the same folder.  ``switch_at``
    has a time zone.  Both models are checked before the stream starts.
    """
    saved, candidate = load_model(spark, model_dir or data_dir), load_model(spark, candidate_dir or data_dir, "candidate")
    name = f"request_stream_model_switch-{saved.fingerprint}-{candidate.fingerprint}-{int(switch_at.timestamp())}"
    root = table_path(spark, data_dir, name)
    late = F.coalesce(F.col("received_at") >= F.lit(switch_at), F.lit(False))

    def scored(valid: DataFrame) -> DataFrame:
        before, after = (
            score_valid_requests(valid.where(part), model, ["request_id", "received_at"]).withColumn("model", F.lit(label))
            for part, model, label in ((~late, saved, "saved"), (late, candidate, "candidate"))
        )
        return before.unionByName(after)

    stream = read_request_stream(spark, data_dir, max_files_per_trigger)
    _start(stream, spark, data_dir, name, lambda batch, batch_id: _write_batch(batch, batch_id, root, scored))
    return spark.read.parquet(f"{root}/results").select(*RESULT_COLUMNS[:2], "model", *RESULT_COLUMNS[2:])


def _earliest_deliveries(stream: DataFrame) -> DataFrame:
    """Per request id: its earliest arrival (deliveries share sent_at and payload)."""
    return stream.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.min("sent_at").alias("sent_at"),
        F.min_by("payload", "received_at").alias("payload"),
    )


def _dedup_tables(spark: SparkSession, data_dir: str, name: str) -> tuple[UpsertTable, UpsertTable]:
    root = table_path(spark, data_dir, name)
    return UpsertTable(spark, f"{root}/results", ["request_id"]), UpsertTable(spark, f"{root}/quarantine", ["request_id"])


def _run_dedup(spark: SparkSession, data_dir: str, model: SegmentationModel, name: str,
               max_files_per_trigger: int | None) -> tuple[UpsertTable, UpsertTable]:
    results, quarantine = _dedup_tables(spark, data_dir, name)

    def handle(changed: DataFrame, batch_id: int) -> None:
        judged = req.with_reasons(req.parse_requests(changed)).persist()
        valid, rejected = req.divided(judged, changed.columns)
        quarantine.write(rejected.select("request_id", "received_at", "payload", "reasons"), batch_id)
        results.write(score_valid_requests(valid, model, ["request_id", "sent_at", "received_at"]), batch_id)
        judged.unpersist()

    stream = _earliest_deliveries(read_request_stream(spark, data_dir, max_files_per_trigger))
    _start(stream, spark, data_dir, name, handle, mode="update")
    return results, quarantine


def score_request_stream_dedup(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """One scored row per distinct valid request id, with its earliest delivery; restartable."""
    model = load_model(spark, model_dir or data_dir)
    results, _ = _run_dedup(spark, data_dir, model, f"score_request_stream_dedup-{model.fingerprint}", max_files_per_trigger)
    return results.read().select(
        "request_id", "sent_at", "received_at", "assigned_cluster", "assigned_persona", "marketing_action_item"
    )


def _scored_distinct(spark: SparkSession, data_dir: str, model: SegmentationModel,
                     max_files_per_trigger: int | None) -> DataFrame:
    stream = read_request_stream(spark, data_dir, max_files_per_trigger)
    valid, _ = req.split_requests(stream)
    scored = score_valid_requests(valid, model, ["request_id", "sent_at"])
    return scored.dropDuplicates(["request_id"])


def persona_counts_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct valid request ids per assigned persona; restartable."""
    model = load_model(spark, model_dir or data_dir)
    out = table_path(spark, data_dir, f"persona_counts_stream-{model.fingerprint}")
    counts = _scored_distinct(spark, data_dir, model, max_files_per_trigger).groupBy(
        F.col("assigned_cluster").alias("persona_id"), F.col("assigned_persona").alias("persona")
    ).agg(F.count(F.lit(1)).alias("requests"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _start(counts, spark, data_dir, f"persona_counts_stream-{model.fingerprint}", handle, mode="complete")
    return spark.read.parquet(out)


def request_persona_mix_hourly(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct valid requests per one-hour window of send time and persona; late arrivals count in their hour."""
    model = load_model(spark, model_dir or data_dir)
    out = table_path(spark, data_dir, f"request_persona_mix_hourly-{model.fingerprint}")
    mix = (
        _scored_distinct(spark, data_dir, model, max_files_per_trigger)
        .groupBy(F.window("sent_at", "1 hour").alias("w"), F.col("assigned_cluster").alias("persona_id"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "persona_id", "requests")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _start(mix, spark, data_dir, f"request_persona_mix_hourly-{model.fingerprint}", handle, mode="complete")
    return spark.read.parquet(out)
