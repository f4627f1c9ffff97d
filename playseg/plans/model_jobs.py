"""Publishing models in a folder of releases that scoring jobs read from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playseg.sources.model_releases import ModelReleases
from playseg.sources.model_store import check_model_rows, collect_model_rows, model_from_rows


def publish_models(spark: SparkSession, store: str, offers: dict[str, tuple[str, str]]) -> DataFrame:
    """Offer models to the store in turn; those with problems are refused and the live release stays.

    ``offers`` gives, by name, each model's folder and what its tables' names begin with.  Returns one row
    per offer: source, release (null if refused), live, n_components, variance_explained and problems.
    """
    releases = ModelReleases(spark, store)
    rows = []
    for source, (folder, kind) in offers.items():
        found = collect_model_rows(spark, folder, kind)
        report = check_model_rows(found)
        number = releases.publish(model_from_rows(found)) if report["valid"] else None
        rows.append((source, number, report["n_components"], report["variance_explained"], report["problems"]))
    live = releases.live()
    return spark.createDataFrame(
        [(source, number, number is not None and number == live, *rest) for source, number, *rest in rows],
        "source string, release int, live boolean, n_components int, variance_explained double, problems array<string>",
    )
