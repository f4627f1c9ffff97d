"""A folder of numbered model releases, of which readers always see one that is complete.

```
<folder>/models/<id>/model_*.parquet   the six tables of one release, never changed
<folder>/releases/                     one row per published release: number and id
```

A release goes live with its row in ``releases``, a single file that appears at once.  Its tables are
written and checked before that, so a publish that breaks off leaves the release before it live, and the
files it left are never read.  One job publishes at a time; any number may read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from playseg.sources.model_store import (
    ModelError,
    SegmentationModel,
    check_model_rows,
    collect_model_rows,
    load_model,
    save_model,
)


class ModelReleases:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _published(self) -> dict[int, str]:
        try:
            rows = self.spark.read.schema("release int, id string").parquet(f"{self.folder}/releases")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["release"]: r["id"] for r in rows.collect()}

    def live(self) -> int | None:
        """Number of the live release, or None while nothing is published."""
        return max(self._published(), default=None)

    def model_dir(self, release: int | None = None) -> str:
        """Folder of the six tables of a release, by default the live one."""
        published = self._published()
        number = max(published, default=None) if release is None else release
        if number not in published:
            raise ModelError(f"{self.folder} has no release {'yet' if release is None else release}")
        return f"{self.folder}/models/{published[number]}"

    def load(self, release: int | None = None) -> SegmentationModel:
        return load_model(self.spark, self.model_dir(release))

    def publish(self, model: SegmentationModel) -> int:
        """Write the model as a new release, check what was written, and switch to it; returns its number."""
        name = uuid.uuid4().hex
        save_model(self.spark, model, f"{self.folder}/models/{name}")
        report = check_model_rows(collect_model_rows(self.spark, f"{self.folder}/models/{name}"))
        if not report["valid"]:
            raise ModelError(f"model tables are inconsistent: {', '.join(report['problems'])}")
        number = (self.live() or 0) + 1
        row = self.spark.createDataFrame([(number, name)], "release int, id string")
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/releases")
        return number
