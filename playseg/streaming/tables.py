"""A keyed table that streaming micro-batches (or repeated batch runs) upsert into.

Plain Parquet has no MERGE, so the table is *merge-on-read*: every write
adds one partition ``batch=<n>`` holding the new version of the rows it
touches, and a read keeps, per key, the row of the highest batch.

* Exactly-once with Structured Streaming: a replayed micro-batch after a
  restart rewrites the same ``batch=<id>`` partition with the same rows.
* Idempotent batch merges: rerunning with the same input writes rows equal
  to the ones already current, so the read view does not change.

Reading costs one shuffle by key.  ``compact`` writes the current rows anew, as
one set of files that stands for all batches so far.  It counts from the moment
its entry appears in the table's list of compactions, a single file; before
that, and if it breaks off, the table is read as before.  The files it replaces
stay where they are, so readers that started earlier finish undisturbed; delete
them when none is left.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
_COMPACTIONS = "_compactions"


def _above(batch: int) -> str:
    """A file pattern for all batch numbers above ``batch``, so that a read doesn't list the others' files."""
    digits = f"{batch:012d}"
    return "{" + ",".join(f"{digits[:i]}[{int(d) + 1}-9]{'?' * (11 - i)}" for i, d in enumerate(digits) if d != "9") + "}"


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the new versions of ``rows``' keys as batch ``batch_id`` (replacing that batch)."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id:012d}")

    def _stored(self, path: str) -> DataFrame | None:
        """The Parquet table at ``path``, or None where there is none yet."""
        try:
            return self.spark.read.option("basePath", self.path).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _compacted(self) -> tuple[int, str] | None:
        """The last batch that the newest compaction holds, and the compaction's folder."""
        done = self._stored(f"{self.path}/{_COMPACTIONS}/done")
        if done is None:
            return None
        newest = done.agg(F.max(F.struct("upto", "id"))).first()[0]
        return newest["upto"], f"{self.path}/{_COMPACTIONS}/{newest['id']}"

    def _all(self) -> DataFrame | None:
        compacted = self._compacted()
        if compacted is None:
            return self._stored(self.path)
        upto, folder = compacted
        rows = self.spark.read.parquet(folder).withColumn(BATCH, F.lit(upto))
        later = self._stored(f"{self.path}/{BATCH}={_above(upto)}")
        return rows if later is None else rows.unionByName(later)

    def compact(self) -> None:
        """Replace all batches so far by one set of files with each key's current row; reads don't change."""
        last, compacted = self.last_batch(), self._compacted()
        if last < 0 or (compacted and compacted[0] == last):
            return
        name = uuid.uuid4().hex
        self.read(upto=last).write.parquet(f"{self.path}/{_COMPACTIONS}/{name}")
        done = self.spark.createDataFrame([(last, name)], "upto long, id string")
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/{_COMPACTIONS}/done")

    def last_batch(self) -> int:
        rows = self._all()
        if rows is None:
            return -1
        value = rows.agg(F.max(BATCH)).collect()[0][0]
        return -1 if value is None else int(value)

    def read(self, columns: list[str] | None = None, upto: int | None = None) -> DataFrame | None:
        """Current row per key (the one from the highest batch, or the highest up to ``upto``)."""
        rows = self._all()
        if rows is None:
            return None
        rows = rows if upto is None else rows.where(F.col(BATCH) <= upto)
        values = columns or [c for c in rows.columns if c != BATCH and c not in self.keys]
        if len({file.rsplit("/", 1)[0] for file in rows.inputFiles()}) == 1:
            # One batch or compaction holds each key once.
            return rows.select(*self.keys, *values)
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
