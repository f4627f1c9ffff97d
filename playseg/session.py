"""Where jobs put what they write.

Jobs never name a fixed folder.  Output tables go under an *output root*:

1. the session setting ``playseg.output.dir`` when the caller set it, else
2. ``<spark.sql.warehouse.dir>/playseg`` - on a cluster the warehouse is
   shared storage, so every executor and a restarted driver see the same
   files.

Intermediate tables go to the session's shared folder (``spark.checkpoint.dir``),
each to a fresh path, so that queries never overwrite each other's tables.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "playseg.output.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


def keep_compiled(spark: SparkSession) -> None:
    """Let Spark divide generated code that the JVM would only interpret, unless the session has a limit of its own.

    The JVM never compiles methods above 8000 bytes, which the sums and scores of many features exceed.
    """
    if spark.conf.get(METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(METHOD_LIMIT_CONF, "8000")


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/playseg"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs over one input folder.

    Runs over different input folders must not overwrite each other, so the
    folder name carries the input's base name and a short hash of its path.
    """
    clean = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{base}-{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/{name}"


def stream_checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/_streams/{name}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, for tables that live as long as one run.

    ``spark.checkpoint.dir`` names it on a cluster; only where the session has none is one set,
    under the output root.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{output_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and return the written table.

    The lineage ends there, so a lost executor costs only the tasks it ran.  No two calls share a
    folder, so a result that a caller still holds is never overwritten.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``path`` and return the written table.

    Every run has a folder of its own, so that a table which a caller or another job still reads is
    never overwritten.  Reading the table back cuts the lineage.
    """
    target = f"{path}/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)
