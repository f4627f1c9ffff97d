"""Reading the raw interaction log and turning it into the typed log.

The raw log has five positional fields - user id, title, behaviour, value,
and an unused trailing field - as a headerless CSV feed or as a Parquet
table.  Both are read with an explicit schema (no inference), the trailing
field is dropped and ``value`` is coerced to hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playseg.functions.columns import coerce_hours

RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("extra", T.StringType()),
    ]
)

TYPED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


_BAD_ROW = "_bad_row"


class LogWidthError(ValueError):
    """The input does not have the five fields of the raw log."""


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source needs a directory or a pattern; turning the last
    character into a one-letter class keeps the match exact.
    """
    return f"{path[:-1]}[{path[-1]}]"


def read_raw_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw log with the fixed five-field schema.

    Parquet input must have exactly five columns, taken by position whatever their names.

    CSV input has no header and may have line breaks within quotes, so one task reads a whole file; deliver
    a large log as several files.  Quotes are doubled, backslashes mean nothing, white space is kept, and an
    empty field is null.  Every row is checked: one that hasn't exactly five fields, or whose user id isn't a
    whole number, stops the job and is named in the error.
    """
    if fmt == "parquet":
        found = spark.read.parquet(path)
        wanted = [f.dataType.simpleString() for f in RAW_LOG_SCHEMA.fields]
        if len(found.columns) != len(wanted):
            raise LogWidthError(
                f"raw log {path} has {len(found.columns)} columns, expected "
                f"{len(wanted)} (user_id, game_name, behavior, value, extra)"
            )
        if [kind for _, kind in found.dtypes] != wanted:
            raise TypeError(f"raw log {path} has columns of types {[k for _, k in found.dtypes]}, expected {wanted}")
        return found.toDF(*RAW_LOG_SCHEMA.names)
    if fmt == "csv":
        found = (
            spark.read.schema(T.StructType([*RAW_LOG_SCHEMA.fields, T.StructField(_BAD_ROW, T.StringType())]))
            .option("columnNameOfCorruptRecord", _BAD_ROW)
            # Unread columns would not count when a row's width is checked.
            .option("columnPruning", "false")
            .option("multiLine", "true")
            # Otherwise the first line break in a title could pass for the one between rows.
            .option("lineSep", "\n")
            .option("escape", '"')
            .csv(path)
        )
        text = F.concat(F.lit("the log has a row that isn't a user id and four other fields: "), F.left(_BAD_ROW, F.lit(200)))
        sound = F.when(F.col(_BAD_ROW).isNull(), True).otherwise(F.raise_error(text).cast("boolean"))
        fields = [F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_LOG_SCHEMA.names[1:]]
        return found.where(sound).select("user_id", *fields)
    raise ValueError(f"unsupported raw log format {fmt!r}")


def typed_log(raw: DataFrame) -> DataFrame:
    """Raw log -> typed log: drop null-user rows and the trailing field, coerce hours.

    Every other row is kept unchanged, including repeats and unknown behaviours.
    """
    return raw.where(F.col("user_id").isNotNull()).select(
        "user_id", "game_name", "behavior", coerce_hours(F.col("value")).alias("value")
    )


def read_typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log of the ``play_log`` table in ``data_dir``."""
    return typed_log(read_raw_log(spark, table_file(data_dir, "play_log")))


def read_raw_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a file stream with the fixed schema (Parquet files)."""
    reader = spark.readStream.schema(RAW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path) if path.endswith(".parquet") else path)
