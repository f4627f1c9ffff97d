"""Spellings of one title brought under one name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that Unicode counts as white space.
_SPACES = r"[\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def plain_spelling(title: str) -> str:
    """The title composed (NFC), in lower case, with single spaces and none at its ends."""
    lower = unicodedata.normalize("NFC", unicodedata.normalize("NFC", title).lower())
    return re.sub(_SPACES, " ", lower).strip(" ")


@F.pandas_udf(StringType())
def _plain_spelling(titles: pd.Series) -> pd.Series:
    return titles.map(plain_spelling)


def title_spellings(log: DataFrame) -> DataFrame:
    """Every spelling in the log, the most frequent spelling of the same title, and the spelling's rows.

    Of equally frequent spellings the first in code-point order counts.  Rows are counted before the
    spellings are compared, so Python sees each one once.
    """
    counts = log.where("game_name IS NOT NULL").groupBy("game_name").agg(F.count("*").alias("rows"))
    best = F.min(F.struct((-F.col("rows")).alias("order"), "game_name")).over(Window.partitionBy("title"))
    return counts.withColumn("title", _plain_spelling("game_name")).select("game_name", best["game_name"].alias("merged_name"), "rows")


def with_merged_titles(log: DataFrame, spellings: DataFrame) -> DataFrame:
    """The log with each title under its merged name; rows without a title stay as they are."""
    renamed = spellings.where("game_name <> merged_name").select("game_name", "merged_name")
    name = F.coalesce("merged_name", "game_name").alias("game_name")
    joined = log.join(renamed, "game_name", "left")
    return joined.select(*(name if c == "game_name" else c for c in log.columns))
