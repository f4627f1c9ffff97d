"""Written tables outlive reruns, and the raw log's columns count by position."""

import pytest
from pyspark.sql import functions as F
from playseg.sources.logs import read_raw_log
from playseg.streaming.tables import UpsertTable


def test_log_columns_count_by_position(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/play_log.parquet")
    log.toDF("a", "b", "c", "d", "e").write.parquet(str(tmp_path / "renamed"))
    assert read_raw_log(spark, str(tmp_path / "renamed")).exceptAll(read_raw_log(spark, f"{small}/play_log.parquet")).isEmpty()
    log.selectExpr("cast(user_id as string)", "game_name", "behavior", "value", "extra").write.parquet(str(tmp_path / "text"))
    with pytest.raises(TypeError):
        read_raw_log(spark, str(tmp_path / "text"))


def test_a_single_batch_is_read_without_an_exchange(spark, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path / "table"), ["id"])
    table.write(spark.range(5).withColumn("x", F.col("id") * 2), 0)
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    table.write(spark.range(1).withColumn("x", F.lit(7)), 1)
    assert sorted(table.read().collect()) == [(0, 7), (1, 2), (2, 4), (3, 6), (4, 8)]
