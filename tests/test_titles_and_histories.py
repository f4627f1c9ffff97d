"""Merged spellings of titles and personas of accounts over time, against plain Python."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F
from table_checks import assert_same_rows

from playseg.operators.histories import persona_periods
from playseg.operators.titles import title_spellings, with_merged_titles
from playseg.plans import log_jobs
from playseg.sources.logs import TYPED_LOG_SCHEMA


def test_spellings_differ_in_case_space_and_composition_only(spark):
    # Spellings are made up for the test.
    groups = [["Caf\u00e9  Run", "cafe\u0301 run", " CAF\u00c9\u3000RUN"], ["Cafe Run"], ["Cafe-Run"], [" Alone "], ["", " "], ["a\x1cb"], ["a b"]]
    rows = [(1, t, "play", 1.0) for group in groups for i, t in enumerate(group) for _ in range(1 + (i == 1))]
    log = spark.createDataFrame([*rows, (2, None, "play", 2.0)], TYPED_LOG_SCHEMA)
    spellings = title_spellings(log)
    wanted = [(t, group[min(1, len(group) - 1)], 1 + (i == 1)) for group in groups for i, t in enumerate(group)]
    assert_same_rows(spellings.collect(), wanted)
    merged = with_merged_titles(log, spellings)
    names = {t: name for t, name, _ in wanted}
    assert_same_rows(merged.collect(), [(u, names.get(t), b, v) for u, t, b, v in log.collect()])
    assert title_spellings(merged).where("game_name <> merged_name").isEmpty()


def test_merged_log_keeps_every_row(spark, odd):
    spellings = log_jobs.merge_title_spellings(spark, odd)
    assert spellings.agg(F.sum("rows")).first()[0] == log_jobs.read_typed_log(spark, odd).where("game_name IS NOT NULL").count()
    assert spellings.select("merged_name").subtract(spellings.where("game_name = merged_name").select("merged_name")).isEmpty()


def _periods(rows):
    found = []
    for user, mine in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        runs = [(persona, list(run)) for persona, run in itertools.groupby(mine, key=lambda r: r[3])]
        starts = [run[0][1] for _, run in runs]
        for i, (persona, run) in enumerate(runs):
            found.append((user, i + 1, persona, starts[i], starts[i + 1] if i + 1 < len(runs) else None, len(run)))
    return found


def test_periods_join_successive_requests(spark):
    draw = random.Random(3)
    begin = dt.datetime(2024, 5, 1, 22)
    rows = [(draw.choice((1, 1, 1, 2, 3)), begin + dt.timedelta(minutes=20 * draw.randint(0, 60)), i, draw.choice((0, 0, 0, 1, 2))) for i in range(300)]
    requests = spark.createDataFrame(rows, "user_id long, sent_at timestamp, request_id long, persona_id int")
    assert_same_rows(persona_periods(requests).collect(), _periods(rows))
