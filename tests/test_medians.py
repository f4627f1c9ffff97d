"""Exact medians against Python's own, on values made up for the test."""

import random
import statistics

from playseg.operators.quantiles import exact_median


def test_exact_medians_of_odd_even_tied_and_lopsided_groups(spark):
    draw = random.Random(3)
    groups = {
        "most rows": [round(draw.expovariate(0.01), 1) for _ in range(20000)],
        "close values": [100 + draw.random() / 1000 for _ in range(501)],
        "both signs": [draw.uniform(-5, 5) for _ in range(400)],
        "two far apart": [-1e300, 1e-300],
        "ties": [2.0] * 30 + [7.5] * 30,
        "zeros": [0.0] * 9 + [1.0] * 4,
        "one": [3.25],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]] + [("nulls", None)]
    found = exact_median(spark.createDataFrame(rows, "name string, x double"), ["name"], "x").collect()
    assert {r.name: r.median for r in found} == {name: statistics.median(v) for name, v in groups.items()}


def test_rows_are_exchanged_by_group_and_value(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS name", "double(id % 70) AS x")
    plan = exact_median(rows, ["name"], "x")._jdf.queryExecution().executedPlan().toString()
    scans = [part for part in plan.split("Exchange hashpartitioning(")[1:] if "Range (0, 1000" in part]
    assert scans and all("_x" in part.split(")")[0] for part in scans)
