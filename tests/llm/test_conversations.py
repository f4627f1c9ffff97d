"""Repairs of conversations, against a search through all edits.  All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from playseg.llm import conversation_repair as cr

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def _all_repairs(turns, most_insertions=3):
    """Every audit for the turns (initial, fault) that gives a whole conversation, with its cost."""
    for insertions in range(most_insertions + 1):
        for at in itertools.combinations(range(len(turns) + insertions), insertions):
            for edits in itertools.product("KRD", repeat=len(turns)):
                rest, own = iter(zip(edits, turns)), [""]
                audit, cost = "", 0
                for place in range(len(turns) + insertions):
                    edit, (initial, fault) = ("I", ("", "")) if place in at else next(rest)
                    audit, cost = audit + edit, cost + COSTS[edit]
                    if edit == "K" or edit == "R" or edit == "I":
                        cost += fault == "truncated"
                        cost += 100 * (fault in ("blank", "duplicate"))
                        own = [x + y for x in own for y in (initial if edit == "K" else "ua")]
                if any(re.fullmatch("(s?(ua)+)?", x) for x in own):
                    yield cost, audit


def test_cheapest_repairs_match_a_search_through_all_edits():
    draw = random.Random(2)
    for _ in range(120):
        turns = [(draw.choice(["s", "u", "a", "x", ""]), draw.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 4))]
        turns = [(i or " ", f) for i, f in turns]
        assert cr.cheapest_repair(turns) == min(_all_repairs(turns)), turns


def test_long_conversations_are_repaired():
    turns = [("s", "")] + [("u", ""), ("a", "")] * 3000
    assert cr.cheapest_repair(turns) == (0, "K" * 6001)
    assert cr.cheapest_repair(turns[:1] + turns[2:]) == (2, "KI" + "K" * 5999)


def _digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversations_with_faults(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And"), (1, 5, "assistant", " \t"),
        (2, None, None, None),
        (3, 7, "assistant", "Yes?"), (3, None, "user", "Well. "),
        (4, 1, "system", "Be brief."), (4, 2, "assistant", "No.\n"),
        (None, 1, "user", "x" * 100_000 + "."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("other"))
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in cr.repaired_digests(turns, ids).collect()}
    assert found == {
        1: (2, 1, 1, 1, 1, 9, "KKDDD", _digest("user:Hi.", "assistant:Hello!")),
        2: (0, 1, 0, 0, 0, 3, "D", _digest()),
        3: (0, 0, 0, 0, 0, 0, "KK", _digest("user:Well. ", "assistant:Yes?")),
        4: (0, 0, 0, 0, 1, 2, "KIK", _digest("system:Be brief.", "user:", "assistant:No.\n")),
        5: (0, 0, 0, 0, 0, 0, "", _digest()),
    }
    audits = cr.audit(turns)
    assert audits.where("conv_id IS NULL").select("audit").first().audit == "KI"
    assert cr.repair(turns, audits).where("conv_id IS NULL AND place = 1").first().role == "assistant"
    assert cr.audit(turns.limit(0)).count() == 0
