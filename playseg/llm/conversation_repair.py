"""Repairing conversations at the least cost, so that user and assistant take turns.

A repaired conversation has at most one system turn, then pairs of a user's and an assistant's turn, or
it has no turns at all.  Turns are kept, given another role, deleted or inserted.

The repairs are found by weighted interval parsing.  The grammar is in Chomsky normal form: a
nonterminal (p, q) stands for turns that lead from state p of a conversation to state q, and (p, q)
becomes (p, r) (r, q).  A span's cell holds the cheapest repair for each nonterminal, with its cost and
its audit: the initials of its edits, of which the first in ASCII order wins among repairs that cost the
same.  Whatever the length of a span, one split of it finds its best repairs, since p and q alone say
what may stand before and after.  Spans of one turn are therefore combined to spans of two, four, eight
turns and so on.  Inserted turns come from the closure of the insertions, which stands before each turn
and at the end.

Of each conversation's texts only faults and hashes take part in the search.  The repaired turns are
then streamed from the sorted table, so memory does not depend on the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playseg.llm.words import SPACES
from playseg.session import scratch_table

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Where a conversation stands (0: nothing yet, 1: system turn, 2: user's turn, 3: whole pairs) and what may follow.
_FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_STATES = range(4)
_WHOLE = (0, 3)
_EXPECTED = {0: "user", 1: "user", 2: "assistant", 3: "user"}
#: Cells of spans up to 2 ** 4 turns are remembered.
_SHORT = 4

Cell = tuple[tuple[int, str] | None, ...]


def _cell(repairs: Iterable[tuple[int, int, int, str]]) -> Cell:
    """The best of the repairs (from state, to state, cost, audit) for each pair of states."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for p, q, *repair in repairs:
        best[p, q] = min(best.get((p, q), tuple(repair)), tuple(repair))
    return tuple(best.get((p, q)) for p in _STATES for q in _STATES)


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two spans that follow each other."""
    return _cell(
        (p, q, a[0] + b[0], a[1] + b[1])
        for p in _STATES for r in _STATES if (a := left[4 * p + r])
        for q in _STATES if (b := right[4 * r + q])
    )


_joined_short = lru_cache(1 << 14)(_joined)


@lru_cache(1)
def _insertions() -> Cell:
    """The cheapest insertions from each state to each other, or none."""
    one = _cell(chain(((p, p, 0, "") for p in _STATES), ((p, q, INSERT, "I") for (p, role), q in _FOLLOWS.items() if role != "s")))
    return _joined(one, one)


@lru_cache(1 << 10)
def _turn(initial: str, fault: str) -> Cell:
    """The cell of one turn, with the insertions before it."""
    repairs = [(p, p, DELETE, "D") for p in _STATES]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        repairs += [(p, q, extra, "K") for (p, role), q in _FOLLOWS.items() if role == initial]
        repairs += [(p, q, RELABEL + extra, "R") for (p, role), q in _FOLLOWS.items() if role != "s"]
    return _joined(_insertions(), _cell(repairs))


def cheapest_repair(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit for the turns of a conversation, each given by its role's initial and its fault."""
    cells = [_turn(*t) for t in turns]
    level = 0
    while len(cells) > 1:
        join = _joined_short if level < _SHORT else _joined
        cells = [join(*pair) if len(pair) == 2 else pair[0] for pair in (cells[i : i + 2] for i in range(0, len(cells), 2))]
        level += 1
    whole = _joined(cells[0], _insertions()) if cells else _insertions()
    return min(whole[q] for q in _WHOLE if whole[q])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], most: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, most)):
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in some])


def _judged(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, text_key and fault, without duplicates being marked."""
    text = F.coalesce("text", F.lit(" "))
    end = F.rtrim(text, F.lit(SPACES))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated").otherwise("")
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.xxhash64(text).alias("text_key"), fault.alias("fault")
    )


_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation of a sorted table (conv_id, turn, role, fault)."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        counts = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        signs, illegal, numbers, first, last = [], 0, 0, None, None
        for _, turn, role, fault in turns:
            counts[fault] += 1
            illegal += bool(signs) and signs[-1][0] + role[:1] not in ("su", "ua", "au")
            signs.append((role[:1], fault))
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        yield conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, *cheapest_repair(signs)


def audit(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    The turns stand in order of their numbers, nulls first, and those with one number in order of role
    and a hash of the text.  A null role or text counts as one space.  The first fault of a turn counts:
    blank (no characters but white space), duplicate (a turn before has its role and text) or truncated
    (the last character isn't a full stop, exclamation or question mark).  The result has conv_id; gaps,
    the turn numbers missing between the first and the last; blank, duplicate and truncated turns;
    illegal, neighbours that don't alternate; and cost and audit of the cheapest repair.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn"))
    rows = _judged(turns).drop("text").repartition("conv_id").withColumn("seen", seen)
    fault = F.when((F.col("seen") > 1) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault"))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text_key", "seen").select("conv_id", "turn", "role", fault.alias("fault"))
    names = [part.split()[0] for part in _AUDIT.split(", ")]
    return rows.mapInArrow(lambda batches: _batches(_audited(_rows(batches)), names), _AUDIT)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of a sorted table (conv_id, audit, role, text) where the audit comes first."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        state, place = 0, 0
        for edit in next(turns)[1]:
            role, text = (_EXPECTED[state], "") if edit == "I" else next(turns)[2:]
            if edit != "D":
                role = _EXPECTED[state] if edit == "R" else role
                yield conv_id, place, role, text
                state, place = _FOLLOWS[state, role[0]], place + 1


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of the repaired turns, by the audits that ``audit`` found.

    The rows of a conversation stand together, in order.
    """
    rows = _judged(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "text_key")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"), ("text_key", "long"))]
    rows = audits.select("conv_id", "audit", *none).union(rows).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text_key").select("conv_id", "audit", "role", "text")
    names = ["conv_id", "place", "role", "text"]
    return rows.mapInArrow(lambda batches: _batches(_edited(_rows(batches)), names), "conv_id long, place long, role string, text string")


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, role, text in turns:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def repaired_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conversation, with a SHA-256 digest of its repaired turns.

    The digest is that of the lines ``role:text``.  ``conversations`` lists the ids (``conv_id``) to
    report; those without turns have no faults, no cost and the digest of an empty text.
    """
    audits = scratch_table(audit(turns), "conversation_audits")
    names = ["conv_id", "repaired_sha256"]
    digests = repair(turns, audits).mapInArrow(lambda batches: _batches(_digests(_rows(batches)), names), "conv_id long, repaired_sha256 string")
    found = conversations.select("conv_id").distinct().join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    nothing = {name: 0 for name in audits.columns[1:-1]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.fillna(nothing)
