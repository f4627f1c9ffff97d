"""Finding secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access keys and long hexadecimal numbers.
For other long strings the encoding is inferred from the characters (hexadecimal, base 32, base 64),
and three tests ask whether they are random in it: chi-squared for equal use of the alphabet, the
number of runs above and below its middle, and the correlation of neighbours.  What passes them must
also be unlike ordinary words: its p-value bounds the chance that text with the letter shares of
ordinary words looks as random, so longer strings can reach smaller values, and the
Benjamini-Hochberg rule over all strings of all documents limits the share of false finds.

Spans count characters (code points), the end exclusive.  All of it is column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"()(AKIA[A-Z0-9]{16,})"
HEX = r"()([0-9a-f]{24,})"
RANDOM = r"()((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,})"
#: Kinds in the order that spans with one start are listed in, and the least length of the second group.
KINDS = {"assign": (ASSIGN, 6), "access": (ACCESS, 20), "hex": (HEX, 24), "random": (RANDOM, 20)}
FALSE_FINDS = 0.01
_OPEN, _VALUE, _CLOSE = "\x01", "\x02", "\x03"
#: Encodings: the pattern of all characters, and the alphabet.
ALPHABETS = {
    "hex": ("^[0-9a-fA-F]+$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": ("^.+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
#: Shares of capitals, small letters, digits and other characters in names and joined words.
ORDINARY = (0.08, 0.80, 0.09, 0.03)
#: Standard deviations from randomness that a test allows.
ALLOWED = 3.0
_SPAN = "struct<start:int,place:int,end:int,kind:string,value:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(values: Column) -> Column:
    """The array in blocks of about the root of its size, so that work in two levels grows slower than its square."""

    def cut(x: Column) -> Column:
        step = F.greatest(F.ceil(F.sqrt(F.size(x))), F.lit(1)).cast("int")
        starts = F.when(F.size(x) > 0, F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1)), step)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.slice(x, at, step))

    return _with(values, cut)


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of the numbers, what ``join`` makes of 0 and all numbers before it."""

    def running(x: Column, start: Column) -> Column:
        return F.aggregate(x, F.array(start).cast("array<int>"), lambda done, y: F.array_append(done, join(F.element_at(done, -1), y)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda x: F.aggregate(x, F.lit(0), join))
        return F.flatten(F.zip_with(blocks, F.slice(running(totals, F.lit(0)), 1, F.size(blocks)), lambda x, at: F.slice(running(x, at), 1, F.size(x))))

    return _with(_blocks(values), joined)


def _matches(text: Column, kind: str) -> Column:
    """Spans of one kind, left to right.

    The matches are marked in the text with control characters, and the lengths between the marks
    give their places.  Where the text itself holds such characters, another one stands for them.
    """
    pattern, least = KINDS[kind]
    holds_marks = text.contains(_OPEN) | text.contains(_VALUE) | text.contains(_CLOSE)
    clean = F.when(holds_marks, F.translate(text, _OPEN + _VALUE + _CLOSE, "\x04\x04\x04")).otherwise(text)
    parts = F.split(F.regexp_replace(clean, pattern, f"{_OPEN}$1{_VALUE}$2{_CLOSE}"), _OPEN)

    def places(parts: Column) -> Column:
        # Each part after the first begins with a match and holds the two marks that follow the first one.
        widths = F.transform(parts, lambda part, i: F.length(part) - F.when(i > 0, 2).otherwise(0))

        def span(part: Column, at: Column) -> Column:
            match = F.substring_index(part, _CLOSE, 1)
            return F.struct(
                at.alias("start"), F.lit(list(KINDS).index(kind)).alias("place"), (at + F.length(match) - 1).alias("end"),
                F.lit(kind).alias("kind"), F.substring_index(match, _VALUE, -1).alias("value"),
            )

        found = F.slice(F.zip_with(parts, _before(widths, lambda a, b: a + b), span), 2, F.greatest(F.size(parts) - 1, F.lit(0)))
        return F.filter(found, lambda s: F.length(s["value"]) >= least)

    return _with(parts, places)


def _encoding(value: Column) -> Column:
    chosen = F.when(F.lit(False), F.lit(""))
    for pattern, alphabet in ALPHABETS.values():
        chosen = chosen.when(value.rlike(pattern), F.lit(alphabet))
    return chosen


def _square(x: Column) -> Column:
    return x * x


def looks_random(value: Column) -> Column:
    """Whether chi-squared, runs and serial correlation all allow that the string is random in its encoding."""

    def tested(v: Column) -> Column:
        # v: text in one case if hexadecimal, alphabet, and the characters' places in the alphabet.
        n, size = F.length(v["text"]).cast("double"), F.length(v["alphabet"]).cast("double")
        counts = F.transform(F.array_distinct(v["at"]), lambda a: F.size(F.filter(v["at"], lambda b: a == b)).cast("double"))
        free = size - 1
        chi = F.aggregate(counts, F.lit(0.0), lambda s, c: s + _square(c - n / size)) * size / n
        chi = chi + (size - F.size(counts)) * n / size
        uniform = (F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))

        pairs = F.arrays_zip(F.slice(v["at"], 1, F.size(v["at"]) - 1).alias("a"), F.slice(v["at"], 2, F.size(v["at"])).alias("b"))
        high = F.size(F.filter(v["at"], lambda a: a > size / 2)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > size / 2) != (p["b"] > size / 2)))
        expected = 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        runs = F.abs(runs - expected - 1) / spread

        middle = F.aggregate(v["at"], F.lit(0.0), lambda s, a: s + a) / n
        together = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        alone = F.aggregate(v["at"], F.lit(1e-9), lambda s, a: s + _square(a - middle))
        serial = F.abs(together / alone) * F.sqrt(n)
        return (uniform <= ALLOWED) & (runs <= ALLOWED) & (serial <= ALLOWED)

    def placed(x: Column) -> Column:
        alphabet = _encoding(x)
        text = F.when(F.length(alphabet) == 16, F.lower(x)).otherwise(F.translate(x, "-_", "+/"))
        letters = F.transform(F.split(text, ""), lambda c: F.instr(alphabet, c))
        return F.struct(text.alias("text"), alphabet.alias("alphabet"), letters.alias("at"))

    return F.element_at(F.transform(F.transform(F.array(value), placed), tested), 1)


def log_p(value: Column) -> Column:
    """Logarithm of a bound on the chance that ordinary words look as random as the string does.

    The likelihood ratio of two models of a string exceeds x with a chance of at most 1 / x under
    the second one.
    """
    size = F.length(_encoding(value))
    counts = [F.length(value) - F.length(F.regexp_replace(value, p, "")) for p in ("[A-Z]", "[a-z]", "[0-9]", "[^A-Za-z0-9]")]
    shares = [
        F.when(size == 16, hexa).when(size == 32, b32).otherwise(b64)
        for hexa, b32, b64 in ((6 / 16, 26 / 32, 26 / 64), (6 / 16, 1e-9, 26 / 64), (10 / 16, 6 / 32, 10 / 64), (1e-9, 1e-9, 2 / 64))
    ]
    ratio = sum((n * F.log(share / usual) for n, share, usual in zip(counts, shares, ORDINARY)), F.lit(0.0))
    return -F.greatest(ratio, F.lit(0.0))


def random_cutoff(docs: DataFrame) -> float:
    """The largest logarithm of a p-value that still counts as a find, over the strings of all documents.

    The p-values are counted in steps of a tenth, so what is gathered does not grow with the documents.
    """
    strings = docs.select(F.explode(_matches(F.coalesce("text", F.lit("")), "random")).alias("s"))
    steps = strings.select(F.greatest(F.ceil(10 * log_p(F.col("s.value"))), F.lit(-2000)).alias("step"))
    counts = steps.groupBy("step").agg(F.count("*").alias("n"))
    smaller, all_ = Window.orderBy("step"), Window.partitionBy()
    share = F.log(FALSE_FINDS * F.sum("n").over(smaller) / F.sum("n").over(all_))
    found = counts.withColumn("passes", F.col("step") / 10 <= share).where("passes").agg(F.max("step")).first()[0]
    return -math.inf if found is None else found / 10


def spans(text: Column, cutoff: float) -> Column:
    """All secrets of a text by start, then in the order of KINDS: start, place (of the kind), end, kind, value.

    Null counts as an empty text.  A random string that overlaps a known form isn't listed again.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*(_matches(text, kind) for kind in ("assign", "access", "hex")))

    def with_random(both: Column) -> Column:
        def new(s: Column) -> Column:
            apart = ~F.exists(both["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
            return (log_p(s["value"]) <= cutoff) & looks_random(s["value"]) & apart

        return F.sort_array(F.concat(both["known"], F.filter(both["random"], new)))

    both = F.struct(known.alias("known"), _matches(text, "random").alias("random"))
    return F.element_at(F.transform(F.array(both), with_random), 1)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every document (``doc_id``, ``text``); other columns are ignored."""
    return docs.select("doc_id", spans(F.col("text"), random_cutoff(docs)).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; a null text stays null."""

    def block(x: Column) -> Callable[[Column], Column]:
        """The text before each of some secrets and the mark; their stretch of the text is cut out first."""

        def masked(some: Column) -> Column:
            first = some[0]["at"]
            stretch = F.substring(x["text"], first + 1, F.element_at(some, -1)["start"] - first)

            def pieces(stretch: Column) -> Column:
                # A secret that begins within the one before it has no mark of its own.
                return F.transform(
                    F.filter(some, lambda s: s["start"] >= s["at"]),
                    lambda s: F.concat(F.substring(stretch, s["at"] - first + 1, s["start"] - s["at"]), F.lit(mark)),
                )

            return F.array_join(_with(stretch, pieces), "")

        return masked

    def without(x: Column) -> Column:
        ends = F.transform(x["spans"], lambda s: s["end"])
        secrets = F.zip_with(x["spans"], _before(ends, lambda a, b: F.greatest(a, b)), lambda s, at: F.struct(at.alias("at"), s["start"].alias("start")))
        rest = F.substring(x["text"], F.array_max(ends) + 1, F.length(x["text"]))
        masked = F.concat(F.array_join(F.transform(_blocks(secrets), block(x)), ""), rest)
        return F.when(F.size(x["spans"]) == 0, x["text"]).otherwise(masked)

    text = F.col("text")
    found = F.struct(text.alias("text"), spans(text, random_cutoff(docs)).alias("spans"))
    return docs.withColumn("text", F.element_at(F.transform(F.array(found), without), 1))
