"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule compares a statistic of the text with a cutoff between a lenient and a strict value.  A
document's *badness* is how far the worst of its statistics lies on that way, so one number decides
for all rules.  The threshold on it is set for each stratum (language) from labelled documents: from
the most lenient on, a threshold is accepted while the exact binomial test rejects, at its share of
``RISK``, that more than ``FALSE_REJECTIONS`` of the stratum's good documents would go.  Tested in
this fixed order the thresholds of a stratum need no correction; the strata share the risk equally.
Any accepted threshold keeps the promise, so the most useful one is taken.
A stratum without enough labelled documents rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playseg.llm.words import SPACES, count_of, words
from playseg.session import scratch_table

SYMBOLS = "#*$%&|<>"
#: Statistic: its value at badness 0 (the strictest cutoff) and at badness 1.
RULES = {
    "symbols_per_word": (0.02, 1.0),
    "exclamations_per_word": (0.05, 1.0),
    "repeated_lines": (0.3, 1.0),
    "repeated_words": (0.3, 0.9),
}
FALSE_REJECTIONS = 0.05
RISK = 0.1
STEPS = 50


def _repeated(grams: Column, width: int) -> Column:
    """Number of words in windows (given by hash) that stand twice or more in the text."""
    places = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(s: Column) -> Column:
        pairs = F.arrays_zip(s.alias("a"), F.slice(s, 2, F.greatest(F.size(s), F.lit(1))).alias("b"))
        twice = F.filter(pairs, lambda p: p["a"]["h"] == p["b"]["h"])
        both = F.flatten(F.transform(twice, lambda p: F.array(p["a"]["i"], p["b"]["i"])))
        first = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(
            F.sort_array(F.array_distinct(both)),
            first,
            lambda done, i: F.struct((done["n"] + F.least(F.lit(width), i - done["last"])).alias("n"), i.alias("last")),
            lambda done: done["n"],
        )

    return F.element_at(F.transform(F.array(places), covered), 1)


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id, stratum and counts of every whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_exclamations, n_lines (with a word),
    n_dup_lines (equal to an earlier one), n_repeat_words (words in windows of three that stand
    twice or more in the text, the first time included).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def of_words(w: Column) -> Column:
        n = F.greatest(F.size(w) - 2, F.lit(0))
        windows = F.arrays_zip(*(F.slice(w, k + 1, n).alias(f"w{k}") for k in range(3)))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated(F.transform(windows, lambda x: F.xxhash64(x)), 3).cast("long").alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        n = F.size(x).cast("long")
        return F.struct(n.alias("n_lines"), (n - F.size(F.array_distinct(x))).alias("n_dup_lines"))

    return docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("stratum"),
        F.inline(F.transform(F.array(words(text)), of_words)),
        text.alias("text"),
    ).select(
        "doc_id", "stratum", "n_words", "word_chars", "n_repeat_words",
        count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        count_of(F.col("text"), "!").alias("n_exclamations"),
        F.inline(F.transform(F.array(lines), of_lines)),
    )


def badness() -> Column:
    """0 to 1: how lenient the cutoffs must be to let the document pass, in steps."""
    one = F.greatest(F.col("n_words"), F.lit(1))
    values = {
        "symbols_per_word": F.col("n_symbols") / one,
        "exclamations_per_word": F.col("n_exclamations") / one,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / one,
    }
    way = F.greatest(*((values[rule] - strict) / (lenient - strict) for rule, (strict, lenient) in RULES.items()))
    return F.ceil(F.least(F.greatest(way, F.lit(0.0)), F.lit(1.0)) * STEPS).cast("int")


def _log_factorial(x: Column) -> Column:
    """Logarithm of x!, by Stirling's series at x + 8."""
    z = x + 8.0
    series = (z + 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum((F.log(x + k) for k in range(2, 9)), F.log(x + 1.0))


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Chance of at most ``k`` hits among ``n`` that each have the chance ``share``, for k below n * share.

    Sums the terms from the k-th down; each is smaller than the one above, and after ``40 * sqrt(n)``
    of them nothing is left to add.
    """
    k, n = k.cast("double"), n.cast("double")
    odds = share / (1 - share)
    last = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share)
    )
    terms = F.sequence(F.lit(0), F.least(k, F.ceil(40 * F.sqrt(n))).cast("int"))
    start = F.struct(F.lit(0.0).alias("sum"), last.alias("term"))

    def add(done: Column, i: Column) -> Column:
        at = k - i
        return F.struct((done["sum"] + done["term"]).alias("sum"), (done["term"] * at / ((n - at + 1) * odds)).alias("term"))

    return F.when(k >= n * share, 1.0).otherwise(F.aggregate(terms, start, add, lambda done: done["sum"]))


def thresholds(labelled: DataFrame) -> DataFrame:
    """stratum, threshold: documents with a badness above it may be rejected.

    ``labelled`` has stratum, badness and quality (0 or 1).  Of the accepted thresholds a stratum gets
    the one that rejects the most bad documents beyond good ones, and of equal ones the most lenient.
    """
    good = F.sum(F.when(F.col("quality") == 1, 1).otherwise(0))
    counts = labelled.groupBy("stratum", "badness").agg(good.alias("good"), F.count("*").alias("n"))
    strata = counts.groupBy("stratum").agg(F.sum("good").alias("all_good"))
    strata = strata.withColumn("strata", F.count("*").over(Window.partitionBy()))
    steps = strata.select("*", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("threshold"))
    above = F.col("badness") > F.col("threshold")
    lost = [F.coalesce(F.sum(F.when(above, F.col(c))), F.lit(0)).alias(f"lost_{c}") for c in ("good", "n")]
    tested = steps.join(counts, "stratum").groupBy("stratum", "all_good", "strata", "threshold").agg(*lost)
    safe = binomial_tail(F.col("lost_good"), F.col("all_good"), FALSE_REJECTIONS) <= RISK / F.col("strata")
    lenient_first = Window.partitionBy("stratum").orderBy(F.desc("threshold"))
    accepted = tested.withColumn("ok", F.min(safe).over(lenient_first)).where("ok")
    gain = F.col("lost_n") - 2 * F.col("lost_good")
    return accepted.groupBy("stratum").agg(F.max_by("threshold", F.struct(gain, "threshold")).alias("threshold"))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document (``doc_id``, ``text``, ``lang``) with base_failed, badness and kept.

    ``base_failed``: fewer than 50 words, or more than half of them repeated in windows of three.
    The others are kept unless their badness is above their stratum's threshold.  ``labels`` holds
    quality 0 or 1 for some documents; other values don't count.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = statistics(docs).withColumn("base_failed", failed).withColumn("badness", badness())
    stats = scratch_table(stats, "quality_statistics")
    marks = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    cut = stats.join(thresholds(stats.where("not base_failed").join(marks, "doc_id")), "stratum", "left")
    kept = ~F.col("base_failed") & (F.col("threshold").isNull() | (F.col("badness") <= F.col("threshold")))
    return cut.withColumn("kept", kept)
