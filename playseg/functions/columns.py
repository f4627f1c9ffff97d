"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behaviour values of the interaction log; matching is exact (case and spaces matter).
PLAY = "play"
PURCHASE = "purchase"

# The six per-user base features, in model order.
BASE_FEATURES = (
    "total_play_hours",
    "average_play_hours",
    "max_play_hours",
    "unique_games_played",
    "games_purchased",
    "play_to_purchase_ratio",
)

# Default vocabulary size, cluster count and PCA variance threshold of a fit.
DEFAULT_TOP_GAMES = 20
DEFAULT_CLUSTERS = 4
DEFAULT_PCA_VARIANCE = 0.85

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of infinity accepted in the hours field (case-insensitive, signed).
INFINITY_PATTERN = r"^(?i)[+-]?(inf|infinity)$"


def slot_column(slot: int) -> str:
    """Feature column of vocabulary slot ``slot`` (columns are named by slot, never by title)."""
    return f"game_{slot:02d}"


def feature_names(n_slots: int) -> list[str]:
    return list(BASE_FEATURES) + [slot_column(i) for i in range(n_slots)]


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_decimal_text(col: Column) -> Column:
    return strip_blanks(col).rlike(DECIMAL_PATTERN)


def is_infinity_text(col: Column) -> Column:
    return strip_blanks(col).rlike(INFINITY_PATTERN)


def coerce_hours(col: Column) -> Column:
    """Hours of a log row as a double.

    Trimmed decimal text gives its number (``1e999`` overflows to infinity),
    an infinity spelling gives a signed infinity, anything else - null, empty,
    ``NaN``, ``n/a``, ``1,5``, ``12.0h`` - gives 0.  Negative numbers pass.
    """
    text = strip_blanks(col)
    # Most values are digits with at most one point, which need no regular expression.
    plain = F.btrim(col, F.lit("0123456789.")) == ""
    return (
        F.when(plain, F.coalesce(col.try_cast("double"), F.lit(0.0)))
        .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(text.rlike(INFINITY_PATTERN) & text.startswith("-"), F.lit(-math.inf))
        .when(text.rlike(INFINITY_PATTERN), F.lit(math.inf))
        .otherwise(F.lit(0.0))
    )


def yeo_johnson(x: Column, lam: float) -> Column:
    """Yeo-Johnson power transform of ``x`` with a fixed exponent ``lam``.

    x >= 0: ((1 + x)^lam - 1) / lam, or log(1 + x) when lam == 0
    x <  0: -((1 - x)^(2 - lam) - 1) / (2 - lam), or -log(1 - x) when lam == 2
    Written with log1p/expm1 so that tiny exponents and tiny x keep precision.
    """
    lam = float(lam)
    tiny = math.ulp(1.0)
    if abs(lam) < tiny:
        pos = F.log1p(x)
    else:
        pos = F.expm1(F.lit(lam) * F.log1p(x)) / F.lit(lam)
    if abs(lam - 2.0) < tiny:
        neg = -F.log1p(-x)
    else:
        neg = -F.expm1(F.lit(2.0 - lam) * F.log1p(-x)) / F.lit(2.0 - lam)
    # Zero stays zero, and most users have played few of the titles.
    return F.when(x == 0, x).when(x >= 0, pos).otherwise(neg)


def round_half_even(col: Column, digits: int) -> Column:
    """Report rounding: half to even, as the persona and franchise tables print."""
    return F.bround(col, digits)


def franchise_match(title: Column, pattern: str) -> Column:
    """Case-sensitive regular-expression search of ``pattern`` anywhere in the title.

    A null title never matches (the result is false, not null).
    """
    return F.coalesce(title.rlike(pattern), F.lit(False))


def slot_of(title: Column, titles: list[str]) -> Column:
    """Vocabulary slot of a title by exact comparison, null when it is not in the vocabulary."""
    expr = None
    for slot, name in enumerate(titles):
        cond = title == F.lit(name)
        expr = F.when(cond, F.lit(slot)) if expr is None else expr.when(cond, F.lit(slot))
    return F.lit(None).cast("int") if expr is None else expr
