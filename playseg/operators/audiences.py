"""Titles to offer to the users of one persona, from the typed log.

``users`` is a table of ``user_id`` without repeats: the persona's users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playseg.functions.columns import franchise_match
from playseg.operators.features import play_rows, purchase_rows
from playseg.session import scratch_table

# Titles of one user that a task pairs with each other at most, before the user's pairs are spread.
TITLES_TOGETHER = 256
# Two sums of hours count as equal within this part of the larger one.
TIE = 1e-9


def title_pairs(log: DataFrame, users: DataFrame) -> DataFrame:
    """How many users bought two titles both, for every pair that any user did, with its lift.

    Titles get numbers, so pairs are counted on two integers whatever the titles' length.  A user with
    many titles is dealt to several groups: each holds a part of the titles as first of a pair, and all of
    them as second.  Counts are combined before they are exchanged.
    """
    bought = purchase_rows(log).where(F.col("game_name").isNotNull()).select("user_id", "game_name").distinct()
    bought = scratch_table(bought.join(users, "user_id", "left_semi"), "bought_titles")
    titles = bought.groupBy("game_name").agg(F.count("*").alias("buyers")).withColumn("title", F.monotonically_increasing_id())
    titles = scratch_table(titles, "numbered_titles")

    owned = bought.join(titles, "game_name").select("user_id", "title")
    groups = F.ceil(F.count("*").over(Window.partitionBy("user_id")) / TITLES_TOGETHER).cast("int")
    owned = scratch_table(owned.withColumn("groups", groups), "owned_titles")
    first = owned.select("user_id", F.col("title").alias("a"), F.pmod("title", "groups").cast("int").alias("part"))
    second = owned.select("user_id", F.col("title").alias("b"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    pairs = first.join(second, ["user_id", "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("users_both"))

    def named(side: str) -> DataFrame:
        return titles.select(F.col("title").alias(side), F.struct("game_name", "buyers").alias(f"title_{side}"))

    pairs = pairs.join(named("a"), "a").join(named("b"), "b")
    low, high = F.least("title_a", "title_b"), F.greatest("title_a", "title_b")
    lift = F.col("users_both") * float(users.count()) / (low["buyers"] * high["buyers"])
    return pairs.select(
        low["game_name"].alias("title_a"), high["game_name"].alias("title_b"), "users_both",
        low["buyers"].alias("users_a"), high["buyers"].alias("users_b"), lift.alias("lift"),
    )


def anchor_titles(log: DataFrame, users: DataFrame) -> DataFrame:
    """The title that each user played longest, its hours and its share of all the user's hours.

    Of titles whose hours are equal within ``TIE`` the first in code-point order counts.  A user's titles
    are compared with the user's largest sum, so they are never sorted.
    """
    hours = play_rows(log).join(users, "user_id", "left_semi").groupBy("user_id", "game_name").agg(F.sum("value").alias("hours"))
    most = F.max(F.when(F.col("game_name").isNotNull(), F.col("hours"))).over(Window.partitionBy("user_id"))
    hours = hours.withColumn("most", most)
    near = (F.col("hours") == F.col("most")) | (F.col("hours") >= F.col("most") - TIE * F.abs("most"))
    anchor = F.min(F.when(F.col("game_name").isNotNull() & near, F.struct("game_name", "hours"))).alias("anchor")
    found = hours.groupBy("user_id").agg(anchor, F.sum("hours").alias("total")).where("anchor IS NOT NULL")
    share = F.when(F.col("total") != 0, 100 * F.col("anchor.hours") / F.col("total"))
    return found.select("user_id", "anchor.game_name", F.col("anchor.hours").alias("anchor_hours"), share.alias("pct_of_hours"))


def unplayed_titles(log: DataFrame, users: DataFrame) -> DataFrame:
    """Titles that each user bought but has no play row of with hours above 0."""
    bought = F.max(F.col("behavior") == "purchase")
    played = F.max((F.col("behavior") == "play") & (F.col("value") > 0))
    rows = log.where("game_name IS NOT NULL AND behavior IN ('purchase', 'play')").join(users, "user_id", "left_semi")
    found = rows.groupBy("user_id", "game_name").agg(bought.alias("bought"), played.alias("played"))
    return found.where("bought AND NOT played").select("user_id", "game_name")


def title_lift(log: DataFrame, scored: DataFrame) -> DataFrame:
    """Per title and persona, the title's players and how their share compares with the persona's of all users."""
    personas = scored.groupBy("persona_id").agg(F.count("*").alias("users"))
    # One row for each persona.
    personas = personas.select("persona_id", (100 * F.col("users") / F.sum("users").over(Window.partitionBy())).alias("pct_of_users"))
    players = play_rows(log).where("game_name IS NOT NULL").select("user_id", "game_name").distinct()
    counts = players.join(scored.select("user_id", "persona_id"), "user_id").groupBy("game_name", "persona_id").agg(F.count("*").alias("players"))
    counts = counts.withColumn("title_players", F.sum("players").over(Window.partitionBy("game_name")))
    counts = counts.withColumn("pct_of_players", 100 * F.col("players") / F.col("title_players")).join(personas, "persona_id")
    return counts.select(
        "game_name", "persona_id", "players", "title_players", "pct_of_players", "pct_of_users",
        (F.col("pct_of_players") / F.col("pct_of_users")).alias("lift"),
    )


def edition_upgrades(log: DataFrame, users: DataFrame, pattern: str) -> DataFrame:
    """The newest edition of an annual franchise for users who have only older ones.

    An edition is a title of the franchise that ends in a space and a year of four digits.  Of several
    editions of one year the first in code-point order is taken.  A user who played or bought any edition
    of the newest year gets no offer, nor does one who never played an edition.
    """
    year = F.regexp_extract("game_name", r" ([0-9]{4})\z", 1)
    editions = log.where(franchise_match(F.col("game_name"), pattern) & F.col("behavior").isin("play", "purchase") & (year != ""))
    # Least of these is the latest year, and its first title.
    latest = F.struct((-year.cast("int")).alias("before"), "game_name")
    editions = editions.select("user_id", "behavior", latest.alias("edition"))
    newest = editions.agg(F.min("edition").alias("edition")).first()["edition"]
    before, offered = newest or (0, None)
    owned = editions.join(users, "user_id", "left_semi").groupBy("user_id").agg(
        F.min("edition.before").alias("any"), F.min(F.when(F.col("behavior") == "play", F.col("edition"))).alias("last")
    )
    return owned.where((F.col("any") > before) & F.col("last").isNotNull()).select(
        "user_id", F.col("last.game_name").alias("last_edition"), (-F.col("last.before")).alias("last_year"),
        F.lit(offered).cast("string").alias("offered_edition"),
    )
