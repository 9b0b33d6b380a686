"""Minutes played, from squad sheets, and what players did per 90 minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTED = {"shots": "Shot", "passes": "Pass", "pressures": "Pressure"}


def newest_sheets(sheets: DataFrame) -> DataFrame:
    """Each match's sheet that was fetched last; of several, the greatest text."""
    last = sheets.groupBy("match_id").agg(F.max(F.struct("fetched_at", "content")).alias("last"))
    return last.select("match_id", "last.*")


def seconds(clock: Column) -> Column:
    """A match clock ``MM:SS`` in seconds; null if it isn't one.  Minutes may pass 99."""
    part = lambda i: F.regexp_extract(clock, r"^([0-9]{2,}):([0-5][0-9])$", i).try_cast("bigint")
    return part(1) * 60 + part(2)


def time_played(times: DataFrame, ends: DataFrame) -> DataFrame:
    """``match_id, player_id, played`` in seconds, overlapping times once.

    ``times`` has clocks ``since`` and ``until``, the latter null for the end of the match,
    which ``ends`` gives as ``finish``.  Unreadable clocks and empty times don't count.
    """
    until = F.when(F.col("until").isNull(), F.col("finish")).otherwise(seconds(F.col("until")))
    spans = times.join(ends, "match_id").select("match_id", "player_id", F.struct(seconds(F.col("since")).alias("begin"), until.alias("end")).alias("span"))
    spans = spans.where("player_id IS NOT NULL AND span.begin < span.end").groupBy("match_id", "player_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    zero = F.lit(0).cast("bigint")
    merged = F.aggregate("spans", F.struct(zero.alias("total"), zero.alias("end")), lambda done, x: F.struct(
        (done["total"] + F.greatest(zero, x["end"] - F.greatest(x["begin"], done["end"]))).alias("total"), F.greatest(done["end"], x["end"]).alias("end")))
    return spans.select("match_id", "player_id", merged["total"].alias("played"))


def per_90(times: DataFrame, matches: DataFrame, events: DataFrame) -> DataFrame:
    """Minutes, shots, passes and pressures of each player and competition season.

    ``times`` as in ``time_played``; ``matches`` and ``events`` are current rows.  Only
    matches that have both count.
    """
    ends = events.groupBy("match_id").agg(F.max(F.col("minute") * 60 + F.col("second")).alias("finish"))
    seasons = matches.select("match_id", "competition_id", "season_id")
    played = time_played(times, ends.join(seasons.select("match_id"), "match_id", "left_semi"))
    actions = events.where(F.col("player_id").isNotNull() & F.col("event_type").isin(*COUNTED.values())).groupBy("match_id", "player_id").agg(
        *[F.count_if(F.col("event_type") == x).alias(name) for name, x in COUNTED.items()])
    rows = played.join(actions, ["match_id", "player_id"], "left").join(seasons, "match_id")
    totals = rows.groupBy("competition_id", "season_id", "player_id").agg(
        F.count(F.lit(1)).alias("matches"), (F.sum("played") / 60).alias("minutes"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in COUNTED])
    return totals.select("*", *[(F.col(x) * 90 / F.col("minutes")).alias(f"{x}_per_90") for x in COUNTED])
