"""Write current events and lineups in the form in which the feed delivers them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.event_files import LINEUP_EVENT
from touchline.sources.bronze import BRONZE_ROOT


def _pair(key: str, name: str) -> Column:
    return F.struct(F.col(key).alias("id"), F.col(name).alias("name"))


def _event_json() -> Column:
    """An event's element; what is null is left out, since a null location would fail a load."""
    place = F.when(F.coalesce("location_x", "location_y").isNotNull(), F.array("location_x", "location_y"))
    return F.to_json(F.struct(
        F.col("event_id").alias("id"), "index", "period", "minute", "second", "timestamp", "possession",
        _pair("event_type_id", "event_type").alias("type"), _pair("team_id", "team_name").alias("team"),
        _pair("player_id", "player_name").alias("player"), F.struct(F.col("play_pattern").alias("name")).alias("play_pattern"),
        place.alias("location")))


def _lineup_json() -> Column:
    return F.to_json(F.struct(
        F.struct(F.lit(LINEUP_EVENT).alias("name")).alias("type"), _pair("team_id", "team_name").alias("team"),
        F.struct("formation", F.col("players").alias("lineup")).alias("tactics")))


def event_documents(matches: DataFrame, events: DataFrame, lineups: DataFrame) -> DataFrame:
    """``match_id, path, events, lineups, content`` for each match with events, from current rows.

    A document holds a ``Starting XI`` element for each team and formation, then the
    events by index.
    """
    side = ["match_id", "team_id", "team_name", "formation"]
    player = F.struct(_pair("player_id", "player_name").alias("player"), _pair("position_id", "position_name").alias("position"), "jersey_number")
    sides = lineups.distinct().groupBy(*side).agg(F.sort_array(F.collect_list(player)).alias("players"))
    starts = sides.select("match_id", F.lit(0).alias("part"), F.col("team_id").alias("place"), F.size("players").alias("n"), _lineup_json().alias("body"))
    dates = events.groupBy("match_id").agg(F.max("ingestion_date").alias("date"))
    actions = events.where(F.col("event_type") != LINEUP_EVENT).distinct().select(
        "match_id", F.lit(1).alias("part"), F.col("index").alias("place"), F.lit(1).alias("n"), _event_json().alias("body"))
    parts = F.sort_array(F.collect_list(F.struct("part", "place", "body")))
    count = lambda part: F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0)).cast("bigint")
    documents = starts.unionByName(actions).groupBy("match_id").agg(
        count(1).alias("events"), count(0).alias("lineups"), F.concat(F.lit("["), F.array_join(F.transform(parts, lambda x: x["body"]), ",\n"), F.lit("]")).alias("content"))
    rows = dates.join(documents, "match_id", "left").join(matches.select("match_id", "competition_id", "season_id"), "match_id", "left")
    folder = lambda name: F.when(F.col(name).isNotNull(), F.concat(F.lit(f"{name}="), F.col(name)))
    path = F.concat_ws("/", F.lit(f"{BRONZE_ROOT}/events"), folder("competition_id"), folder("season_id"), folder("match_id"),
                       F.concat(F.lit("ingestion_date="), F.col("date")), F.lit("events.json"))
    return rows.select("match_id", path.alias("path"), *[F.coalesce(x, F.lit(0)).alias(x) for x in ("events", "lineups")],
                       F.coalesce("content", F.lit("[]")).alias("content"))
