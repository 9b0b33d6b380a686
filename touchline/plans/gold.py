"""Gold jobs: rebuild the team and player tables of the cohort finals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.operators import gold
from touchline.plans.common import feed, lasting_tables


def team_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """Replace the gold team table from the feed's matches and events."""
    tables, store = feed(spark, root), lasting_tables(spark, root, "gold")
    change = store.change()
    change.replace("gold_team_match_stats", gold.team_match_stats(tables.matches(), tables.events()))
    change.commit()
    return store.read("gold_team_match_stats", schemas.GOLD_TEAM_MATCH_STATS)


def player_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """Replace the gold player table from the feed's matches, events and lineups."""
    tables, store = feed(spark, root), lasting_tables(spark, root, "gold")
    change = store.change()
    change.replace("gold_player_match_stats",
                   gold.player_match_stats(tables.matches(), tables.events(), tables.lineups()))
    change.commit()
    return store.read("gold_player_match_stats", schemas.GOLD_PLAYER_MATCH_STATS)
