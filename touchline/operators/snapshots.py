"""Snapshot handling: the newest snapshot of each match or competition season.

Silver tables are append-only, so a match appears once per snapshot date and
again for every rerun of a load.  The newest snapshot date of each key is an
aggregate (partially aggregated before its shuffle, one row per key), and the
rows of that date are kept with a semi join on ``(key, date)``: adaptive
execution broadcasts the date table when it is small and splits skewed
partitions when it is not, so a match with a huge number of stored copies
never lands in a single task.  Exact duplicates are then dropped with a
hash aggregate whose map-side half collapses copies before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: list[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def newest_snapshot(df: DataFrame, keys: list[str] | str = "match_id",
                    date_col: str = "ingestion_date") -> DataFrame:
    """Rows whose ``date_col`` is the greatest for their key."""
    keys = _keys(keys)
    newest = df.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    return df.join(newest, keys + [date_col], "left_semi").select(*df.columns)


def current_events(events: DataFrame) -> DataFrame:
    """Events of each match's newest snapshot, exact duplicate rows once."""
    return newest_snapshot(events).dropDuplicates()


def current_lineups(lineups: DataFrame) -> DataFrame:
    """Lineup rows of each match's newest snapshot."""
    return newest_snapshot(lineups)


def _split_newest(df: DataFrame, keys: list[str] | str) -> tuple[DataFrame, DataFrame]:
    keys = _keys(keys)
    newest = newest_snapshot(df, keys).dropDuplicates()
    counts = newest.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    single = counts.filter(F.col("__n") == 1).select(*keys)
    several = counts.filter(F.col("__n") > 1).select(*keys)
    cols = newest.columns
    return (newest.join(single, keys, "left_semi").select(*cols),
            newest.join(several, keys, "left_semi").select(*cols))


def unambiguous_newest(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Newest rows, exact duplicates once; keys with distinct newest rows drop out."""
    return _split_newest(df, keys)[0]


def current_matches(matches: DataFrame) -> DataFrame:
    """One current row per match: its newest snapshot when that is unambiguous."""
    return unambiguous_newest(matches, "match_id")


def conflicting_newest(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Keys whose newest snapshot holds distinct rows, with those rows."""
    return _split_newest(df, keys)[1]


def merge_match_snapshots(current: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` match rows into ``current`` (one row per match).

    A row replaces the stored one when its snapshot date is greater; an exact
    duplicate changes nothing; distinct rows sharing a match's greatest date
    go to the conflicts output and the match leaves the result.  The result
    depends only on the set of rows seen, so any order or batch split of the
    same rows gives the same table.
    """
    both = current.unionByName(incoming)
    return unambiguous_newest(both, "match_id"), conflicting_newest(both, "match_id")


def competition_catalog(competitions: DataFrame) -> DataFrame:
    """Newest unambiguous row of each competition season, with its first date."""
    keys = ["competition_id", "season_id"]
    first = competitions.groupBy(*keys).agg(F.min("ingestion_date").alias("first_seen"))
    current = unambiguous_newest(competitions, keys)
    return current.join(first, keys).select(*current.columns, "first_seen")


# Reference SQL fragments (DuckDB) for the same snapshot rules, used by the
# reports' reference queries.
CURRENT_EVENTS_SQL = """current_events AS (
  SELECT DISTINCT * EXCLUDE (newest) FROM (
    SELECT *, max(ingestion_date) OVER (PARTITION BY match_id) AS newest FROM match_events)
  WHERE ingestion_date = newest
)"""

CURRENT_MATCHES_SQL = """current_matches AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS n FROM (
      SELECT DISTINCT * EXCLUDE (newest) FROM (
        SELECT *, max(ingestion_date) OVER (PARTITION BY match_id) AS newest FROM match_records)
      WHERE ingestion_date = newest))
  WHERE n = 1
)"""

CURRENT_LINEUPS_SQL = """current_lineups AS (
  SELECT * EXCLUDE (newest) FROM (
    SELECT *, max(ingestion_date) OVER (PARTITION BY match_id) AS newest FROM starting_lineups)
  WHERE ingestion_date = newest
)"""

CURRENT_EVENTS_SNAPSHOT_SQL = "WITH " + CURRENT_EVENTS_SQL + " SELECT * FROM current_events"

MERGE_MATCH_SNAPSHOTS_SQL = "WITH " + CURRENT_MATCHES_SQL + " SELECT * FROM current_matches"

COMPETITION_CATALOG_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, count(*) OVER (PARTITION BY competition_id, season_id) AS n FROM (
    SELECT DISTINCT * EXCLUDE (newest) FROM (
      SELECT *, max(ingestion_date) OVER (PARTITION BY competition_id, season_id) AS newest,
             min(ingestion_date) OVER (PARTITION BY competition_id, season_id) AS first_seen
      FROM competition_seasons)
    WHERE ingestion_date = newest))
WHERE n = 1
"""
