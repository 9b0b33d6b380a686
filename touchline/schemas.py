"""Declared schemas of the silver, gold and error tables.

Spark file sources do not enforce ``NOT NULL``; the required fields listed
here are checked by :func:`touchline.operators.quality.split_rejects`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _B, _F = T.LongType(), T.StringType(), T.DateType(), T.BooleanType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPETITIONS = _schema(
    ("competition_id", _L), ("season_id", _L), ("competition_name", _S), ("country_name", _S),
    ("season_name", _S), ("competition_gender", _S), ("competition_youth", _B),
    ("competition_international", _B), ("ingestion_date", _D))

MATCHES = _schema(
    ("match_id", _L), ("match_date", _D), ("kick_off", _S), ("competition_id", _L),
    ("competition_name", _S), ("competition_country", _S), ("season_id", _L), ("season_name", _S),
    ("home_team_id", _L), ("home_team_name", _S), ("away_team_id", _L), ("away_team_name", _S),
    ("home_score", _L), ("away_score", _L), ("match_status", _S), ("match_week", _L),
    ("stadium_name", _S), ("referee_name", _S), ("ingestion_date", _D))

EVENTS = _schema(
    ("match_id", _L), ("event_id", _S), ("index", _L), ("period", _L), ("minute", _L),
    ("second", _L), ("timestamp", _S), ("team_id", _L), ("team_name", _S), ("player_id", _L),
    ("player_name", _S), ("event_type", _S), ("event_type_id", _L), ("possession", _L),
    ("play_pattern", _S), ("ingestion_date", _D), ("location_x", _F), ("location_y", _F),
    ("metadata_file_path", _S))

SHOTS = _schema(
    ("match_id", _L), ("event_id", _S), ("index", _L), ("period", _L), ("minute", _L), ("second", _L),
    ("team_id", _L), ("team_name", _S), ("player_id", _L), ("player_name", _S), ("possession", _L),
    ("play_pattern", _S), ("location_x", _F), ("location_y", _F), ("outcome", _S), ("body_part", _S),
    ("end_location_x", _F), ("end_location_y", _F), ("ingestion_date", _D), ("metadata_file_path", _S))

MATCH_VERSIONS = T.StructType([*MATCHES.fields[:-1], T.StructField("valid_from", _D), T.StructField("valid_to", _D)])

TEAM_STATS_HISTORY = _schema(
    ("match_id", _L), ("team_id", _L), ("team_name", _S), ("goals", _L), ("shots", _L), ("passes", _L), ("pressures", _L),
    ("fouls", _L), ("events", _L), ("possession_pct", _F), ("valid_from", _D), ("valid_to", _D))

LINEUPS = _schema(
    ("match_id", _L), ("team_id", _L), ("team_name", _S), ("formation", _S), ("player_id", _L),
    ("player_name", _S), ("jersey_number", _L), ("position_id", _L), ("position_name", _S),
    ("ingestion_date", _D))

GOLD_TEAM_MATCH_STATS = _schema(
    ("match_id", _L), ("match_date", _D), ("stadium_name", _S), ("team_id", _L), ("team_name", _S),
    ("goals", _L), ("shots", _L), ("passes", _L), ("pressures", _L), ("fouls", _L),
    ("possession_pct", _F))

ALL_TEAM_MATCH_STATS = _schema(
    ("match_id", _L), ("team_id", _L), ("team_name", _S), ("goals", _L), ("shots", _L), ("passes", _L),
    ("pressures", _L), ("fouls", _L), ("events", _L), ("possession_pct", _F))

GOLD_PLAYER_MATCH_STATS = _schema(
    ("match_id", _L), ("player_id", _L), ("player_name", _S), ("team_id", _L), ("team_name", _S),
    ("shots", _L), ("total_passes", _L), ("pressures", _L), ("fouls", _L),
    ("attacking_third_passes", _L), ("successful_dribbles", _L), ("formation", _S),
    ("position_name", _S), ("jersey_number", _L), ("match_appearance", _B))

MANIFEST_STATUS = _schema(
    ("competition_id", _L), ("season_id", _L), ("match_id", _L), ("status", _S), ("reason", _S),
    ("events", _L), ("lineups", _L), ("run_date", _D))

DEAD_LETTERS = _schema(("file_name", _S), ("reason", _S), ("error", _S),
                       ("timestamp", T.TimestampType()))

SQUAD_DEAD_LETTERS = _schema(("match_id", _L), ("reason", _S), ("error", _S),
                             ("timestamp", T.TimestampType()))

REJECTED_ROWS = _schema(("failed_row_data", _S), ("destination_table", _S))

LANDED_FILES = _schema(("path", _S), ("content", T.BinaryType()), ("landed_at", T.TimestampType()))

# Fields a row must carry to enter its table.
REQUIRED = {
    "competitions": ("competition_id", "season_id", "ingestion_date"),
    "matches": ("match_id", "ingestion_date"),
    "events": ("match_id", "event_id", "index", "event_type", "event_type_id", "ingestion_date"),
    "lineups": ("match_id", "team_id", "player_id", "ingestion_date"),
}

SILVER = {"competitions": COMPETITIONS, "matches": MATCHES, "events": EVENTS, "lineups": LINEUPS}

# Names of the silver tables as a data feed delivers them.
SILVER_TABLE_FILES = {
    "competitions": "competition_seasons",
    "matches": "match_records",
    "events": "match_events",
    "lineups": "starting_lineups",
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
