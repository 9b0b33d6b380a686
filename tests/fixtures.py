"""Small invented match files used by the parser tests (made up, not real data)."""

import copy
import json
from datetime import datetime, timezone

from pyspark.sql import types as T

EVENTS_PATH = "/data/bronze/events/competition_id=16/season_id=4/match_id=22912/ingestion_date=2024-01-01/events.json"
MATCHES_PATH = "/data/bronze/matches/competition_id=16/season_id=4/ingestion_date=2024-01-01/matches.json"
COMPETITIONS_PATH = "/data/bronze/competitions/ingestion_date=2024-01-01/competitions.json"

GOLDEN_MATCH = [{
    "match_id": 22912, "match_date": "2023-06-01", "kick_off": "21:00:00.000",
    "competition": {"competition_id": 16, "competition_name": "Champions League", "country_name": "Europe"},
    "season": {"season_id": 4, "season_name": "2022/2023"},
    "home_team": {"home_team_id": 1, "home_team_name": "Reds"},
    "away_team": {"away_team_id": 2, "away_team_name": "Blues"},
    "home_score": 2, "away_score": 0, "stadium": {"name": "North Park"}}]

GOLDEN_EVENTS = [
    {"id": "e1", "index": 1, "type": {"id": 1, "name": "Starting XI"}, "team": {"id": 1, "name": "Reds"},
     "tactics": {"formation": 433, "lineup": [
         {"player": {"id": 10, "name": "P10"}, "position": {"id": 23, "name": "Striker"}, "jersey_number": 9},
         {"player": {"id": 11, "name": "P11"}, "position": {"id": 1, "name": "Goalkeeper"}, "jersey_number": 1}]}},
    {"id": "e2", "index": 2, "type": {"id": 1, "name": "Starting XI"}, "team": {"id": 2, "name": "Blues"},
     "tactics": {"formation": 442, "lineup": [
         {"player": {"id": 20, "name": "P20"}, "position": {"id": 3, "name": "Defender"}, "jersey_number": 4}]}},
    {"id": "e3", "index": 3, "type": {"id": 2, "name": "Pass"}, "team": {"id": 1, "name": "Reds"},
     "player": {"id": 10, "name": "P10"}, "location": [80.0, 40]},
    {"id": "e4", "index": 4, "type": {"id": 2, "name": "Pass"}, "team": {"id": 1, "name": "Reds"},
     "player": {"id": 10, "name": "P10"}, "location": [80.1, 40]},
    {"id": "e5", "index": 5, "type": {"id": 3, "name": "Shot"}, "team": {"id": 1, "name": "Reds"},
     "player": {"id": 10, "name": "P10"}, "location": [110, 38, 1.5]},
    {"id": "e6", "index": 6, "type": {"id": 4, "name": "Dribble"}, "team": {"id": 1, "name": "Reds"},
     "player": {"id": 12, "name": "P12"}, "location": [60]},
    {"id": "e7", "index": 7, "type": {"id": 5, "name": "Pressure"}, "team": {"id": 2, "name": "Blues"},
     "player": {"id": 20, "name": "P20"}, "location": [None, 10]},
    {"id": "e8", "index": 8, "type": {"id": 6, "name": "Foul Committed"}, "team": {"id": 2, "name": "Blues"},
     "player": {"id": 20, "name": "P20"}},
    {"id": "e9", "index": 9, "type": {"id": 7, "name": "Half End"}, "team": {"id": 2, "name": "Blues"}},
]

LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType()),
    T.StructField("landed_at", T.TimestampType())])

LANDED_AT = datetime(2024, 1, 1, 6, 0, tzinfo=timezone.utc)


def golden_events():
    return copy.deepcopy(GOLDEN_EVENTS)


def encode(doc) -> bytes:
    return doc if isinstance(doc, bytes) else json.dumps(doc).encode("utf-8")


def landed(spark, *files):
    """DataFrame of landed files from (path, document-or-bytes) pairs."""
    rows = [(path, bytearray(encode(doc)), LANDED_AT) for path, doc in files]
    return spark.createDataFrame(rows, LANDED_SCHEMA)
