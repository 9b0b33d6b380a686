import json

from pyspark.sql import functions as F

from touchline.operators import squad_sheets as SQ

# Invented squad sheets for the tests.


def player(pid, positions, name="P"):
    p = {"player_id": pid, "player_name": f"{name}{pid}", "jersey_number": 7}
    if positions is not ...:
        p["positions"] = positions
    return p


def sheet(spark, content, match_id=22912):
    df = spark.createDataFrame([(match_id, content if isinstance(content, str) else json.dumps(content))],
                               "match_id bigint, content string")
    df = df.withColumn("fetched_at", F.current_timestamp())
    parsed = SQ.parse_squad_sheets(df)
    return parsed.collect()[0], SQ.squad_rows(parsed, F.lit("2024-03-01")).collect()


START = {"position_id": 5, "position": "Goalkeeper", "start_reason": "Starting XI"}
SHIFT = {"position_id": 9, "position": "Striker", "start_reason": "Tactical Shift"}


def test_positions_give_rows_and_unused_subs(spark):
    doc = [{"team_id": 1, "team_name": "Reds", "formation": "433",
            "lineup": [player(10, [START]), player(11, []), player(12, None), player(13, ...),
                       player(14, [START, SHIFT])]}]
    meta, rows = sheet(spark, doc)
    assert meta.reason is None
    got = sorted((r.player_id, r.position_name, r.position_id) for r in rows)
    assert got == [(10, "Goalkeeper", 5), (11, "Unused Sub", None), (12, "Unused Sub", None),
                   (13, "Unused Sub", None), (14, "Goalkeeper", 5), (14, "Striker", 9)]
    assert {r.formation for r in rows} == {"433"}
    assert {str(r.ingestion_date) for r in rows} == {"2024-03-01"}


def test_unparsable_ids_are_skipped(spark):
    doc = [{"team_id": "n/a", "lineup": [player(1, [START])]},
           {"team_id": "10", "formation": "", "lineup": [player("unknown", [START]), player(7.9, [START])]}]
    meta, rows = sheet(spark, doc)
    assert meta.reason is None
    assert [(r.team_id, r.player_id, r.formation) for r in rows] == [(10, 7, None)]


def test_formation_zero_is_null(spark):
    _, rows = sheet(spark, [{"team_id": 1, "formation": 0, "lineup": [player(1, [START])]}])
    assert rows[0].formation is None


def test_non_array_root_and_broken_text_are_dead_letters(spark):
    assert sheet(spark, {"team_id": 1})[0].reason == "not_array"
    assert sheet(spark, '[{"team_id": 1, "lineup": [')[0].reason == "bad_json"


def test_failure_inside_keeps_earlier_rows(spark):
    doc = [{"team_id": 1, "lineup": [player(1, [START]), player(2, [START, "bad"]), player(3, [START])]},
           {"team_id": 2, "lineup": [player(4, [START])]}]
    meta, rows = sheet(spark, doc)
    assert meta.reason == "bad_element"
    assert sorted((r.player_id, r.position_name) for r in rows) == [(1, "Goalkeeper"), (2, "Goalkeeper")]


def test_null_lineup_stops_the_sheet(spark):
    doc = [{"team_id": 1, "lineup": [player(1, [START])]}, {"team_id": 2, "lineup": None}]
    meta, rows = sheet(spark, doc)
    assert meta.reason == "bad_element"
    assert [r.player_id for r in rows] == [1]
