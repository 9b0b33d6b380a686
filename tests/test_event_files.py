import pytest

from tests.fixtures import EVENTS_PATH, golden_events, landed
from touchline.operators import event_files as EF
from touchline.plans import loading


def parse(spark, doc, path=EVENTS_PATH):
    parsed = EF.parse_event_files(EF.event_files(landed(spark, (path, doc))))
    out = loading.event_outputs(parsed)
    return {
        "parsed": parsed,
        "events": EF.event_rows(parsed).collect(),
        "accepted": out.events.collect(),
        "lineups": EF.lineup_rows(parsed).collect(),
        "dead": out.dead_letters.collect(),
        "rejects": out.rejected_rows.collect(),
        "counters": out.counters.collect()[0],
    }


def counts(r):
    return len(r["events"]), len(r["lineups"]), len(r["dead"])


def test_golden_events_file(spark):
    r = parse(spark, golden_events())
    assert counts(r) == (7, 3, 0)
    by_id = {e.event_id: e for e in r["events"]}
    assert by_id["e3"].location_x == 80.0 and by_id["e3"].location_y == 40.0
    assert by_id["e6"].location_x == 60.0 and by_id["e6"].location_y is None
    assert by_id["e7"].location_x is None and by_id["e7"].location_y == 10.0
    assert by_id["e8"].location_x is None
    assert {e.match_id for e in r["events"]} == {22912}
    assert all(e.metadata_file_path == EVENTS_PATH for e in r["events"])
    lineups = sorted((l.player_id, l.formation, l.position_name, l.jersey_number) for l in r["lineups"])
    assert lineups == [(10, "433", "Striker", 9), (11, "433", "Goalkeeper", 1), (20, "442", "Defender", 4)]
    assert tuple(r["counters"]) == (7, 3, 0)


@pytest.mark.parametrize("doc", [[], {}])
def test_empty_documents_give_nothing(spark, doc):
    assert counts(parse(spark, doc)) == (0, 0, 0)


@pytest.mark.parametrize("doc,reason", [
    (b'[{"id": "e1", "index": 1', "bad_json"),
    (b"", "bad_json"),
    ({"id": "e1"}, "not_array"),
    (b"5", "not_array"),
    (b'[{"id": "e1", "index": 1}]\n]', "bad_json"),
    (b'[{"id": "e1", "team": {"name": "Atl\xe9tico"}}]', "bad_utf8"),
])
def test_broken_files_are_dead_letters(spark, doc, reason):
    r = parse(spark, doc)
    assert counts(r) == (0, 0, 1)
    assert r["dead"][0].reason == reason


@pytest.mark.parametrize("path", [
    "/data/bronze/events/competition_id=16/season_id=4/ingestion_date=2024-01-01/events.json",
    "/data/bronze/events/competition_id=16/season_id=4/match_id=0/ingestion_date=2024-01-01/events.json",
    "/data/bronze/events/competition_id=16/season_id=4/match_id=22912/ingestion_date=2024-02-30/events.json",
    "/data/bronze/events/competition_id=16/season_id=4/match_id=22912/events.json",
])
def test_bad_paths_are_dead_letters(spark, path):
    r = parse(spark, golden_events(), path)
    assert counts(r) == (0, 0, 1)
    assert r["dead"][0].reason == "bad_path"


def test_missing_season_passes_the_gate(spark):
    path = "/data/bronze/events/competition_id=16/match_id=22912/ingestion_date=2024-01-01/events.json"
    assert counts(parse(spark, golden_events(), path)) == (7, 3, 0)


@pytest.mark.parametrize("change", [
    {"location": None}, {"index": None}, {"index": "x"}, {"location": "far"}, {"location": [1, "x"]},
])
def test_bad_element_keeps_the_rows_before_it(spark, change):
    doc = golden_events()
    doc[4].update(change)
    r = parse(spark, doc)
    assert counts(r) == (2, 3, 1)
    assert r["dead"][0].reason == "bad_element"
    assert sorted(e.event_id for e in r["events"]) == ["e3", "e4"]
    assert tuple(r["counters"]) == (2, 3, 1)


def test_non_object_element_stops_the_file(spark):
    doc = golden_events()
    doc[4] = 5
    assert counts(parse(spark, doc)) == (2, 3, 1)


@pytest.mark.parametrize("value,expected", [("absent", 0), ("7", 7), (7.9, 7)])
def test_lenient_index_values(spark, value, expected):
    doc = golden_events()
    if value == "absent":
        del doc[4]["index"]
    else:
        doc[4]["index"] = value
    r = parse(spark, doc)
    assert counts(r) == (7, 3, 0)
    assert {e.event_id: e["index"] for e in r["events"]}["e5"] == expected


def test_untyped_event_becomes_none_and_is_rejected(spark):
    doc = golden_events()
    del doc[4]["type"]
    r = parse(spark, doc)
    assert counts(r) == (7, 3, 0)
    e5 = {e.event_id: e for e in r["events"]}["e5"]
    assert e5.event_type == "None" and e5.event_type_id is None
    assert len(r["accepted"]) == 6 and len(r["rejects"]) == 1
    assert r["rejects"][0].destination_table == "events"
    assert '"event_type_id":null' in r["rejects"][0].failed_row_data


def test_team_as_text_gives_null_team(spark):
    doc = golden_events()
    doc[4]["team"] = "Reds"
    r = parse(spark, doc)
    e5 = {e.event_id: e for e in r["events"]}["e5"]
    assert e5.team_id is None and e5.team_name is None


def test_missing_tactics_drops_that_lineup(spark):
    doc = golden_events()
    del doc[1]["tactics"]
    assert counts(parse(spark, doc)) == (7, 2, 0)


def test_bad_lineup_entry_keeps_earlier_entries(spark):
    doc = golden_events()
    doc[0]["tactics"]["lineup"][1] = "not a player"
    r = parse(spark, doc)
    assert counts(r) == (0, 1, 1)
    assert r["lineups"][0].player_id == 10


def test_duplicate_key_takes_last_value(spark):
    doc = b'[{"id": "a", "index": 1, "index": 4, "type": {"id": 2, "name": "Pass"}}]'
    r = parse(spark, doc)
    assert [e["index"] for e in r["events"]] == [4]


def test_formation_zero_is_text(spark):
    doc = golden_events()
    doc[0]["tactics"]["formation"] = 0
    r = parse(spark, doc)
    assert {l.formation for l in r["lineups"] if l.team_id == 1} == {"0"}
