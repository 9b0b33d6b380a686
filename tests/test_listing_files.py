import copy
import json

from pyspark.sql import functions as F

from tests.fixtures import COMPETITIONS_PATH, GOLDEN_MATCH, MATCHES_PATH, landed
from touchline.operators import listing_files as LF
from touchline.operators import quality as Q
from touchline.plans import loading


def competitions(spark, doc, path=COMPETITIONS_PATH):
    parsed = LF.parse_competition_files(landed(spark, (path, doc)))
    return parsed, LF.competition_rows(parsed).collect()


def test_empty_competition_record_takes_defaults(spark):
    _, rows = competitions(spark, [{}])
    r = rows[0]
    assert (r.competition_id, r.season_id, r.competition_name, r.country_name, r.season_name) == (0, 0, "", "", "")
    assert r.competition_gender == "unknown"
    assert r.competition_youth is False and r.competition_international is False
    assert str(r.ingestion_date) == "2024-01-01"


def test_competition_null_text_and_truthy_flags(spark):
    _, rows = competitions(spark, [{"competition_id": "7", "season_id": 7.9, "competition_name": None,
                                    "competition_youth": "false", "competition_international": 0}])
    r = rows[0]
    assert (r.competition_id, r.season_id) == (7, 7)
    assert r.competition_name == "None"
    assert r.competition_youth is True and r.competition_international is False


def test_competition_null_id_ends_the_file(spark):
    parsed, rows = competitions(spark, [{"competition_id": 1, "season_id": 2},
                                        {"competition_id": None, "season_id": 3},
                                        {"competition_id": 4, "season_id": 5}])
    assert [(r.competition_id, r.season_id) for r in rows] == [(1, 2)]
    assert [r.reason for r in parsed.collect()] == ["bad_element"]


def test_competition_impossible_date_is_rejected(spark):
    path = "/data/bronze/competitions/ingestion_date=2024-02-30/competitions.json"
    parsed, rows = competitions(spark, [{"competition_id": 1, "season_id": 2}], path)
    ok, bad = Q.split_rejects(LF.competition_rows(parsed), "competitions")
    assert ok.count() == 0 and bad.count() == 1


def test_competition_path_without_date_uses_epoch(spark):
    _, rows = competitions(spark, [{"competition_id": 1, "season_id": 2}],
                           "/data/bronze/competitions/competitions.json")
    assert str(rows[0].ingestion_date) == "1970-01-01"


def matches(spark, doc, path=MATCHES_PATH):
    parsed = LF.parse_match_files(landed(spark, (path, doc)))
    return parsed, LF.match_rows(parsed).collect()


def test_golden_match_row(spark):
    _, rows = matches(spark, GOLDEN_MATCH)
    r = rows[0]
    assert (r.match_id, str(r.match_date), r.kick_off, r.competition_id, r.season_id) == (
        22912, "2023-06-01", "21:00:00.000", 16, 4)
    assert (r.home_team_name, r.away_team_name, r.home_score, r.away_score) == ("Reds", "Blues", 2, 0)
    assert r.stadium_name == "North Park" and r.referee_name is None and r.match_week is None
    assert r.invalid_fields == []


def test_payload_ids_win_and_missing_date_is_epoch(spark):
    path = "/data/bronze/matches/competition_id=99/season_id=4/matches.json"
    _, rows = matches(spark, GOLDEN_MATCH, path)
    assert rows[0].competition_id == 16
    assert str(rows[0].ingestion_date) == "1970-01-01"


def test_lossy_values_send_the_row_to_rejects(spark):
    doc = [dict(GOLDEN_MATCH[0], match_date="2023-13-01", home_score=2.5),
           dict(GOLDEN_MATCH[0], match_id=None),
           dict(GOLDEN_MATCH[0], kick_off="9pm"),
           dict(GOLDEN_MATCH[0], match_id="22913")]
    parsed = LF.parse_match_files(landed(spark, (MATCHES_PATH, doc)))
    ok, bad = Q.split_rejects(LF.match_rows(parsed), "matches", F.size("invalid_fields") > 0)
    assert [r.match_id for r in ok.collect()] == [22913]
    assert bad.count() == 3


def test_match_element_that_is_not_an_object_stops_the_file(spark):
    parsed, rows = matches(spark, GOLDEN_MATCH + [5] + GOLDEN_MATCH)
    assert len(rows) == 1
    assert parsed.first().reason == "bad_element"


def test_load_matches_writes_rows_rejects_and_dead_letters(spark, tmp_path):
    from touchline.sources.tables import TableStore
    store = TableStore(spark, str(tmp_path))
    files = landed(spark, (MATCHES_PATH, GOLDEN_MATCH + [dict(GOLDEN_MATCH[0], match_id=None)]),
                   ("/data/bronze/matches/competition_id=1/season_id=2/ingestion_date=2024-01-02/matches.json",
                    b"{broken"))
    loading.load_match_files(files, store)
    assert store.read("matches").count() == 1
    assert store.read("rejected_rows").count() == 1
    assert [r.reason for r in store.read("dead_letters").collect()] == ["bad_json"]


def test_reject_shows_the_values_that_came(spark, tmp_path):
    from touchline.plans import loading
    from touchline.sources.tables import TableStore
    match = dict(copy.deepcopy(GOLDEN_MATCH[0]), match_date="TBD", home_score="two")
    store = TableStore(spark, str(tmp_path))
    loading.load_match_files(landed(spark, (MATCHES_PATH, [match])), store)
    row = json.loads(store.read("rejected_rows").first().failed_row_data)
    assert (row["match_date"], row["home_score"], row["away_score"], row["match_id"]) == ("TBD", "two", 0, 22912)
    assert row["referee_name"] is None and row["ingestion_date"] == "2024-01-01"
