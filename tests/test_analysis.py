"""Histories, ratings and forecasts against plain-Python versions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, sf_dir
from tests.fixtures import EVENTS_PATH, landed
from touchline.operators import event_files as EF
from touchline.operators import event_reports as ER
from touchline.operators import export, forecast, playing_time, threat, versions
from touchline.operators import snapshots as S
from touchline.plans.loading import newest_event_files
from touchline.sources.tables import FeedTables


def test_versions_hold_from_change_to_change(spark):
    # Made-up snapshots: a value that comes back, a repeat and a conflict.
    day = lambda n: date(2024, 1, n)
    seen = [(1, "a", 1), (1, "a", 2), (1, None, 3), (1, None, 4), (1, "a", 5), (1, "a", 5), (2, "x", 1), (2, "y", 1), (3, None, 9)]
    rows = spark.createDataFrame([(m, v, day(d)) for m, v, d in reversed(seen)], "match_id long, referee_name string, ingestion_date date")
    history, conflicts = versions.match_versions(rows)
    assert sorted(map(tuple, history.collect()), key=str) == sorted(
        [(1, "a", day(1), day(3)), (1, None, day(3), day(5)), (1, "a", day(5), None), (3, None, day(9), None)], key=str)
    assert sorted(r.referee_name for r in conflicts.collect()) == ["x", "y"]


def test_each_day_lies_in_the_version_of_its_newest_snapshot(spark):
    matches = FeedTables(spark, sf_dir("odd")).matches()
    history, conflicts = versions.match_versions(matches)
    unclear = {r.match_id for r in conflicts.collect()}
    found = {}
    for r in history.collect():
        found.setdefault(r.match_id, []).append(r)
    for r in matches.distinct().collect():
        if r.match_id in unclear:
            continue
        inside = [x for x in found[r.match_id] if x.valid_from <= r.ingestion_date and (x.valid_to is None or r.ingestion_date < x.valid_to)]
        assert len(inside) == 1 and tuple(inside[0])[:-2] == tuple(r)[:-1]


def test_event_changes_by_content(spark):
    # Made-up snapshots of one match; the second file of a date repeats an event.
    rows = [("a", 1, 1, "f"), ("b", 1, 1, "f"), ("c", None, 1, "f"), ("a", 1, 2, "g"), ("a", 1, 2, "h"), ("b", 2, 2, "g"), ("d", 1, 2, "g"),
            ("a", 1, 3, "g"), ("a", 2, 3, "g"), ("b", 2, 3, "g"), ("d", 1, 3, "g")]
    events = spark.createDataFrame([(7, e, p, date(2024, 1, d), f) for e, p, d, f in rows],
                                   "match_id long, event_id string, period long, ingestion_date date, metadata_file_path string")
    got = sorted(tuple(r)[2:] for r in versions.event_changes(events).collect())
    assert got == [(date(2024, 1, 1), 1, 1, 1, 1), (date(2024, 1, 2), 0, 0, 1, 2)]


def test_team_history_gives_every_earlier_state(spark):
    """On any day, the valid rows are what the snapshots up to that day give."""
    tables = FeedTables(spark, sf_dir("odd"))
    matches, events = tables.matches().cache(), tables.events().cache()
    history = versions.team_stats_history(matches, events).collect()
    days = sorted({r[0] for x in (matches, events) for r in x.select("ingestion_date").distinct().collect()})
    assert len(history) > len({(r.match_id, r.team_id) for r in history}) > 0
    for day in {days[0], days[len(days) // 3], days[len(days) // 2], days[-1]}:
        until = F.col("ingestion_date") <= F.lit(day)
        want = ER.all_team_match_stats(S.current_matches(matches.where(until)), S.current_events(events.where(until))).collect()
        got = [tuple(r)[:-2] for r in history if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)]
        assert sorted(got, key=str) == sorted(map(tuple, want), key=str)


def test_team_history_opens_a_run_when_a_value_returns(spark):
    # Made-up snapshots: a score that is corrected and corrected back, a match that is withdrawn, two rows on one day.
    day = lambda n: date(2024, 1, n)
    seen = [(1, 2, "available"), (2, 2, "available"), (3, 4, "available"), (4, 2, "available"), (5, 2, "deleted"), (6, 2, "available"),
            (7, 2, "available"), (7, 3, "available")]
    matches = spark.createDataFrame([(1, s, 10, 20, goals, 0, day(d)) for d, goals, s in seen],
                                    "match_id long, match_status string, home_team_id long, away_team_id long, home_score long, away_score long, ingestion_date date")
    events = spark.createDataFrame([(1, 10, "A", "Pass", "e1", day(1))] * 2, "match_id long, team_id long, team_name string, event_type string, event_id string, ingestion_date date")
    got = sorted((r.valid_from, r.valid_to, r.goals, r.events) for r in versions.team_stats_history(matches, events).collect())
    assert got == [(day(1), day(3), 2, 1), (day(3), day(4), 4, 1), (day(4), day(5), 2, 1), (day(6), day(7), 2, 1)]


def test_threat_is_the_mean_of_what_follows(spark):
    # Made-up possession: a pass into the box, then a goal; another ends with a pass.
    event = lambda i, kind, x, possession, **more: {"id": f"e{i}", "index": i, "type": {"id": 1, "name": kind}, "possession": possession, "location": [x, 41], **more}
    goal = {"shot": {"outcome": {"name": "Goal"}, "end_location": [120, 40, 1.2], "body_part": {"name": "Head"}}}
    files = landed(spark, (EVENTS_PATH, [event(1, "Pass", 61, 1), event(2, "Pressure", 1, 1), event(3, "Shot", 130, 1, **goal), event(4, "Pass", 61, 2),
                                         event(5, "Pass", 62, 2), event(6, "Shot", 111, 3, shot="none")]))
    events = threat.detailed_events(files)
    got = {(r.zone_x, r.zone_y): (r.actions, round(r.threat, 12)) for r in threat.zone_threat(threat.zone_steps(events)).collect()}
    # In the middle zone T = (T_box + T + 0) / 3, and T_box = 1/2.
    assert got == {(6, 4): (3, 0.25), (11, 4): (2, 0.5)}
    shots = sorted((r.event_id, r.outcome, r.body_part, r.end_location_x, r.end_location_y) for r in threat.shot_events(events).collect())
    assert shots == [("e3", "Goal", "Head", 120.0, 40.0), ("e6", None, None, None, None)]


def test_players_are_rated_by_the_threat_they_add(spark):
    # Made-up possessions: player 1 passes into the box, player 2 scores; player 1 loses the ball, nobody known loses it too.
    event = lambda i, kind, x, possession, player, **more: {
        "id": f"e{i}", "index": i, "type": {"id": 1, "name": kind}, "possession": possession, "location": [x, 41],
        **({"player": {"id": player, "name": "P"}} if player else {}), **more}
    goal = {"shot": {"outcome": {"name": "Goal"}}}
    events = threat.detailed_events(landed(spark, (EVENTS_PATH, [
        event(1, "Pass", 61, 1, 1), event(2, "Shot", 115, 1, 2, **goal), event(3, "Pass", 61, 2, 1), event(4, "Carry", 115, 3, None)])))
    got = {r.player_id: tuple(round(x, 9) for x in r[1:]) for r in threat.player_threat(events).collect()}
    # The box is worth 1/2, and midfield half of that.
    assert got == {1: (1, 2, 0.5, 0.5, 0.0), 2: (1, 1, 1.0, 0.5, 0.5)}
    assert threat.player_threat(events.limit(0)).count() == 0


def test_value_and_expectation_balance(spark):
    events = threat.detailed_events(newest_event_files(FeedTables(spark, sf_dir("odd")).landed_files())).withColumn(
        "player_id", F.coalesce("player_id", F.lit(-1)))
    total = threat.player_threat(events).agg(F.sum("value"), F.sum("expected"), F.sum("actions")).first()
    assert total[0] == pytest.approx(total[1]) and total[2] > 0


def test_overlapping_time_counts_once(spark):
    # Made-up position entries.
    times = [("00:00", "45:00"), ("30:00", "50:00"), ("60:30", None), ("101:00", "102:00"), ("70:00", "69:00"), ("x", "80:00"), ("10:00", "1:2"), (None, None)]
    rows = spark.createDataFrame([(1, 5, a, b) for a, b in times] + [(2, 5, "00:00", None)], "match_id long, player_id long, since string, until string")
    ends = spark.createDataFrame([(1, 95 * 60)], "match_id long, finish long")
    assert [tuple(r) for r in playing_time.time_played(rows, ends).collect()] == [(1, 5, 50 * 60 + (95 * 60 - 3630) + 60)]


def test_goal_model_is_at_its_minimum():
    draw = np.random.default_rng(1)
    pairs = pd.DataFrame([(i, j, 2, draw.poisson(3), draw.poisson(2)) for i in range(12) for j in range(12) if i != j and draw.random() < 0.6],
                         columns=["home_team_id", "away_team_id", "n", "home_goals", "away_goals"])
    model = forecast.fit(pairs)
    at = {t: i for i, t in enumerate(model.teams)}
    i, j = (pairs[x].map(at).to_numpy() for x in ("home_team_id", "away_team_id"))
    home = pairs["n"] * np.exp(model.mean + model.home + model.attack[i] - model.defence[j])
    away = pairs["n"] * np.exp(model.mean + model.attack[j] - model.defence[i])
    assert home.sum() == pytest.approx(pairs["home_goals"].sum()) and away.sum() == pytest.approx(pairs["away_goals"].sum())
    for t in range(12):
        slope = (home - pairs["home_goals"])[i == t].sum() + (away - pairs["away_goals"])[j == t].sum() + model.attack[t]
        assert slope == pytest.approx(0, abs=1e-6)


def test_forecasts_cover_unknown_teams(spark):
    model = forecast.fit(pd.DataFrame([(1, 2, 1, 2, 1)], columns=["home_team_id", "away_team_id", "n", "home_goals", "away_goals"]))
    matches = spark.createDataFrame([(1, 1, 2), (2, 1, 99), (3, 98, 99)], "match_id long, home_team_id long, away_team_id long")
    rows = {r.match_id: r for r in forecast.forecasts(matches, model.table(spark)).collect()}
    assert rows[3].exp_home_goals == pytest.approx(np.exp(model.mean + model.home))
    assert all(r.home_win + r.draw + r.away_win == pytest.approx(1) for r in rows.values())
    plain = lambda x, y: sum(np.exp(-x - y) * x**i * y**j / np.prod(range(1, i + 1), dtype=float) / np.prod(range(1, j + 1), dtype=float)
                             for i in range(40) for j in range(i))
    assert rows[1].home_win == pytest.approx(plain(rows[1].exp_home_goals, rows[1].exp_away_goals))


def test_exported_files_load_back_to_the_same_rows(spark):
    feed = FeedTables(spark, sf_dir("odd"))
    events, lineups = S.current_events(feed.events()), S.current_lineups(feed.lineups())
    documents = export.event_documents(S.current_matches(feed.matches()), events, lineups).cache()
    parsed = EF.parse_event_files(documents.select("path", "content"))
    assert parsed.where("reason IS NOT NULL").count() == 0
    own = lambda rows: rows_of(rows.drop("ingestion_date", "metadata_file_path"))
    assert own(EF.event_rows(parsed)) == own(events.where("event_type <> 'Starting XI'"))
    assert own(EF.lineup_rows(parsed)) == own(lineups.distinct().join(events.select("match_id").distinct(), "match_id", "left_semi"))
    assert documents.agg(F.sum("events")).first()[0] == EF.event_rows(parsed).count()
