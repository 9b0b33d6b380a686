"""Randomly built, made-up event files, each built together with the rows that it should give."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.fixtures import landed
from touchline.operators import event_files as EF
from touchline.plans import loading

GOOD_PATH = "/data/bronze/events/competition_id=1/season_id=2/match_id={m}/ingestion_date=2024-01-{d:02d}/events.json"
BAD_PATHS = [
    "/data/bronze/events/competition_id={m}/season_id=2/match_id=0/ingestion_date=2024-01-05/events.json",
    "/data/bronze/events/competition_id=1/season_id=2/match_id={m}/events.json",
    "/data/bronze/events/competition_id=1/season_id=2/match_id={m}/ingestion_date=2024-02-30/events.json",
]


STOP, ABSENT = "stops the file", "key is left out"


def pick(rng, dirt, clean, dirty):
    """One (value, what it reads as) of the clean or the dirty choices."""
    return rng.choice(dirty if rng.random() < dirt else clean)


def lineup_element(rng, i, dirt):
    """A line-up element, its rows, and whether the file stops at it."""
    team = rng.choice([1, 2, None])
    n = rng.randint(0, 3)
    players = [{"player": {"id": 100 + j}, "position": {"name": f"P{j}"}} for j in range(n)]
    lineup, (rows, stops) = pick(rng, dirt, [(players, ([(team, 100 + j, f"P{j}") for j in range(n)], False))], [
        *[(x, ([], False)) for x in (None, "", {}, 0)], *[(x, ([], True)) for x in ("abc", {"a": 1}, 7)],
        ([{"player": {"id": 1}}, "not a player", {"player": {"id": 2}}], ([(team, 1, None)], True))])
    e = {"id": f"x{i}", "type": {"name": "Starting XI"}, "team": {"id": team}, "tactics": {"formation": 433, "lineup": lineup}}
    if rng.random() < dirt / 2:
        e["tactics"] = rng.choice([None, "x"])
        rows, stops = [], False
    return e, rows, stops


def event_element(rng, i, dirt):
    """An event element and its row, or STOP in place of the row."""
    parts = {
        "id": pick(rng, dirt, [(f"e{i}", f"e{i}")], [(None, None), (77, "77")]),
        "index": pick(rng, dirt, [(i, i)], [(ABSENT, 0), (i + 0.5, i), (str(i), i), (f" {i} ", i), (True, 1),
                                            (None, STOP), ("x", STOP), ("7.5", STOP)]),
        "team": pick(rng, dirt, [({"id": 1, "name": "A"}, 1), ({"id": 2}, 2)], [("A", None), (None, None), ({"name": "B"}, None)]),
        "type": pick(rng, dirt, [({"id": 2, "name": "Pass"}, "Pass"), ({"id": 3, "name": "Shot"}, "Shot")],
                     [({"name": None}, "None"), ({"id": 9}, "None"), ("flat", "None"), ({"id": 4, "name": 12}, "12")]),
        "location": pick(rng, dirt, [([10.5, 20], (10.5, 20.0)), (ABSENT, (None, None)), ([4, 5, 6], (4.0, 5.0))],
                         [([1], (1.0, None)), ([], (None, None)), ([None, 3], (None, 3.0)),
                          (None, STOP), ("far", STOP), ([1, "x"], STOP), ({"x": 1}, STOP)]),
    }
    e = {k: v for k, (v, _) in parts.items() if v is not ABSENT}
    *row, place = (x for _, x in parts.values())
    return e, STOP if STOP in (*row, place) else (*row, *place)


def document(rng, n, dirt):
    """The bytes of a file, its event rows, its line-up rows and why it fails, if it does."""
    elements, events, lineups, reason = [], [], [], None
    for i in range(n):
        kind, stops = rng.random(), False
        if kind < 0.05 * dirt:
            e, stops = rng.choice([5, "text", None, [1, 2], True]), True
        elif kind < 0.15:
            e, rows, stops = lineup_element(rng, i, dirt)
            lineups += rows if reason is None else []
        else:
            e, row = event_element(rng, i, dirt)
            stops = row is STOP
            events += [row] if reason is None and not stops else []
        elements.append(e)
        reason = "bad_element" if stops else reason
    text = json.dumps(elements)
    fault = rng.random() / max(dirt, 1e-9)
    if fault < 0.05:
        return text[: len(text) // 2].encode(), [], [], "bad_json"
    if fault < 0.08:
        return (text + rng.choice(["\n]", "}", ',"x":1', ',"v":[]'])).encode(), [], [], "bad_json"
    if fault < 0.11:
        whole, why = rng.choice([(b"{}", None), (b"[]", None), (b"", "bad_json"), *[(x, "not_array") for x in (b'""', b'"s"', b"5", b'{"a": 1}')]])
        return whole, [], [], why
    if fault < 0.13 and "A" in text:
        return text.replace("A", "É").encode("latin-1"), [], [], "bad_utf8"
    if fault < 0.16:
        text = text.replace('"index": ', '"index": 3, "index": ', 1)  # of two equal keys the last counts
    return text.encode(), events, lineups, reason


@pytest.mark.parametrize("seed,dirt", [(20240101, 1.0), (7, 0.1), (11, 0.03)])
def test_random_files_give_the_rows_they_were_built_with(spark, seed, dirt):
    rng = random.Random(seed)
    files, want_events, want_lineups, want_dead = [], [], [], {}
    for k in range(300):
        m = 1000 + k
        bad_path = rng.random() < 0.07
        path = (rng.choice(BAD_PATHS) if bad_path else GOOD_PATH).format(m=m, d=1 + k % 28)
        content, events, lineups, reason = document(rng, rng.randint(0, 30), dirt)
        files.append((path, content))
        if bad_path:
            events, lineups, reason = [], [], "bad_path"
        want_events += [(path, *x) for x in events]
        want_lineups += lineups
        want_dead |= {path: reason} if reason else {}
    assert len({p for p, _ in files}) == len(files)
    df = landed(spark, *files)
    parsed = EF.parse_event_files(EF.event_files(df)).cache()
    got_events = sorted(((r.metadata_file_path, r.event_id, r["index"], r.team_id, r.event_type,
                          r.location_x, r.location_y) for r in EF.event_rows(parsed).collect()), key=repr)
    got_lineups = sorted(((r.team_id, r.player_id, r.position_name) for r in EF.lineup_rows(parsed).collect()),
                         key=repr)
    got_dead = {r.path: r.reason for r in parsed.filter(F.col("reason").isNotNull()).collect()}
    assert got_dead == want_dead
    assert got_events == sorted(want_events, key=repr)
    assert got_lineups == sorted(want_lineups, key=repr)
    assert want_events or dirt == 1.0
    counters = loading.event_outputs(parsed).counters.first()
    assert (counters.events_processed, counters.lineups_processed, counters.files_failed) == (
        len(want_events), len(want_lineups), len(want_dead))
