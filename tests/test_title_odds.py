import itertools

import pytest

from touchline.operators.title_odds import fixtures_left, title_odds

MATCHES = "match_id long, competition_id long, season_id long, home_team_id long, away_team_id long, home_score long, away_score long"


def test_odds_equal_those_of_all_outcomes(spark):
    """Made-up seasons: one with four matches left, one decided with a tie at the top, one without ids."""
    played = [(1, 1, 1, 10, 20, 2, 0), (2, 1, 1, 20, 30, 1, 1), (3, 1, 1, 30, 10, None, 1), (4, 1, 1, 10, 20, None, None),
              (5, 1, 1, 10, 20, None, None), (6, 1, 1, 20, 30, None, None),
              (7, 1, 2, 10, 20, 1, 0), (8, 1, 2, 20, 10, 3, 0), (9, 1, 2, 30, 10, 0, 0),
              (10, None, None, 2**60 + 1, 2**60 + 2, None, None)]
    chances = {(30, 10): (0.2, 0.3, 0.5), (10, 20): (0.5, 0.2, 0.3), (20, 30): (0.6, 0.3, 0.1), (2**60 + 1, 2**60 + 2): (0.5, 0.25, 0.25)}
    matches = spark.createDataFrame(played, MATCHES)
    left = fixtures_left(matches)
    forecasts = spark.createDataFrame([(m, *chances[h, a]) for m, _, _, h, a, *_ in played if (h, a) in chances],
                                      "match_id long, home_win double, draw double, away_win double")
    want = {}
    for season in {x[1:3] for x in played}:
        mine = [x for x in played if x[1:3] == season]
        teams = {t for x in mine for t in x[3:5]}
        done = [x for x in mine if None not in x[5:]]
        rest = [x for x in mine if None in x[5:]]
        sums = {t: [0, sum(t in x[3:5] for x in rest), 0.0, 0.0] for t in teams}
        gained = lambda way: ((3, 0), (1, 1), (0, 3))[way]
        start = dict.fromkeys(teams, 0)
        for x in done:
            for t, n in zip(x[3:5], gained((x[5] <= x[6]) + (x[5] < x[6])), strict=True):
                start[t] += n
        for ways in itertools.product(range(3), repeat=len(rest)):
            points, chance = dict(start), 1.0
            for x, way in zip(rest, ways, strict=True):
                chance *= chances[x[3:5]][way]
                for t, n in zip(x[3:5], gained(way), strict=True):
                    points[t] += n
            top = [t for t in teams if points[t] == max(points.values())]
            for t in teams:
                sums[t][2] += chance * points[t]
                sums[t][3] += chance * (t in top) / len(top)
        for t in teams:
            want[*season, t] = (start[t], *sums[t][1:])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in title_odds(matches, left, forecasts).collect()}
    assert found.keys() == want.keys()
    for key, (points, remaining, expected, top) in want.items():
        assert found[key][:2] == (points, remaining)
        assert found[key][2] == pytest.approx(expected)
        assert found[key][3] == pytest.approx(top, abs=0.02 if key[1] != 2 else 1e-12)
    assert title_odds(matches.limit(0), left.limit(0), forecasts).count() == 0
