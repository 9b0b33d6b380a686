import math
import random
from collections import Counter, defaultdict

import pytest

from touchline.operators.similar_players import player_profiles, similar_players


@pytest.mark.parametrize("block", [7, 2000])
def test_nearest_players_equal_a_plain_comparison(spark, block):
    """Made-up events: 40 players, two with equal profiles, one like nobody else, some rows without a player or place."""
    draw = random.Random(4)
    rows = [(2**55 + p, draw.choice(["Pass", "pass", "Shot", None]), draw.uniform(-5, 130), draw.uniform(-5, 90))
            for p in range(38) for _ in range(draw.randint(1, 30))]
    rows += [(1, "Pass", 50.0, 50.0), (2, "Pass", 55.0, 45.0), (3, "Unique", 1.0, 1.0), (None, "Pass", 1.0, 1.0), (4, "Pass", None, 1.0)]
    events = spark.createDataFrame(rows, "player_id long, event_type string, location_x double, location_y double")
    profiles = defaultdict(Counter)
    for p, kind, x, y in rows:
        if None not in (p, x, y):
            profiles[p][kind, min(max(math.floor(x / 20), 0), 5), min(max(math.floor(y / 20), 0), 3)] += 1
    size = {p: sum(n * n for n in c.values()) for p, c in profiles.items()}
    alike = lambda p, q: sum(n * profiles[q][f] for f, n in profiles[p].items()) / math.sqrt(size[p] * size[q])
    found = defaultdict(dict)
    for r in similar_players(player_profiles(events), block=block).collect():
        found[r.player_id][r.rank] = (r.similar_player_id, r.similarity)
    assert 3 not in found and 4 not in found and found[1][1][1] == 1.0
    for p in profiles:
        want = sorted((x for q in profiles if q != p and (x := alike(p, q)) > 0), reverse=True)[:10]
        got = [found[p][rank] for rank in sorted(found[p])]
        assert sorted(found[p]) == list(range(1, len(want) + 1)) and len({q for q, _ in got} - {p}) == len(want)
        assert [x for _, x in got] == pytest.approx(want)
        assert all(x == pytest.approx(alike(p, q)) for q, x in got)
    assert similar_players(player_profiles(events.limit(0))).count() == 0
