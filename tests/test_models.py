import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.fixtures import EVENTS_PATH, landed
from touchline.operators import approx as A
from touchline.operators import gold
from touchline.operators import sequences as SEQ
from touchline.operators import snapshots as S
from touchline.operators import xg
from touchline.plans import models
from touchline.sources.tables import FeedTables


def test_distinct_players_within_five_percent(spark):
    t = FeedTables(spark, sf_dir("sf0.1"))
    cur = S.current_matches(t.matches())
    got = {(r[0], r[1]): r[2] for r in A.approx_distinct_players(cur, t.events()).collect()}
    exact = (t.events().filter("player_id IS NOT NULL").join(cur.select("match_id", "competition_id", "season_id"), "match_id")
             .groupBy("competition_id", "season_id").agg(F.count_distinct("player_id")).collect())
    assert got and len(got) == len(exact)
    for c, s, n in exact:
        assert abs(got[(c, s)] - n) <= 0.05 * n


def test_location_quartiles_are_within_rank_tolerance(spark):
    events = FeedTables(spark, sf_dir("sf0.1")).events()
    qs = {r.event_type: r for r in A.approx_location_quantiles(events).collect()}
    values = {}
    for et, x in events.filter("location_x IS NOT NULL").select("event_type", "location_x").collect():
        values.setdefault(et, []).append(x)
    for et, xs in values.items():
        xs = np.sort(np.array(xs))
        n = len(xs)
        assert qs[et].n == n
        for q, v in ((0.25, qs[et].q25), (0.5, qs[et].q50), (0.75, qs[et].q75)):
            lo = np.searchsorted(xs, v, "left") + 1
            hi = np.searchsorted(xs, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_rate_per_event_type_and_reproducible(spark):
    root = sf_dir("sf0.1")
    s1 = models.stratified_event_sample(spark, root)
    s2 = models.stratified_event_sample(spark, root)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    events = FeedTables(spark, root).events()
    n = dict(events.groupBy("event_type").count().collect())
    k = dict(s1.groupBy("event_type").count().collect())
    for et, total in n.items():
        mean = 0.01 * total
        assert abs(k.get(et, 0) - mean) <= 4 * math.sqrt(mean) + 1
    assert s1.exceptAll(events).count() == 0


def test_heavy_hitters_found_with_bounded_error(spark):
    events = FeedTables(spark, sf_dir("sf0.1")).events().filter("player_id IS NOT NULL")
    n = events.count()
    exact = dict(events.groupBy("player_id").count().collect())
    got = {r.player_id: r.approx_events for r in A.approx_top_players(events).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.009 * n
        assert abs(est - exact[pid]) <= 0.001 * n


def test_pagerank_matches_linear_solution(spark):
    links = spark.createDataFrame(
        [(1, 10, 1, 2, 3), (1, 10, 2, 1, 1), (1, 10, 2, 3, 2), (1, 10, 3, 1, 1), (1, 10, 1, 4, 1)],
        "match_id bigint, team_id bigint, from_player_id bigint, to_player_id bigint, passes bigint")
    got = {r.player_id: r.score for r in SEQ.pass_network_rank(links).collect()}
    nodes = [1, 2, 3, 4]
    w = np.zeros((4, 4))
    for _, _, a, b, c in links.collect():
        w[nodes.index(a), nodes.index(b)] += c
    n = 4
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / w[i].sum() if w[i].sum() else np.full(n, 1.0 / n)
    # s = 0.15/N + 0.85 M^T s  ->  (I - 0.85 M^T) s = 0.15/N
    s = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    for i, p in enumerate(nodes):
        assert abs(got[p] - s[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_xg_is_calibrated_and_beats_the_mean(spark):
    # Invented shots: the goal chance falls with distance.
    rng = np.random.RandomState(7)
    shots = []
    for i in range(1500):
        x, y = 120 - rng.uniform(2, 35), rng.uniform(20, 60)
        d = math.hypot(120 - x, 40 - y)
        goal = rng.uniform() < 1 / (1 + math.exp(-(1.5 - 0.18 * d)))
        shots.append({"id": f"s{i}", "index": i + 1, "type": {"id": 16, "name": "Shot"},
                      "location": [x, y], "shot": {"outcome": {"name": "Goal" if goal else "Saved"},
                                                   "body_part": {"name": "Right Foot"}}})
    files = landed(spark, (EVENTS_PATH, shots))
    features = xg.shot_features(xg.shots_from_files(files))
    model = xg.train_xg(features)
    scored = xg.score_xg(model, features)
    err = xg.prediction_errors(scored).first()
    assert err.shots == 1500
    assert abs(err.mean_xg - err.goal_rate) <= 0.02
    assert err.model_mse <= 0.95 * err.baseline_mse
    again = xg.score_xg(xg.train_xg(features), features)
    assert sorted(r.xg for r in scored.collect()) == sorted(r.xg for r in again.collect())


def test_repeated_silver_rows_double_rows_and_quadruple_counts(spark):
    t = FeedTables(spark, sf_dir("sf0.01"))
    once = gold.team_match_stats(t.matches(), t.events())
    twice = gold.team_match_stats(t.matches().unionByName(t.matches()),
                                  t.events().unionByName(t.events()))
    assert twice.count() == 2 * once.count()
    a = {(r.match_id, r.team_id, r.team_name): (r.passes, r.possession_pct) for r in once.collect()}
    for r in twice.collect():
        passes, pct = a[(r.match_id, r.team_id, r.team_name)]
        assert r.passes == 4 * passes and r.possession_pct == pct


def test_gold_plans_push_the_cohort_filter_and_use_no_python(spark):
    t = FeedTables(spark, sf_dir("sf0.01"))
    for df in (gold.team_match_stats(t.matches(), t.events()),
               gold.player_match_stats(t.matches(), t.events(), t.lineups())):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [In(match_id" in plan or "PushedFilters: [IsNotNull(match_id), In(match_id" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
