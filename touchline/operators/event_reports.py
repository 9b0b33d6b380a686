"""Team reports over current events: zones, patterns, minutes, pressing, shots.

Inputs are current events (:func:`touchline.operators.snapshots.current_events`),
which arrive hash-partitioned by ``match_id``; reports grouped by ``match_id``
plus other columns aggregate without another exchange.  Reports grouped by
team only use partial aggregation before their single shuffle, so a club that
holds a large share of the rows costs one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.stats import count_type, share_pct, team_goals
from touchline.operators.snapshots import CURRENT_EVENTS_SQL, CURRENT_MATCHES_SQL

PITCH_LENGTH, PITCH_WIDTH, ZONE_SIZE = 120, 80, 20
GOAL_X, GOAL_Y = 120.0, 40.0
DEFENSIVE_ACTIONS = ("Pressure", "Interception", "Foul Committed", "Duel", "Block")
SHOT_BANDS = ((6, "0-6"), (12, "6-12"), (18, "12-18"), (24, "18-24"))


def _clamp(c, lo: int, hi: int):
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi)).cast("bigint")


def pitch_zone() -> list[Column]:
    """``zone_x, zone_y``: the 20 x 20 zone of the 120 x 80 pitch that an event lies in."""
    return [_clamp(F.floor(F.col(f"location_{axis}") / ZONE_SIZE), 0, size // ZONE_SIZE - 1).alias(f"zone_{axis}")
            for axis, size in (("x", PITCH_LENGTH), ("y", PITCH_WIDTH))]


def pitch_zone_counts(events: DataFrame) -> DataFrame:
    """Events per team, type and 20 x 20 zone of the 120 x 80 pitch."""
    located = events.filter(F.col("team_id").isNotNull() & F.col("location_x").isNotNull()
                            & F.col("location_y").isNotNull())
    return located.groupBy("team_id", "event_type", *pitch_zone()).agg(F.count(F.lit(1)).alias("events"))


def play_pattern_mix(events: DataFrame) -> DataFrame:
    counts = (events.filter(F.col("team_id").isNotNull())
              .groupBy("team_id", "play_pattern").agg(F.count(F.lit(1)).alias("events")))
    total = F.sum("events").over(Window.partitionBy("team_id"))
    return counts.withColumn("share", F.col("events") / total)


def minute_activity(events: DataFrame, width: int = 15, last_window: int = 90) -> DataFrame:
    m = F.col("minute")
    window_start = (F.when(m.isNull(), F.lit(None))
                    .when(m >= last_window, F.lit(last_window))
                    .otherwise(F.lit(width) * F.floor(m / width))).cast("bigint")
    et = F.col("event_type")
    return events.groupBy("match_id", "team_id", window_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), count_type(et, "Pass").alias("passes"),
        count_type(et, "Shot").alias("shots"), count_type(et, "Pressure").alias("pressures"))


def pressing_ratio(events: DataFrame) -> DataFrame:
    """Opponent passes allowed per defensive action, for two-team matches."""
    et = F.col("event_type")
    per_team = (events.filter(F.col("team_id").isNotNull())
                .groupBy("match_id", "team_id")
                .agg(count_type(et, "Pass").alias("passes"),
                     F.count_if(et.isin(*DEFENSIVE_ACTIONS)).alias("def_actions")))
    w = Window.partitionBy("match_id")
    with_match = (per_team.withColumn("_teams", F.count(F.lit(1)).over(w))
                  .withColumn("_passes", F.sum("passes").over(w)))
    return with_match.filter(F.col("_teams") == 2).select(
        "match_id", "team_id", (F.col("_passes") - F.col("passes")).alias("opp_passes"),
        "def_actions",
        F.when(F.col("def_actions") != 0,
               (F.col("_passes") - F.col("passes")) / F.col("def_actions")).alias("ratio"))


def shot_distance(x, y):
    return F.sqrt(F.pow(F.lit(GOAL_X) - x, 2) + F.pow(F.lit(GOAL_Y) - y, 2))


def shot_distance_bands(events: DataFrame) -> DataFrame:
    shots = events.filter((F.col("event_type") == "Shot") & F.col("team_id").isNotNull()
                          & F.col("location_x").isNotNull() & F.col("location_y").isNotNull())
    d = shot_distance(F.col("location_x"), F.col("location_y"))
    band = F.when(d < SHOT_BANDS[0][0], SHOT_BANDS[0][1])
    for upper, label in SHOT_BANDS[1:]:
        band = band.when(d < upper, label)
    band = band.otherwise("24+")
    return (shots.select("team_id", d.alias("distance"), band.alias("band"))
            .groupBy("team_id", "band")
            .agg(F.count(F.lit(1)).alias("shots"), F.avg("distance").alias("mean_distance")))


def attacking_third_share(events: DataFrame, attacking_x: float = 80) -> DataFrame:
    passes = events.filter((F.col("event_type") == "Pass") & F.col("team_id").isNotNull())
    return passes.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("location_x") > attacking_x).alias("attacking_third_passes"),
    ).withColumn("share", F.col("attacking_third_passes") / F.col("passes"))


def period_comparison(events: DataFrame) -> DataFrame:
    e = events.filter(F.col("team_id").isNotNull())
    p, et = F.col("period"), F.col("event_type")
    aggs = []
    for n, half in ((1, "first_half"), (2, "second_half")):
        aggs.append(F.count_if(p == n).alias(f"{half}_events"))
    for n, half in ((1, "first_half"), (2, "second_half")):
        aggs.append(F.count_if((p == n) & (et == "Shot")).alias(f"{half}_shots"))
    for n, half in ((1, "first_half"), (2, "second_half")):
        aggs.append(F.count_if((p == n) & (et == "Pass")).alias(f"{half}_passes"))
    return e.groupBy("match_id", "team_id").agg(*aggs)


TEAM_TYPES = {"shots": "Shot", "passes": "Pass", "pressures": "Pressure", "fouls": "Foul Committed"}


def name_counts(events: DataFrame, *snapshot: str) -> DataFrame:
    """Counts of each spelling of a team in each snapshot; ``n`` counts all its events."""
    et = F.col("event_type")
    return events.groupBy(*snapshot, "team_id", "team_name").agg(
        *[count_type(et, t).alias(c) for c, t in TEAM_TYPES.items()], F.count(F.lit(1)).alias("n"))


def team_totals(per_name: DataFrame, *snapshot: str) -> DataFrame:
    """Name and counts of each team from ``name_counts``, with all events of the snapshot as ``_match_events``."""
    totals = per_name.groupBy(*snapshot).agg(F.sum("n").alias("_match_events"))
    named = F.when(F.col("team_name").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("team_name").alias("v")))
    teams = (per_name.filter(F.col("team_id").isNotNull()).groupBy(*snapshot, "team_id")
             .agg(*[F.sum(c).alias(c) for c in TEAM_TYPES], F.sum("n").alias("events"),
                  F.min(named).alias("_name")))
    return teams.join(totals, list(snapshot))


def team_counts(events: DataFrame, *snapshot: str) -> DataFrame:
    """Name and counts of each team in each snapshot, with all events of the snapshot as ``_match_events``.

    The events are aggregated once, per spelling of a team; totals, team counts
    and the most frequent spelling all derive from that small table
    (checkpointed, so the events are read once).
    """
    return team_totals(name_counts(events, *snapshot).checkpoint(), *snapshot)


def team_match_columns() -> list[Column]:
    """The columns of the team table, from ``team_counts`` joined to a match row."""
    return [F.col("match_id"), F.col("team_id"), F.col("_name.v").alias("team_name"),
            team_goals(F.col("team_id"), F.col("home_team_id"), F.col("home_score"),
                       F.col("away_team_id"), F.col("away_score")).alias("goals"),
            *map(F.col, TEAM_TYPES), F.col("events"),
            share_pct(F.col("events"), F.col("_match_events")).alias("possession_pct")]


def all_team_match_stats(current_matches: DataFrame, events: DataFrame) -> DataFrame:
    """Team statistics for every available match, from current snapshots only.

    The join to the available matches comes last, after the events are counted.
    """
    return match_stats(current_matches, team_counts(events, "match_id"))


def match_stats(current_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Team statistics for every available match, from the counts of its teams."""
    available = current_matches.filter(F.col("match_status") == "available").select(
        "match_id", "home_team_id", "away_team_id", "home_score", "away_score")
    return teams.join(available, "match_id").select(*team_match_columns())


def team_season_summary(current_matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per competition season and team: matches with events, events and the four counts."""
    seasons = current_matches.select("match_id", "competition_id", "season_id")
    ev = events.filter(F.col("team_id").isNotNull()).join(seasons, "match_id")
    et = F.col("event_type")
    per_match = ev.groupBy("competition_id", "season_id", "team_id", "match_id").agg(
        F.count(F.lit(1)).alias("events"), *[count_type(et, t).alias(c) for c, t in TEAM_TYPES.items()])
    out = per_match.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("events").alias("events"),
        *[F.sum(c).alias(c) for c in TEAM_TYPES])
    return out.withColumn("events_per_match", F.col("events") / F.col("matches"))


def event_type_catalog(events: DataFrame) -> DataFrame:
    pairs = events.groupBy("event_type_id", "event_type").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("event_type_id")
    return pairs.withColumn("names_for_id", F.count("event_type").over(w))


# Reference SQL (DuckDB) of the event reports.
PITCH_ZONE_COUNTS_SQL = "WITH " + CURRENT_EVENTS_SQL + """
SELECT team_id, event_type,
       CAST(least(greatest(floor(location_x / 20), 0), 5) AS BIGINT) AS zone_x,
       CAST(least(greatest(floor(location_y / 20), 0), 3) AS BIGINT) AS zone_y,
       count(*) AS events
FROM current_events
WHERE team_id IS NOT NULL AND location_x IS NOT NULL AND location_y IS NOT NULL
GROUP BY ALL
"""

PLAY_PATTERN_MIX_SQL = "WITH " + CURRENT_EVENTS_SQL + """,
c AS (SELECT team_id, play_pattern, count(*) AS events FROM current_events
      WHERE team_id IS NOT NULL GROUP BY ALL)
SELECT team_id, play_pattern, events, events / sum(events) OVER (PARTITION BY team_id) AS share FROM c
"""

MINUTE_ACTIVITY_SQL = "WITH " + CURRENT_EVENTS_SQL + """
SELECT match_id, team_id,
       CAST(CASE WHEN minute IS NULL THEN NULL WHEN minute >= 90 THEN 90
                 ELSE 15 * floor(minute / 15) END AS BIGINT) AS window_start,
       count(*) AS events, count(CASE WHEN event_type = 'Pass' THEN 1 END) AS passes,
       count(CASE WHEN event_type = 'Shot' THEN 1 END) AS shots,
       count(CASE WHEN event_type = 'Pressure' THEN 1 END) AS pressures
FROM current_events GROUP BY ALL
"""

PRESSING_RATIO_SQL = "WITH " + CURRENT_EVENTS_SQL + """,
t AS (
  SELECT match_id, team_id, count(CASE WHEN event_type = 'Pass' THEN 1 END) AS passes,
         count(CASE WHEN event_type IN ('Pressure', 'Interception', 'Foul Committed', 'Duel', 'Block')
               THEN 1 END) AS def_actions
  FROM current_events WHERE team_id IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT *, count(*) OVER (PARTITION BY match_id) AS teams,
         CAST(sum(passes) OVER (PARTITION BY match_id) AS BIGINT) AS all_passes FROM t
)
SELECT match_id, team_id, all_passes - passes AS opp_passes, def_actions,
       CASE WHEN def_actions <> 0 THEN (all_passes - passes) / def_actions END AS ratio
FROM m WHERE teams = 2
"""

SHOT_DISTANCE_BANDS_SQL = "WITH " + CURRENT_EVENTS_SQL + """,
s AS (
  SELECT team_id, sqrt(pow(120.0 - location_x, 2) + pow(40.0 - location_y, 2)) AS d
  FROM current_events
  WHERE event_type = 'Shot' AND team_id IS NOT NULL AND location_x IS NOT NULL
    AND location_y IS NOT NULL
)
SELECT team_id, CASE WHEN d < 6 THEN '0-6' WHEN d < 12 THEN '6-12' WHEN d < 18 THEN '12-18'
                     WHEN d < 24 THEN '18-24' ELSE '24+' END AS band,
       count(*) AS shots, avg(d) AS mean_distance
FROM s GROUP BY ALL
"""

ATTACKING_THIRD_SHARE_SQL = "WITH " + CURRENT_EVENTS_SQL + """
SELECT match_id, team_id, count(*) AS passes,
       count(CASE WHEN location_x > 80 THEN 1 END) AS attacking_third_passes,
       count(CASE WHEN location_x > 80 THEN 1 END) / count(*) AS share
FROM current_events WHERE event_type = 'Pass' AND team_id IS NOT NULL GROUP BY ALL
"""

PERIOD_COMPARISON_SQL = "WITH " + CURRENT_EVENTS_SQL + """
SELECT match_id, team_id,
       count(CASE WHEN period = 1 THEN 1 END) AS first_half_events,
       count(CASE WHEN period = 2 THEN 1 END) AS second_half_events,
       count(CASE WHEN period = 1 AND event_type = 'Shot' THEN 1 END) AS first_half_shots,
       count(CASE WHEN period = 2 AND event_type = 'Shot' THEN 1 END) AS second_half_shots,
       count(CASE WHEN period = 1 AND event_type = 'Pass' THEN 1 END) AS first_half_passes,
       count(CASE WHEN period = 2 AND event_type = 'Pass' THEN 1 END) AS second_half_passes
FROM current_events WHERE team_id IS NOT NULL GROUP BY ALL
"""

ALL_TEAM_MATCH_STATS_SQL = "WITH " + CURRENT_MATCHES_SQL + ", " + CURRENT_EVENTS_SQL + """,
av AS (SELECT * FROM current_matches WHERE match_status = 'available'),
ev AS (SELECT e.* FROM current_events e WHERE e.match_id IN (SELECT match_id FROM av)),
tot AS (SELECT match_id, count(*) AS n FROM ev GROUP BY match_id),
nm AS (
  SELECT match_id, team_id, team_name FROM (
    SELECT match_id, team_id, team_name,
           row_number() OVER (PARTITION BY match_id, team_id ORDER BY c DESC, team_name) AS r
    FROM (SELECT match_id, team_id, team_name, count(*) AS c FROM ev
          WHERE team_id IS NOT NULL AND team_name IS NOT NULL GROUP BY match_id, team_id, team_name))
  WHERE r = 1
),
t AS (
  SELECT match_id, team_id,
         count(CASE WHEN event_type = 'Shot' THEN 1 END) AS shots,
         count(CASE WHEN event_type = 'Pass' THEN 1 END) AS passes,
         count(CASE WHEN event_type = 'Pressure' THEN 1 END) AS pressures,
         count(CASE WHEN event_type = 'Foul Committed' THEN 1 END) AS fouls,
         count(*) AS events
  FROM ev WHERE team_id IS NOT NULL GROUP BY ALL
)
SELECT t.match_id, t.team_id, nm.team_name,
       CASE WHEN t.team_id = av.home_team_id THEN av.home_score
            WHEN t.team_id = av.away_team_id THEN av.away_score END AS goals,
       t.shots, t.passes, t.pressures, t.fouls, t.events,
       ((20000 * t.events + tot.n) // (2 * tot.n)) / 100.0 AS possession_pct
FROM t LEFT JOIN nm USING (match_id, team_id) JOIN tot USING (match_id) JOIN av USING (match_id)
"""

EVENT_TYPE_CATALOG_SQL = """
WITH p AS (SELECT event_type_id, event_type, count(*) AS events FROM match_events GROUP BY ALL)
SELECT *, count(event_type) OVER (PARTITION BY event_type_id) AS names_for_id FROM p
"""

TEAM_SEASON_SUMMARY_SQL = "WITH " + CURRENT_MATCHES_SQL + ", " + CURRENT_EVENTS_SQL + """,
s AS (
  SELECT m.competition_id, m.season_id, e.team_id, count(DISTINCT e.match_id) AS matches,
         count(*) AS events,
         count(CASE WHEN e.event_type = 'Shot' THEN 1 END) AS shots,
         count(CASE WHEN e.event_type = 'Pass' THEN 1 END) AS passes,
         count(CASE WHEN e.event_type = 'Pressure' THEN 1 END) AS pressures,
         count(CASE WHEN e.event_type = 'Foul Committed' THEN 1 END) AS fouls
  FROM current_events e JOIN current_matches m USING (match_id)
  WHERE e.team_id IS NOT NULL GROUP BY ALL
)
SELECT *, events / matches AS events_per_match FROM s
"""
