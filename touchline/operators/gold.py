"""Gold tables: team and player statistics of the cohort finals.

Both reports keep the bag semantics of joining append-only silver tables:
with ``j`` stored copies of a match's events and ``k`` cohort rows of the
match, every count is ``j x k`` times the single-copy count, and team rows
repeat once per cohort row.

Plan shape: the cohort filter (ten match ids) is pushed into the Parquet scan
of the events, so only the row groups of those matches are read.  Events are
counted per group first (partial aggregation before the exchange) and only
then multiplied by each match's cohort multiplicity ``k`` -- a table of at
most ten rows, the one side that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.stats import count_type, share_pct, team_goals

# The chosen finals: their competition name and match ids.
COHORT_COMPETITION = "Champions League"
COHORT_MATCH_IDS = (22912, 18235, 18236, 18237, 18240, 18241, 18242, 18243, 18244, 18245)
ATTACKING_THIRD_X = 80

TEAM_COUNTS = {"shots": "Shot", "passes": "Pass", "pressures": "Pressure", "fouls": "Foul Committed"}


def match_cohort(matches: DataFrame, competition: str = COHORT_COMPETITION,
                 match_ids: tuple[int, ...] = COHORT_MATCH_IDS) -> DataFrame:
    """Match rows of the chosen finals: competition name and id list both hold."""
    return matches.filter((F.col("competition_name") == competition)
                          & F.col("match_id").isin(*match_ids))


def cohort_multiplicity(cohort: DataFrame) -> DataFrame:
    """``match_id, k``: how many cohort rows each match has (one row per id)."""
    return cohort.groupBy("match_id").agg(F.count(F.lit(1)).alias("k"))


def cohort_events(events: DataFrame, match_ids: tuple[int, ...]) -> DataFrame:
    """Events of the cohort ids; the id filter reaches the Parquet scan."""
    return events.filter(F.col("match_id").isin(*match_ids))


def team_match_stats(matches: DataFrame, events: DataFrame,
                     competition: str = COHORT_COMPETITION,
                     match_ids: tuple[int, ...] = COHORT_MATCH_IDS) -> DataFrame:
    """Goals, shots, passes, pressures, fouls and share of event rows per team."""
    cohort = match_cohort(matches, competition, match_ids).select(
        "match_id", "match_date", "stadium_name", "home_team_id", "away_team_id",
        "home_score", "away_score")
    k = F.broadcast(cohort_multiplicity(cohort))
    counts = (cohort_events(events, match_ids)
              .groupBy("match_id", "team_id", "team_name")
              .agg(*[count_type(F.col("event_type"), t).alias(c) for c, t in TEAM_COUNTS.items()],
                   F.count(F.lit(1)).alias("total_events")))
    per_match = Window.partitionBy("match_id")
    counted = (counts.join(k, "match_id")
               .withColumn("match_events", F.sum("total_events").over(per_match)))
    rows = counted.join(cohort, "match_id")
    return rows.select(
        "match_id", "match_date", "stadium_name", "team_id", "team_name",
        team_goals(F.col("team_id"), F.col("home_team_id"), F.col("home_score"),
                   F.col("away_team_id"), F.col("away_score")).alias("goals"),
        *[(F.col(c) * F.col("k")).alias(c) for c in TEAM_COUNTS],
        share_pct(F.col("total_events"), F.col("match_events")).alias("possession_pct"))


PLAYER_COUNTS = {"shots": "Shot", "total_passes": "Pass", "pressures": "Pressure",
                 "fouls": "Foul Committed"}


def player_event_counts(events: DataFrame, k: DataFrame, match_ids: tuple[int, ...],
                        attacking_x: float = ATTACKING_THIRD_X) -> DataFrame:
    et = F.col("event_type")
    counts = (cohort_events(events, match_ids)
              .filter(F.col("player_id").isNotNull())
              .groupBy("match_id", "player_id", "player_name", "team_id", "team_name")
              .agg(*[count_type(et, t).alias(c) for c, t in PLAYER_COUNTS.items()],
                   F.count_if((et == "Pass") & (F.col("location_x") > attacking_x))
                    .alias("attacking_third_passes"),
                   count_type(et, "Dribble").alias("successful_dribbles")))
    count_cols = list(PLAYER_COUNTS) + ["attacking_third_passes", "successful_dribbles"]
    return counts.join(k, "match_id").select(
        "match_id", "player_id", "player_name", "team_id", "team_name",
        *[(F.col(c) * F.col("k")).alias(c) for c in count_cols])


def player_match_stats(matches: DataFrame, events: DataFrame, lineups: DataFrame,
                       competition: str = COHORT_COMPETITION,
                       match_ids: tuple[int, ...] = COHORT_MATCH_IDS,
                       attacking_x: float = ATTACKING_THIRD_X) -> DataFrame:
    """Six counts per player and cohort final with the lineup details.

    Every lineup row of the player (all snapshots) gives one output row; a
    player without one gets the defaults ``Unknown`` formation and
    ``Substitute / Tactical Shift`` position.
    """
    cohort = match_cohort(matches, competition, match_ids).select("match_id")
    k = F.broadcast(cohort_multiplicity(cohort))
    counts = player_event_counts(events, k, match_ids, attacking_x)
    starters = (lineups.filter(F.col("match_id").isin(*match_ids))
                .select("match_id", "player_id", "team_id", "formation", "position_name",
                        "jersey_number"))
    joined = counts.join(starters, ["match_id", "player_id", "team_id"], "left")
    return joined.select(
        "match_id", "player_id", "player_name", "team_id", "team_name", "shots", "total_passes",
        "pressures", "fouls", "attacking_third_passes", "successful_dribbles",
        F.coalesce(F.col("formation"), F.lit("Unknown")).alias("formation"),
        F.coalesce(F.col("position_name"), F.lit("Substitute / Tactical Shift")).alias("position_name"),
        F.col("jersey_number"),
        F.lit(True).alias("match_appearance"))


_COHORT_SQL = """
cohort AS (
  SELECT * FROM match_records
  WHERE competition_name = 'Champions League'
    AND match_id IN (22912, 18235, 18236, 18237, 18240, 18241, 18242, 18243, 18244, 18245)
),
multiplicity AS (SELECT match_id, count(*) AS k FROM cohort GROUP BY match_id)"""

# Reference SQL (DuckDB) for the team report: count each group once, multiply by the
# match's number of cohort rows, and emit one row per group and cohort row.
TEAM_MATCH_STATS_SQL = "WITH" + _COHORT_SQL + """,
per_team AS (
  SELECT match_id, team_id, team_name,
         count(*) FILTER (WHERE event_type = 'Shot') AS shots,
         count(*) FILTER (WHERE event_type = 'Pass') AS passes,
         count(*) FILTER (WHERE event_type = 'Pressure') AS pressures,
         count(*) FILTER (WHERE event_type = 'Foul Committed') AS fouls,
         count(*) AS n
  FROM match_events
  WHERE match_id IN (SELECT match_id FROM multiplicity)
  GROUP BY match_id, team_id, team_name
),
per_match AS (SELECT match_id, CAST(sum(n) AS BIGINT) AS total FROM per_team GROUP BY match_id)
SELECT p.match_id, c.match_date, c.stadium_name, p.team_id, p.team_name,
       CASE WHEN p.team_id = c.home_team_id THEN c.home_score
            WHEN p.team_id = c.away_team_id THEN c.away_score END AS goals,
       p.shots * m.k AS shots, p.passes * m.k AS passes, p.pressures * m.k AS pressures,
       p.fouls * m.k AS fouls,
       ((20000 * p.n + t.total) // (2 * t.total)) / 100.0 AS possession_pct
FROM per_team p
JOIN multiplicity m USING (match_id)
JOIN per_match t USING (match_id)
JOIN cohort c USING (match_id)
"""

# Reference SQL (DuckDB) for the player report: counts times the cohort multiplicity,
# then every matching lineup row (or the defaults when there is none).
PLAYER_MATCH_STATS_SQL = "WITH" + _COHORT_SQL + """,
per_player AS (
  SELECT match_id, player_id, player_name, team_id, team_name,
         count(*) FILTER (WHERE event_type = 'Shot') AS shots,
         count(*) FILTER (WHERE event_type = 'Pass') AS total_passes,
         count(*) FILTER (WHERE event_type = 'Pressure') AS pressures,
         count(*) FILTER (WHERE event_type = 'Foul Committed') AS fouls,
         count(*) FILTER (WHERE event_type = 'Pass' AND location_x > 80) AS attacking_third_passes,
         count(*) FILTER (WHERE event_type = 'Dribble') AS successful_dribbles
  FROM match_events
  WHERE player_id IS NOT NULL AND match_id IN (SELECT match_id FROM multiplicity)
  GROUP BY match_id, player_id, player_name, team_id, team_name
)
SELECT p.match_id, p.player_id, p.player_name, p.team_id, p.team_name,
       p.shots * m.k AS shots, p.total_passes * m.k AS total_passes, p.pressures * m.k AS pressures,
       p.fouls * m.k AS fouls, p.attacking_third_passes * m.k AS attacking_third_passes,
       p.successful_dribbles * m.k AS successful_dribbles,
       coalesce(s.formation, 'Unknown') AS formation,
       coalesce(s.position_name, 'Substitute / Tactical Shift') AS position_name,
       s.jersey_number, true AS match_appearance
FROM per_player p
JOIN multiplicity m USING (match_id)
LEFT JOIN starting_lineups s
  ON s.match_id = p.match_id AND s.player_id = p.player_id AND s.team_id = p.team_id
"""
