"""Results reports over current match rows: tables, form, head-to-head, referees.

All of them start from :func:`touchline.operators.snapshots.current_matches`
(one unambiguous newest row per match) and turn a played match into one row
per side, so home and away are handled by one code path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ordered import preceding_window, with_preceding
from touchline.operators.snapshots import (CURRENT_EVENTS_SQL, CURRENT_LINEUPS_SQL,
                                           CURRENT_MATCHES_SQL)


def played(current: DataFrame) -> DataFrame:
    return current.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def sides(matches: DataFrame) -> DataFrame:
    """One row per side of each match: team, goals for and against, points.

    Both sides come from one pass over the matches (an explode of a
    two-element array), so the current-match plan beneath runs once.
    """
    keep = ["match_id", "match_date", "competition_id", "season_id"]

    def side(team: str, gf: str, ga: str, is_home: bool):
        return F.struct(F.col(team).alias("team_id"), F.col(gf).alias("goals_for"),
                        F.col(ga).alias("goals_against"), F.lit(is_home).alias("is_home"))

    both = matches.select(*keep, F.explode(F.array(
        side("home_team_id", "home_score", "away_score", True),
        side("away_team_id", "away_score", "home_score", False))).alias("_s")).select(*keep, "_s.*")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return both.withColumn("points", F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0).cast("bigint"))


def league_table(current: DataFrame) -> DataFrame:
    """Standings per competition season with a shared rank for equal teams."""
    s = sides(played(current))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = s.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"), F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against"))
    table = (table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", 3 * F.col("won") + F.col("drawn")))
    w = Window.partitionBy("competition_id", "season_id").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    return table.withColumn("rank", F.rank().over(w).cast("bigint"))


def home_advantage(current: DataFrame) -> DataFrame:
    m = played(current)
    hs, aw = F.col("home_score"), F.col("away_score")
    return m.groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(hs > aw).alias("home_wins"),
        F.count_if(hs == aw).alias("draws"), F.count_if(hs < aw).alias("away_wins"),
        F.sum(hs).alias("home_goals"), F.sum(aw).alias("away_goals"),
    ).withColumn("home_win_share", F.col("home_wins") / F.col("matches"))


def head_to_head(current: DataFrame) -> DataFrame:
    m = played(current).filter(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                               & (F.col("home_team_id") != F.col("away_team_id")))
    home_is_a = F.col("home_team_id") < F.col("away_team_id")
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = m.select(F.least("home_team_id", "away_team_id").alias("team_a"),
                     F.greatest("home_team_id", "away_team_id").alias("team_b"),
                     a_goals.alias("a"), b_goals.alias("b"))
    a, b = F.col("a"), F.col("b")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(a > b).alias("team_a_wins"),
        F.count_if(b > a).alias("team_b_wins"), F.count_if(a == b).alias("draws"),
        F.sum(a).alias("team_a_goals"), F.sum(b).alias("team_b_goals"))


def team_rolling_form(current: DataFrame, span: int = 5) -> DataFrame:
    """Points from each team's previous ``span`` played matches, match by match.

    Runs on ordered positions per team (:mod:`touchline.operators.ordered`),
    so a team with a very long history is split over several tasks.
    """
    s = sides(played(current)).select("team_id", "match_id", "match_date", "points", "is_home")
    w = preceding_window("team_id", span)
    order = [F.col("match_date").asc_nulls_first(), F.col("match_id"), F.col("is_home")]
    out = with_preceding(s, "team_id", order, span, {
        "form_points": F.coalesce(F.sum("points").over(w), F.lit(0)).cast("bigint"),
        "form_matches": F.count("points").over(w)})
    return out.select("team_id", "match_id", "match_date", "points", "form_points", "form_matches")


def score_corrections(matches: DataFrame) -> DataFrame:
    """Matches whose recorded score changed between snapshots."""
    scored = matches.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    last = scored.groupBy("match_id").agg(F.max("ingestion_date").alias("_last"))
    on_last = scored.join(last, "match_id").withColumn("_on_last", F.col("ingestion_date") == F.col("_last"))
    pair = F.struct("home_score", "away_score")
    latest = F.when(F.col("_on_last"), pair)
    agg = on_last.groupBy("match_id").agg(
        F.count_distinct(F.col("home_score"), F.col("away_score")).alias("n_scores"),
        F.min("ingestion_date").alias("first_date"), F.max("ingestion_date").alias("last_date"),
        F.count_distinct(latest).alias("_n_latest"), F.min(latest).alias("_latest"))
    one = F.col("_n_latest") == 1
    return agg.filter(F.col("n_scores") > 1).select(
        "match_id", "n_scores", "first_date", "last_date",
        F.when(one, F.col("_latest.home_score")).alias("latest_home_score"),
        F.when(one, F.col("_latest.away_score")).alias("latest_away_score"))


def _goals_for_side(team: Column) -> tuple[Column, Column]:
    home = team == F.col("home_team_id")
    away = team == F.col("away_team_id")
    gf = F.when(home, F.col("home_score")).when(away, F.col("away_score"))
    ga = F.when(home, F.col("away_score")).when(away, F.col("home_score"))
    return gf, ga


def formation_usage(current: DataFrame, current_lineups: DataFrame) -> DataFrame:
    """Per team and formation: matches started in it and their results."""
    side_formation = current_lineups.groupBy("match_id", "team_id").agg(
        F.min("formation").alias("formation"))
    scored = played(current).select("match_id", "home_team_id", "away_team_id",
                                    "home_score", "away_score")
    joined = side_formation.join(scored, "match_id")
    gf, ga = _goals_for_side(F.col("team_id"))
    rows = joined.select("team_id", "formation", gf.alias("gf"), ga.alias("ga")) \
        .filter(F.col("gf").isNotNull())
    g, a = F.col("gf"), F.col("ga")
    return rows.groupBy("team_id", "formation").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(g > a).alias("wins"),
        F.count_if(g == a).alias("draws"), F.count_if(g < a).alias("losses"),
        F.sum(g).alias("goals_for"), F.sum(a).alias("goals_against"))


def referee_summary(current: DataFrame, current_events: DataFrame) -> DataFrame:
    """Matches, goals per scored match and fouls per match of each referee."""
    fouls = current_events.groupBy("match_id").agg(
        F.count_if(F.col("event_type") == "Foul Committed").alias("fouls"))
    m = current.filter(F.col("referee_name").isNotNull()).join(fouls, "match_id", "left")
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    agg = m.groupBy("referee_name").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(scored).alias("scored_matches"),
        F.sum(F.when(scored, F.col("home_score") + F.col("away_score"))).alias("goals"),
        F.coalesce(F.sum("fouls"), F.lit(0)).cast("bigint").alias("fouls"))
    return agg.select(
        "referee_name", "matches", "scored_matches",
        F.coalesce(F.col("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.when(F.col("scored_matches") > 0, F.col("goals") / F.col("scored_matches")).alias("avg_goals"),
        "fouls", (F.col("fouls") / F.col("matches")).alias("fouls_per_match"))


_SIDES_SQL = """played AS (
  SELECT * FROM current_matches WHERE home_score IS NOT NULL AND away_score IS NOT NULL
),
sides AS (
  SELECT match_id, match_date, competition_id, season_id, home_team_id AS team_id,
         home_score AS goals_for, away_score AS goals_against FROM played
  UNION ALL
  SELECT match_id, match_date, competition_id, season_id, away_team_id,
         away_score, home_score FROM played
),
side_points AS (
  SELECT *, CAST(CASE WHEN goals_for > goals_against THEN 3
                      WHEN goals_for = goals_against THEN 1 ELSE 0 END AS BIGINT) AS points
  FROM sides
)"""

# Reference SQL (DuckDB) of the results reports.
LEAGUE_TABLE_SQL = "WITH " + CURRENT_MATCHES_SQL + ", " + _SIDES_SQL + """,
t AS (
  SELECT competition_id, season_id, team_id, count(*) AS played,
         count(CASE WHEN goals_for > goals_against THEN 1 END) AS won,
         count(CASE WHEN goals_for = goals_against THEN 1 END) AS drawn,
         count(CASE WHEN goals_for < goals_against THEN 1 END) AS lost,
         CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM sides GROUP BY ALL
)
SELECT *, goals_for - goals_against AS goal_diff, 3 * won + drawn AS points,
       CAST(rank() OVER (PARTITION BY competition_id, season_id
                         ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                                  goals_for DESC) AS BIGINT) AS rank
FROM t
"""

HOME_ADVANTAGE_SQL = "WITH " + CURRENT_MATCHES_SQL + """
SELECT competition_id, season_id, count(*) AS matches,
       count(CASE WHEN home_score > away_score THEN 1 END) AS home_wins,
       count(CASE WHEN home_score = away_score THEN 1 END) AS draws,
       count(CASE WHEN home_score < away_score THEN 1 END) AS away_wins,
       CAST(sum(home_score) AS BIGINT) AS home_goals, CAST(sum(away_score) AS BIGINT) AS away_goals,
       count(CASE WHEN home_score > away_score THEN 1 END) / count(*) AS home_win_share
FROM current_matches WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY ALL
"""

HEAD_TO_HEAD_SQL = "WITH " + CURRENT_MATCHES_SQL + """,
p AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_score ELSE away_score END AS a,
         CASE WHEN home_team_id < away_team_id THEN away_score ELSE home_score END AS b
  FROM current_matches
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id IS NOT NULL
    AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS matches, count(CASE WHEN a > b THEN 1 END) AS team_a_wins,
       count(CASE WHEN b > a THEN 1 END) AS team_b_wins, count(CASE WHEN a = b THEN 1 END) AS draws,
       CAST(sum(a) AS BIGINT) AS team_a_goals, CAST(sum(b) AS BIGINT) AS team_b_goals
FROM p GROUP BY ALL
"""

TEAM_ROLLING_FORM_SQL = "WITH " + CURRENT_MATCHES_SQL + ", " + _SIDES_SQL + """
SELECT team_id, match_id, match_date, points,
       CAST(coalesce(sum(points) OVER w, 0) AS BIGINT) AS form_points,
       count(points) OVER w AS form_matches
FROM side_points
WINDOW w AS (PARTITION BY team_id ORDER BY match_date ASC NULLS FIRST, match_id
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

SCORE_CORRECTIONS_SQL = """
WITH s AS (
  SELECT *, max(ingestion_date) OVER (PARTITION BY match_id) AS last FROM match_records
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL
),
g AS (
  SELECT match_id, count(DISTINCT (home_score, away_score)) AS n_scores,
         min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
         count(DISTINCT CASE WHEN ingestion_date = last THEN (home_score, away_score) END) AS n_latest,
         min(CASE WHEN ingestion_date = last THEN home_score END) AS h,
         min(CASE WHEN ingestion_date = last THEN away_score END) AS a
  FROM s GROUP BY match_id
)
SELECT match_id, n_scores, first_date, last_date,
       CASE WHEN n_latest = 1 THEN h END AS latest_home_score,
       CASE WHEN n_latest = 1 THEN a END AS latest_away_score
FROM g WHERE n_scores > 1
"""

FORMATION_USAGE_SQL = "WITH " + CURRENT_MATCHES_SQL + ", " + CURRENT_LINEUPS_SQL + """,
f AS (SELECT match_id, team_id, min(formation) AS formation FROM current_lineups GROUP BY ALL),
r AS (
  SELECT f.team_id, f.formation,
         CASE WHEN f.team_id = m.home_team_id THEN m.home_score
              WHEN f.team_id = m.away_team_id THEN m.away_score END AS gf,
         CASE WHEN f.team_id = m.home_team_id THEN m.away_score
              WHEN f.team_id = m.away_team_id THEN m.home_score END AS ga
  FROM f JOIN current_matches m ON f.match_id = m.match_id
  WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL
)
SELECT team_id, formation, count(*) AS matches, count(CASE WHEN gf > ga THEN 1 END) AS wins,
       count(CASE WHEN gf = ga THEN 1 END) AS draws, count(CASE WHEN gf < ga THEN 1 END) AS losses,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM r WHERE gf IS NOT NULL GROUP BY ALL
"""

REFEREE_SUMMARY_SQL = "WITH " + CURRENT_MATCHES_SQL + ", " + CURRENT_EVENTS_SQL + """,
f AS (
  SELECT match_id, count(CASE WHEN event_type = 'Foul Committed' THEN 1 END) AS fouls
  FROM current_events GROUP BY match_id
),
g AS (
  SELECT referee_name, count(*) AS matches,
         count(CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN 1 END) AS scored_matches,
         CAST(coalesce(sum(CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL
                                THEN home_score + away_score END), 0) AS BIGINT) AS goals,
         CAST(coalesce(sum(f.fouls), 0) AS BIGINT) AS fouls
  FROM current_matches m LEFT JOIN f USING (match_id)
  WHERE referee_name IS NOT NULL GROUP BY referee_name
)
SELECT referee_name, matches, scored_matches, goals,
       CASE WHEN scored_matches > 0 THEN goals / scored_matches END AS avg_goals,
       fouls, fouls / matches AS fouls_per_match
FROM g
"""
