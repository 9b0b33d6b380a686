"""Histories, ratings and forecasts; each keeps the tables that it makes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import event_files as EF
from touchline.operators import export, forecast, playing_time, threat, title_odds, versions
from touchline.operators import quality as Q
from touchline.operators import similar_players as similar
from touchline.operators import snapshots as S
from touchline.operators import squad_sheets as SQ
from touchline.plans.common import feed, lasting_tables
from touchline.plans.loading import newest_event_files
from touchline.session import new_run_dir
from touchline.sources.bronze import BRONZE_ROOT, write_payloads


def _kept(spark: SparkSession, root: str, job: str, tables: dict[str, DataFrame]):
    """Replace tables of a job together."""
    store = lasting_tables(spark, root, job)
    change = store.change()
    for name, rows in tables.items():
        change.replace(name, rows)
    change.commit()
    return store


def match_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every match row with the dates on which it held."""
    history, conflicts = versions.match_versions(feed(spark, root).matches())
    store = _kept(spark, root, "match_history", {"match_versions": history, "conflicts": conflicts})
    return store.read("match_versions", schemas.MATCH_VERSIONS)


def gold_team_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past state of the team statistics, to audit or recover the figures of an earlier day."""
    tables = feed(spark, root)
    history = versions.team_stats_history(tables.matches(), tables.events())
    return _kept(spark, root, "gold_history", {"team_stats": history}).read("team_stats", schemas.TEAM_STATS_HISTORY)


def event_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each landed snapshot of a match's events added, removed and corrected."""
    files = EF.event_files(feed(spark, root).landed_files())
    accepted, _ = Q.split_rejects(EF.event_rows(EF.parse_event_files(files)), "events")
    return versions.event_changes(accepted)


def _newest_events(spark: SparkSession, root: str) -> DataFrame:
    return threat.detailed_events(newest_event_files(feed(spark, root).landed_files()))


def shot_events(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table of shots, with their details, from each match's newest file."""
    return _kept(spark, root, "shots", {"shot_events": threat.shot_events(_newest_events(spark, root))}).read("shot_events", schemas.SHOTS)


def zone_threat(spark: SparkSession, root: str) -> DataFrame:
    """The chance of a goal for a possession in each pitch zone."""
    return threat.zone_threat(threat.zone_steps(_newest_events(spark, root)))


def player_threat_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Players by how much their actions on the ball raise the chance of a goal."""
    return threat.player_threat(_newest_events(spark, root))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """For every player the ten most alike in style, to scout for replacements."""
    return similar.similar_players(similar.player_profiles(S.current_events(feed(spark, root).events())))


def player_per90_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minutes played by squad sheets, and shots, passes and pressures per 90 of them."""
    tables = feed(spark, root)
    times = SQ.position_times(SQ.parse_squad_sheets(playing_time.newest_sheets(tables.squad_sheets())))
    return playing_time.per_90(times, S.current_matches(tables.matches()), S.current_events(tables.events()))


def _goal_model(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Current matches of two known teams, and the kept parameters of a goal model fitted on them."""
    matches = S.current_matches(feed(spark, root).matches()).where(F.col("home_team_id") != F.col("away_team_id"))
    model = forecast.fit(forecast.pairings(matches).toPandas())
    store = _kept(spark, root, job, {"goal_model": model.table(spark)})
    return matches, store.read("goal_model", model.table(spark).schema)


def match_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected goals and chances of every match, from a goal model that is kept."""
    return forecast.forecasts(*_goal_model(spark, root, "forecast"))


def season_title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each team to finish top, from results so far and forecasts of the matches left."""
    matches, parameters = _goal_model(spark, root, "title_odds")
    left = title_odds.fixtures_left(matches)
    return title_odds.title_odds(matches, left, forecast.forecasts(left, parameters))


def export_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Write each match's current events and lineups into a bronze store, as the feed delivers them."""
    tables = feed(spark, root)
    documents = export.event_documents(S.current_matches(tables.matches()), S.current_events(tables.events()), S.current_lineups(tables.lineups()))
    documents = documents.checkpoint()
    store = new_run_dir(spark, "export_event_files") + "/bronze"
    write_payloads(documents.select(F.regexp_replace("path", f"^{BRONZE_ROOT}", store).alias("target_path"), F.encode("content", "utf-8").alias("content")))
    return documents
