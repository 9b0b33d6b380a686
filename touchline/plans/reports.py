"""Reports over the silver tables, each a function of ``(spark, root)``.

Reports that speak of "current" rows use the newest snapshot of each match:
current events drop older snapshots and rerun copies; the current match row
is the newest one when it is unambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import event_reports as ER
from touchline.operators import history as H
from touchline.operators import match_reports as MR
from touchline.operators import player_reports as PR
from touchline.operators import sequences as SEQ
from touchline.operators import snapshots as S
from touchline.operators import squad_sheets as SQ
from touchline.plans.common import feed
from touchline.plans.loading import SQUAD_RUN_DATE


def _current(spark: SparkSession, root: str):
    t = feed(spark, root)
    return t, S.current_matches(t.matches()), S.current_events(t.events())


# --- event reports -----------------------------------------------------------

def pitch_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current events per team, type and 20 x 20 pitch zone."""
    return ER.pitch_zone_counts(S.current_events(feed(spark, root).events()))


def play_pattern_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each play pattern among a team's current events."""
    return ER.play_pattern_mix(S.current_events(feed(spark, root).events()))


def minute_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events, passes, shots and pressures per match, team and fifteen-minute window."""
    return ER.minute_activity(S.current_events(feed(spark, root).events()))


def pressing_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Opponent passes allowed per defensive action, for two-team matches."""
    return ER.pressing_ratio(S.current_events(feed(spark, root).events()))


def shot_distance_bands(spark: SparkSession, root: str) -> DataFrame:
    """Shots per team by distance band from the goal centre, with mean distance."""
    return ER.shot_distance_bands(S.current_events(feed(spark, root).events()))


def attacking_third_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each team's passes made beyond x = 80, per match."""
    return ER.attacking_third_share(S.current_events(feed(spark, root).events()))


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Events, shots and passes per team in the first and second half."""
    return ER.period_comparison(S.current_events(feed(spark, root).events()))


def all_team_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """Team statistics for every available match from current snapshots."""
    _, matches, events = _current(spark, root)
    return ER.all_team_match_stats(matches, events)


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Team totals per competition season from current snapshots."""
    _, matches, events = _current(spark, root)
    return ER.team_season_summary(matches, events)


def event_type_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Event type ids with their names, counts and number of names per id."""
    return ER.event_type_catalog(feed(spark, root).events())


# --- order reports -----------------------------------------------------------

def possession_chains(spark: SparkSession, root: str) -> DataFrame:
    """One row per possession: team, length, duration, opening pattern, shot flag."""
    return SEQ.possession_chains(S.current_events(feed(spark, root).events()))


def pass_links(spark: SparkSession, root: str) -> DataFrame:
    """Passer to next team-mate to act, counted per match and team."""
    return SEQ.pass_links(S.current_events(feed(spark, root).events()))


def event_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one event type follows another within a possession."""
    return SEQ.event_transitions(S.current_events(feed(spark, root).events()))


def pass_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of each player in the team's passing network per match."""
    return SEQ.pass_network_rank(SEQ.pass_links(S.current_events(feed(spark, root).events())))


def phase_of_play_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each current event labelled with its phase of play."""
    return SEQ.phase_of_play_labels(S.current_events(feed(spark, root).events()))


# --- results reports ---------------------------------------------------------

def league_table(spark: SparkSession, root: str) -> DataFrame:
    """Standings per competition season with shared ranks."""
    return MR.league_table(S.current_matches(feed(spark, root).matches()))


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Home wins, draws, away wins and goals per competition season."""
    return MR.home_advantage(S.current_matches(feed(spark, root).matches()))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record between every pair of teams that have met."""
    return MR.head_to_head(S.current_matches(feed(spark, root).matches()))


def team_rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Each team's points from its previous five played matches."""
    return MR.team_rolling_form(S.current_matches(feed(spark, root).matches()))


def score_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose recorded score changed between snapshots."""
    return MR.score_corrections(feed(spark, root).matches())


def formation_usage(spark: SparkSession, root: str) -> DataFrame:
    """Matches and results per team and starting formation."""
    t = feed(spark, root)
    return MR.formation_usage(S.current_matches(t.matches()), S.current_lineups(t.lineups()))


def referee_summary(spark: SparkSession, root: str) -> DataFrame:
    """Matches, goals per scored match and fouls per match of each referee."""
    _, matches, events = _current(spark, root)
    return MR.referee_summary(matches, events)


# --- player reports ----------------------------------------------------------

def season_player_totals(spark: SparkSession, root: str) -> DataFrame:
    """Player counts totalled per competition season from current events."""
    _, matches, events = _current(spark, root)
    return PR.season_player_totals(matches, events)


def top_shooters(spark: SparkSession, root: str) -> DataFrame:
    """The ten players with most shots per competition season, ties kept."""
    _, matches, events = _current(spark, root)
    return PR.top_shooters(matches, events)


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per player: spellings, teams, matches and span of match dates."""
    t = feed(spark, root)
    return PR.player_directory(t.events(), t.lineups(), t.matches())


def lineup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Starters against players seen in events, per match and team."""
    t = feed(spark, root)
    return PR.lineup_coverage(S.current_events(t.events()), S.current_lineups(t.lineups()))


def lineup_stability(spark: SparkSession, root: str) -> DataFrame:
    """Starters changed by each team from one match to its next."""
    t = feed(spark, root)
    return PR.lineup_stability(S.current_lineups(t.lineups()), S.current_matches(t.matches()))


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Team ids spelt more than one way across matches, events and lineups."""
    t = feed(spark, root)
    return PR.team_name_variants(t.matches(), t.events(), t.lineups())


# --- bookkeeping -------------------------------------------------------------

def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots and rerun copies per match in the match and event tables."""
    t = feed(spark, root)
    return H.snapshot_history(t.matches(), t.events())


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Match snapshots whose event rows were stored more than once."""
    return H.duplicate_event_rows(feed(spark, root).events())


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Matches with events but no match row, and available matches without events."""
    t = feed(spark, root)
    return H.orphan_events(t.matches(), t.events())


def event_index_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per match snapshot, gaps and repeats in the event indexes."""
    return H.event_index_gaps(feed(spark, root).events())


def silver_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and null counts of every column of the four silver tables."""
    t = feed(spark, root)
    return H.silver_null_profile({
        "competition_seasons": t.competitions(), "match_records": t.matches(),
        "match_events": t.events(), "starting_lineups": t.lineups()})


def competition_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Newest unambiguous row of each competition season, with its first date."""
    return S.competition_catalog(feed(spark, root).competitions())


# --- squad sheets ------------------------------------------------------------

def _squad_rows(spark: SparkSession, root: str):
    parsed = SQ.parse_squad_sheets(feed(spark, root).squad_sheets())
    return parsed, SQ.squad_rows(parsed, F.lit(SQUAD_RUN_DATE))


def multi_position_players(spark: SparkSession, root: str) -> DataFrame:
    """Players with more than one position in a match, from squad sheets."""
    _, rows = _squad_rows(spark, root)
    return PR.multi_position_players(rows.drop("start_reason"))


def squad_sheet_vs_lineup(spark: SparkSession, root: str) -> DataFrame:
    """Starters named by the squad sheets (failed sheets give none) against lineups."""
    parsed, _ = _squad_rows(spark, root)
    good = parsed.filter(F.col("reason").isNull())
    starters = SQ.squad_rows(good, F.lit(SQUAD_RUN_DATE)).filter(F.col("start_reason") == "Starting XI")
    return PR.squad_sheet_vs_lineup(starters, S.current_lineups(feed(spark, root).lineups()))
