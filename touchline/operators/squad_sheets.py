"""Flatten fetched squad sheets into one row per team, player and position.

A sheet is a JSON array of teams, each with a ``lineup`` of players, each
with ``positions``.  A player with no positions (empty, null or absent) gives
one ``Unused Sub`` row; a player with two positions (a tactical shift) gives
two rows.  Teams and players whose id is not an integer are skipped (0 is an
integer and is kept).

The whole sheet is handled inside its own row: nested ``transform`` calls
build the rows and the positions of everything that stops the sheet, and the
rows before the first stop are kept.  No shuffle, no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import jsonvalues as J
from touchline.operators.event_files import BAD_ELEMENT, BAD_JSON, NOT_ARRAY
from touchline.session import apply_required_conf

UNUSED_SUB = "Unused Sub"

_ROW_TYPE = ("struct<qi:int,bad:boolean,position_id:bigint,position_name:string,"
             "start_reason:string,since:string,until:string>")


def _empty(type_ddl: str) -> Column:
    return F.array().cast(f"array<{type_ddl}>")


def _position_rows(p: Column) -> Column:
    positions = J.as_array(J.get(p, "$.positions"))

    def one(q: Column, k: Column) -> Column:
        return F.struct((k + 1).alias("qi"), (~J.is_object(q)).alias("bad"),
                        J.as_strict_int(J.get(q, "$.position_id")).alias("position_id"),
                        J.as_text(J.get(q, "$.position")).alias("position_name"),
                        J.as_text(J.get(q, "$.start_reason")).alias("start_reason"),
                        J.as_text(J.get(q, "$.from")).alias("since"), J.as_text(J.get(q, "$.to")).alias("until"))

    unused = F.array(F.struct(F.lit(0).alias("qi"), F.lit(False).alias("bad"),
                              F.lit(None).cast("bigint").alias("position_id"),
                              F.lit(UNUSED_SUB).alias("position_name"),
                              *[F.lit(None).cast("string").alias(x) for x in ("start_reason", "since", "until")]))
    return F.when(F.size(positions) > 0, F.transform(positions, one)).otherwise(unused)


def _player(p: Column, j: Column) -> Column:
    pid = J.as_strict_int(J.get(p, "$.player_id"))
    is_obj = J.is_object(p)
    skip = is_obj & pid.isNull()
    raw = J.get(p, "$.positions")
    bad = ~is_obj | (~skip & J.as_array(raw).isNull() & J.truthy(raw))
    return F.struct(
        (j + 1).alias("pi"), bad.alias("bad"), pid.alias("player_id"),
        J.as_text(J.get(p, "$.player_name")).alias("player_name"),
        J.as_strict_int(J.get(p, "$.jersey_number")).alias("jersey_number"),
        F.when(~skip & ~bad, _position_rows(p)).otherwise(_empty(_ROW_TYPE)).alias("rows"))


def _team(t: Column, i: Column) -> Column:
    tid = J.as_strict_int(J.get(t, "$.team_id"))
    is_obj = J.is_object(t)
    skip = is_obj & tid.isNull()
    raw = J.get(t, "$.lineup")
    lineup = J.as_array(raw)
    bad = ~is_obj | (~skip & raw.isNotNull() & lineup.isNull() & ~J.is_empty_iterable(raw))
    formation = J.get(t, "$.formation")
    players = F.when(~skip & ~bad & lineup.isNotNull(), lineup).otherwise(F.array().cast("array<variant>"))
    return F.struct(
        (i + 1).alias("ti"), bad.alias("bad"), tid.alias("team_id"),
        J.as_text(J.get(t, "$.team_name")).alias("team_name"),
        F.when(J.truthy(formation), J.as_text(formation)).alias("formation"),
        F.transform(players, _player).alias("players"))


def _key(ti: Column, pi: Column, qi: Column) -> Column:
    return F.struct(ti.alias("ti"), pi.alias("pi"), qi.alias("qi"))


def parse_squad_sheets(sheets: DataFrame) -> DataFrame:
    """One row per sheet: ``match_id, fetched_at, reason, rows`` (rows kept)."""
    apply_required_conf(sheets.sparkSession)
    root = J.strict_parse(F.col("content"))
    staged = sheets.select("match_id", "fetched_at", root.alias("_root"))
    teams = J.as_array(F.col("_root"))
    built = staged.select("match_id", "fetched_at", "_root",
                          F.transform(teams, _team).alias("_teams"))
    t_all = F.col("_teams")

    flat_rows = F.flatten(F.transform(t_all, lambda t: F.flatten(F.transform(
        t["players"], lambda p: F.transform(p["rows"], lambda r: F.struct(
            _key(t["ti"], p["pi"], r["qi"]).alias("key"), r["bad"].alias("bad"),
            t["team_id"].alias("team_id"), t["team_name"].alias("team_name"),
            t["formation"].alias("formation"), p["player_id"].alias("player_id"),
            p["player_name"].alias("player_name"), p["jersey_number"].alias("jersey_number"),
            r["position_id"].alias("position_id"), r["position_name"].alias("position_name"),
            *[r[x].alias(x) for x in ("start_reason", "since", "until")]))))))
    zero = F.lit(0)
    team_stops = F.transform(F.filter(t_all, lambda t: t["bad"]), lambda t: _key(t["ti"], zero, zero))
    player_stops = F.flatten(F.transform(t_all, lambda t: F.transform(
        F.filter(t["players"], lambda p: p["bad"]), lambda p: _key(t["ti"], p["pi"], zero))))
    with_rows = built.select("match_id", "fetched_at", "_root", flat_rows.alias("_rows"),
                             F.concat(team_stops, player_stops).alias("_stops"))
    rows = F.col("_rows")
    stops = F.concat(F.col("_stops"),
                     F.transform(F.filter(rows, lambda r: r["bad"]), lambda r: r["key"]))
    first_stop = F.array_min(stops)
    kept = F.filter(rows, lambda r: ~r["bad"] & (first_stop.isNull() | (r["key"] < first_stop)))
    reason = (F.when(F.col("_root").isNull(), F.lit(BAD_JSON))
              .when(teams.isNull(), F.lit(NOT_ARRAY))
              .when(first_stop.isNotNull(), F.lit(BAD_ELEMENT)))
    return with_rows.select("match_id", "fetched_at", reason.alias("reason"), kept.alias("rows"))


def squad_rows(parsed: DataFrame, ingestion_date: Column) -> DataFrame:
    """Lineup-schema rows plus ``start_reason`` of each position entry."""
    exploded = parsed.select("match_id", F.explode(F.coalesce("rows", F.array())).alias("r"))
    return exploded.select(
        "match_id", "r.team_id", "r.team_name", "r.formation", "r.player_id", "r.player_name",
        "r.jersey_number", "r.position_id", "r.position_name",
        ingestion_date.cast("date").alias("ingestion_date"), "r.start_reason")


def position_times(parsed: DataFrame) -> DataFrame:
    """``match_id, player_id, since, until``: when each position was held, as clocks; none where unused."""
    rows = parsed.select("match_id", F.explode(F.coalesce("rows", F.array())).alias("r"))
    return rows.select("match_id", "r.player_id", "r.since", "r.until")


def squad_dead_letters(parsed: DataFrame, run_time: Column | None = None) -> DataFrame:
    stamp = run_time if run_time is not None else F.current_timestamp()
    return parsed.filter(F.col("reason").isNotNull()).select(
        "match_id", "reason", F.concat(F.lit("sheet stopped: "), F.col("reason")).alias("error"),
        stamp.alias("timestamp"))
