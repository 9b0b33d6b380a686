"""Chances of each team to finish top of its competition season."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = ("competition_id", "season_id")


def _by_side(matches: DataFrame, home, away, *more: str) -> DataFrame:
    """A row for each team of each match, with its value from ``home`` or ``away``."""
    side = lambda team, value: F.struct(F.col(team).alias("team_id"), value.alias("value"))
    return matches.withColumn("side", F.explode(F.array(side("home_team_id", home), side("away_team_id", away)))).select(
        *SEASON, "side.team_id", "side.value", *more)


def fixtures_left(matches: DataFrame) -> DataFrame:
    """Matches without a score, counted by season and pair of teams; ``match_id`` is one of them."""
    return matches.where("home_score IS NULL OR away_score IS NULL").groupBy(*SEASON, "home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("match_id").alias("match_id"))


def _play(key: tuple, rows: pa.Table, runs: int, seed: int) -> pa.Table:
    """Play what is left of a season ``runs`` times: each team's mean share of the top."""
    numbers = [x.as_py() for x in key]
    random = np.random.default_rng([seed, zlib.crc32(repr(numbers).encode())])
    column = lambda table, name: table[name].to_numpy()
    standing = rows.filter(pc.is_null(rows["away_team_id"])).sort_by("home_team_id")
    left = rows.filter(pc.is_valid(rows["away_team_id"])).sort_by([("home_team_id", "ascending"), ("away_team_id", "ascending")])
    teams = column(standing, "home_team_id")
    points = np.repeat(column(standing, "n")[:, None], runs, axis=1)
    home, away = (np.searchsorted(teams, column(left, x)) for x in ("home_team_id", "away_team_id"))
    chances = np.stack([column(left, x) for x in ("home_win", "draw", "away_win")], axis=1)
    for i, j, n, chance in zip(home, away, column(left, "n"), chances, strict=True):
        won, drawn, lost = random.multinomial(n, chance / chance.sum(), runs).T
        points[i] += 3 * won + drawn
        points[j] += 3 * lost + drawn
    top = points == points.max(axis=0)
    share = (top / top.sum(axis=0)).mean(axis=1)
    return pa.table([*(pa.array([x] * len(teams), pa.int64()) for x in numbers[:2]), pa.array(teams, pa.int64()), pa.array(share, pa.float64())],
                    names=[*SEASON, "team_id", "top_chance"])


def title_odds(matches: DataFrame, left: DataFrame, forecasts: DataFrame, blocks: int = 20, runs: int = 1000, seed: int = 1) -> DataFrame:
    """Points, matches left, expected points and chance to finish top, by season and team.

    ``left`` is ``fixtures_left`` of the matches, and ``forecasts`` has the chances of
    its ``match_id``.  Seasons are played ``blocks * runs`` times, each block in a
    task of its own.  A task gets a row for each pair of teams that still meets,
    however often it does.  Teams level at the top share it equally, and null
    ids form a season of their own.
    """
    chances = left.join(forecasts.select("match_id", "home_win", "draw", "away_win"), "match_id").drop("match_id").checkpoint()
    home, away = F.col("home_score"), F.col("away_score")
    won = lambda one, two: F.when(one > two, 3).when(one == two, 1).when(one < two, 0)
    table = _by_side(matches, won(home, away), won(away, home)).groupBy(*SEASON, "team_id").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("points"), F.count_if(F.col("value").isNull()).alias("remaining")).checkpoint()
    gain = lambda win: F.col("n") * (3 * F.col(win) + F.col("draw"))
    gains = _by_side(chances, gain("home_win"), gain("away_win")).groupBy(*SEASON, "team_id").agg(F.sum("value").alias("gain"))

    standing = table.select(*SEASON, F.col("team_id").alias("home_team_id"), F.col("points").alias("n"))
    block = F.explode(F.sequence(F.lit(1), F.lit(blocks))).alias("block")
    played = chances.unionByName(standing, allowMissingColumns=True).select("*", block).groupBy(*SEASON, "block").applyInArrow(
        lambda key, rows: _play(key, rows, runs, seed), "competition_id long, season_id long, team_id long, top_chance double")
    odds = played.groupBy(*SEASON, "team_id").agg(F.avg("top_chance").alias("top_chance"))

    same = lambda other: [F.col(f"t.{x}").eqNullSafe(F.col(f"{other}.{x}")) for x in (*SEASON, "team_id")]
    rows = table.alias("t").join(gains.alias("g"), same("g"), "left").join(odds.alias("o"), same("o"), "left")
    return rows.select("t.*", (F.col("t.points") + F.coalesce("g.gain", F.lit(0.0))).alias("expected_points"), "o.top_chance")
