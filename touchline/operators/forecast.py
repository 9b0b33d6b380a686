"""A goal model with an attack and a defence for each team, and forecasts from it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class GoalModel:
    """``mean`` and ``home`` are logarithms, as are each team's ``attack`` and ``defence``."""

    teams: np.ndarray
    mean: float
    home: float
    attack: np.ndarray
    defence: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """``team_id, attack, defence, mean, home``; one row without a team holds the last two alone."""
        rows = [(None, None, None, self.mean, self.home)]
        rows += [(int(t), float(a), float(d), self.mean, self.home) for t, a, d in zip(self.teams, self.attack, self.defence, strict=True)]
        return spark.createDataFrame(rows, "team_id long, attack double, defence double, mean double, home double")


def pairings(matches: DataFrame) -> DataFrame:
    """Matches and goals of each pair of home and away team: all that the fit needs."""
    played = matches.where("home_score IS NOT NULL AND away_score IS NOT NULL")
    return played.groupBy("home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("home_score").alias("home_goals"), F.sum("away_score").alias("away_goals"))


def fit(pairs: pd.DataFrame, precision: float = 1e-10) -> GoalModel:
    """The penalised maximum of the Poisson likelihood, by Newton steps.

    ``pairs`` is a collected result of ``pairings``: its size depends on the number of
    teams, not of matches.  Each step is solved by conjugate gradients, which need
    sums over pairs but no matrix.
    """
    teams, index = np.unique(np.concatenate((pairs["home_team_id"], pairs["away_team_id"])), return_inverse=True)
    size = len(teams)
    first, second = index[:len(pairs)], index[len(pairs):]
    n, scored, conceded = (pairs[x].to_numpy(np.float64) for x in ("n", "home_goals", "away_goals"))

    def logs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        attack, defence = x[2:2 + size], x[2 + size:]
        return x[0] + x[1] + attack[first] - defence[second], x[0] + attack[second] - defence[first]

    def gathered(home: np.ndarray, away: np.ndarray) -> np.ndarray:
        add = lambda where, what: np.bincount(where, what, size)
        return np.concatenate(([home.sum() + away.sum(), home.sum()], add(first, home) + add(second, away), -add(second, home) - add(first, away)))

    def loss(x: np.ndarray) -> float:
        home, away = logs(x)
        return float((n * np.exp(home) - scored * home + n * np.exp(away) - conceded * away).sum() + (x[2:]**2).sum() / 2)

    x, penalty = np.zeros(2 + 2 * size), np.append([0.0, 0.0], np.ones(2 * size))
    # A side that never scores would pull its logarithm down for ever.
    if not len(pairs) or not scored.sum() or not conceded.sum():
        penalty[:2] = 1e-9
    for _ in range(100):
        home, away = (n * np.exp(y) for y in logs(x))
        slope = gathered(home - scored, away - conceded) + penalty * x
        if np.abs(slope).max() <= precision * max(1.0, n.sum()):
            break
        curve = lambda v, home=home, away=away: gathered(*(y * z for y, z in zip((home, away), logs(v), strict=True))) + penalty * v
        step, rest = np.zeros_like(x), -slope
        way, size_of_rest = rest.copy(), rest @ rest
        for _ in range(20 * len(x)):
            bent = curve(way)
            length = size_of_rest / (way @ bent)
            step += length * way
            rest -= length * bent
            now = rest @ rest
            if now <= 1e-24 * (slope @ slope):
                break
            way, size_of_rest = rest + now / size_of_rest * way, now
        here, scale = loss(x), 1.0
        while scale > 1e-6 and not loss(x + scale * step) <= here + 1e-12 * abs(here):
            scale /= 2
        x = x + scale * step
    return GoalModel(teams, float(x[0]), float(x[1]), x[2:2 + size], x[2 + size:])


def _chances(home: float, away: float) -> tuple[float, float, float]:
    """Chances of a home win, a draw and an away win for independent Poisson goals."""
    most = int(max(home, away) + 12 * np.sqrt(max(home, away)) + 40)
    goals = np.arange(most + 1)
    factorials = np.concatenate(([0.0], np.cumsum(np.log(goals[1:]))))
    one, two = (np.exp(goals * np.log(x) - x - factorials) for x in (home, away))
    fewer = lambda x: np.concatenate(([0.0], np.cumsum(x)[:-1]))
    wins = np.array([one @ fewer(two), one @ two, two @ fewer(one)])
    return tuple(wins / wins.sum())


def forecasts(matches: DataFrame, parameters: DataFrame) -> DataFrame:
    """Expected goals and chances of every match; teams without a fitted match count as average.

    ``parameters`` is a ``GoalModel.table``.
    """
    common = parameters.where("team_id IS NULL").select("mean", "home")
    side = lambda name: parameters.where("team_id IS NOT NULL").select(
        F.col("team_id").alias(f"{name}_team_id"), F.col("attack").alias(f"{name}_attack"), F.col("defence").alias(f"{name}_defence"))
    rows = matches.select("match_id", "home_team_id", "away_team_id").join(side("home"), "home_team_id", "left").join(
        side("away"), "away_team_id", "left").crossJoin(F.broadcast(common)).fillna(0.0)

    @F.pandas_udf("home_win double, draw double, away_win double")
    def chances(home: pd.Series, away: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_chances(x, y) for x, y in zip(home, away, strict=True)], columns=["home_win", "draw", "away_win"])

    rows = rows.select("match_id", F.exp(F.col("mean") + F.col("home") + F.col("home_attack") - F.col("away_defence")).alias("exp_home_goals"),
                       F.exp(F.col("mean") + F.col("away_attack") - F.col("home_defence")).alias("exp_away_goals"))
    return rows.select("*", chances("exp_home_goals", "exp_away_goals").alias("chances")).select(
        "match_id", "exp_home_goals", "exp_away_goals", "chances.*")
