"""Shots with their details, and the threat of each pitch zone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import jsonvalues as J
from touchline.operators import event_files as EF
from touchline.operators import quality as Q

COLUMNS, ROWS = 12, 8
ACTIONS = ("Pass", "Carry", "Dribble", "Shot")
#: Details that only a shot's element in the file holds.
SHOT_DETAILS = {
    "outcome": lambda e: _text(J.get(e, "$.shot.outcome.name")),
    "body_part": lambda e: _text(J.get(e, "$.shot.body_part.name")),
    "end_location_x": lambda e: _end(e, 0),
    "end_location_y": lambda e: _end(e, 1),
}


def _text(value):
    return F.when(J.type_name(value) == "STRING", J.as_text(value))


def _end(e, i: int):
    value = F.get(J.as_array(J.get(e, "$.shot.end_location")), i)
    return F.when(~J.type_name(value).isin("STRING", "BOOLEAN"), J.as_double(value))


def detailed_events(files: DataFrame) -> DataFrame:
    """Accepted event rows of landed files, with the details of shots."""
    rows = EF.event_rows(EF.parse_event_files(EF.event_files(files)), SHOT_DETAILS)
    return rows.where(~Q.breaks_schema("events"))


def shot_events(events: DataFrame) -> DataFrame:
    """Rows of type ``Shot`` with outcome, body part and end location."""
    return events.where(F.col("event_type") == "Shot").select(*schemas.columns(schemas.SHOTS))


def ball_actions(events: DataFrame) -> DataFrame:
    """Actions on the ball and what follows: ``match_id, player_id, zone, next, goal``.

    ``next`` is the zone of the possession's next action; null after a shot and
    after the last action.
    """
    cell = lambda x, most: F.least(F.greatest(F.floor(F.col(x) / 10), F.lit(0)), F.lit(most - 1))
    actions = events.where(F.col("event_type").isin(*ACTIONS) & F.col("possession").isNotNull()
                           & F.col("location_x").isNotNull() & F.col("location_y").isNotNull()).distinct()
    actions = actions.withColumn("zone", (cell("location_x", COLUMNS) * ROWS + cell("location_y", ROWS)).cast("int"))
    order = Window.partitionBy("match_id", "possession").orderBy("index", "event_id", "zone", "outcome")
    shot = F.col("event_type") == "Shot"
    return actions.withColumn("following", F.lead("zone").over(order)).select(
        "match_id", "player_id", "zone", F.when(~shot, F.col("following")).alias("next"),
        F.when(shot & (F.col("outcome") == "Goal"), 1).otherwise(0).alias("goal"))


def _counted(actions: DataFrame, *keys: str) -> DataFrame:
    return actions.groupBy(*keys, "zone", "next").agg(F.count(F.lit(1)).alias("n"), F.sum("goal").alias("goals"))


def zone_steps(events: DataFrame) -> DataFrame:
    """Actions on the ball per zone and what follows: ``zone, next, n, goals``."""
    return _counted(ball_actions(events))


def _threats(steps: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Actions and threat of each of the 96 zones; the threat is 0 where there are no actions.

    A zone's threat is the mean value of its actions: 1 for a goal, the next
    zone's threat where play goes on, else 0.  The equations of all zones are
    solved together from the counted steps.
    """
    size = COLUMNS * ROWS
    moves, goals, actions = np.zeros((size, size)), np.zeros(size), np.zeros(size, np.int64)
    for row in steps.collect():
        actions[row["zone"]] += row["n"]
        goals[row["zone"]] += row["goals"]
        if row["next"] is not None:
            moves[row["zone"], row["next"]] += row["n"]
    used, threat = np.flatnonzero(actions), np.zeros(size)
    share = moves[np.ix_(used, used)] / actions[used, None]
    threat[used] = np.clip(np.linalg.solve(np.eye(len(used)) - share, goals[used] / actions[used]), 0, 1)
    return actions, threat


def zone_threat(steps: DataFrame) -> DataFrame:
    """``zone_x, zone_y, actions, threat`` of each zone with actions."""
    actions, threat = _threats(steps)
    rows = [(int(z) // ROWS, int(z) % ROWS, int(actions[z]), float(threat[z])) for z in np.flatnonzero(actions)]
    return steps.sparkSession.createDataFrame(rows, "zone_x long, zone_y long, actions long, threat double")


def player_threat(events: DataFrame) -> DataFrame:
    """How much each player's actions raise the chance of a goal.

    ``value`` sums what the actions led to, ``expected`` the threat of the zones
    that they were played from.  Actions without a player count for the zones only.
    """
    counts = _counted(ball_actions(events), "match_id", "player_id").checkpoint()
    _, threat = _threats(counts.groupBy("zone", "next").agg(F.sum("n").alias("n"), F.sum("goals").alias("goals")))
    known = F.array(*map(F.lit, threat.tolist()))
    value = F.col("goals") + F.col("n") * F.coalesce(F.get(known, F.col("next")), F.lit(0.0))
    return counts.where("player_id IS NOT NULL").groupBy("player_id").agg(
        F.count_distinct("match_id").alias("matches"), F.sum("n").alias("actions"), F.sum(value).alias("value"),
        F.sum(F.col("n") * F.get(known, F.col("zone"))).alias("expected")).withColumn("threat_added", F.col("value") - F.col("expected"))
