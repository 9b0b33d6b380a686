"""The players most alike in what they do and where on the pitch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.event_reports import pitch_zone

#: Profile fields that are multiplied at a time.
FIELDS = 4096


def player_profiles(events: DataFrame) -> DataFrame:
    """``player_id, fields, counts``: a player's events by type and pitch zone, each such field named by a number."""
    counts = events.where("player_id IS NOT NULL AND location_x IS NOT NULL AND location_y IS NOT NULL").groupBy(
        "player_id", "event_type", *pitch_zone()).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    names = ["event_type", "zone_x", "zone_y"]
    fields = counts.select(*names).distinct().withColumn("field", F.monotonically_increasing_id()).checkpoint()
    same = [F.col(f"c.{x}").eqNullSafe(F.col(f"f.{x}")) for x in names]
    pairs = counts.alias("c").join(fields.alias("f"), same).groupBy("player_id").agg(F.collect_list(F.struct("field", "n")).alias("pairs"))
    return pairs.select("player_id", F.col("pairs.field").alias("fields"), F.col("pairs.n").alias("counts"))


def _flat(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Players, and for each entry of their profiles the player's row, the field and the count."""
    fields, counts = (rows[x].combine_chunks() for x in ("fields", "counts"))
    owner = np.repeat(np.arange(len(rows)), fields.value_lengths().to_numpy())
    return rows["player_id"].to_numpy(), owner, fields.flatten().to_numpy(), counts.flatten().to_numpy().astype(float)


def similar_players(profiles: DataFrame, k: int = 10, block: int = 2000) -> DataFrame:
    """The ``k`` players with the most similar profiles, by cosine, for every player.

    Players are dealt into blocks of about ``block``, and each task compares two
    blocks.  Only the ``k`` best of a player in a block leave the task.  Players
    without a field in common are not similar.
    """
    profiles = profiles.checkpoint()
    blocks = max(1, -(-profiles.count() // block))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64("player_id"), F.lit(blocks)).cast("int")
    side = lambda mine, other: profiles.select("*", own.alias(mine), every.alias(other)).groupBy("a", "b")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        (players, *one), (others, *two) = _flat(left), _flat(right)
        products = np.zeros((len(players), len(others)))
        names = np.unique(np.concatenate((one[1], two[1])))
        for start in range(0, len(names), FIELDS):
            part = names[start:start + FIELDS]
            tables = []
            for n, (owner, field, count) in ((len(players), one), (len(others), two)):
                here = (field >= part[0]) & (field <= part[-1])
                table = np.zeros((n, len(part)))
                table[owner[here], np.searchsorted(part, field[here])] = count[here]
                tables.append(table)
            products += tables[0] @ tables[1].T
        squares = [np.bincount(owner, count**2, n) for n, (owner, _, count) in ((len(players), one), (len(others), two))]
        scores = np.minimum(products / np.sqrt(np.outer(*squares)), 1) if products.size else products
        scores[players[:, None] == others] = 0
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k] if len(others) > k else np.tile(np.arange(len(others)), (len(players), 1))
        found = np.take_along_axis(scores, best, axis=1)
        row, column = np.nonzero(found)
        return pa.table({"player_id": players[row], "similar_player_id": others[best[row, column]], "similarity": found[row, column]})

    found = side("a", "b").cogroup(side("b", "a")).applyInArrow(compare, "player_id long, similar_player_id long, similarity double")
    order = Window.partitionBy("player_id").orderBy(F.desc("similarity"), "similar_player_id")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k).select(
        "player_id", "rank", "similar_player_id", "similarity")
