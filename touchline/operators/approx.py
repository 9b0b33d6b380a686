"""Approximate reports: one pass, bounded memory per group.

* distinct players: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, so the 5% bound holds with a wide margin;
* location quartiles: Greenwald-Khanna sketches (``percentile_approx``);
* heavy hitters: a frequent-items sketch (``approx_top_k``) whose error is a
  small fraction of the row count;
* sampling: a per-row Bernoulli draw from a seeded hash, reproducible and
  needing no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.player_reports import SEASON_KEYS, with_season

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
HEAVY_CUTOFF = 0.0095
SKETCH_ITEMS = 65_536
HEAVY_K = 1_000


def approx_distinct_players(current_matches: DataFrame, events: DataFrame) -> DataFrame:
    ev = with_season(events.filter(F.col("player_id").isNotNull()), current_matches)
    return ev.groupBy(*SEASON_KEYS).agg(
        F.approx_count_distinct("player_id", DISTINCT_RSD).alias("approx_players"))


def approx_location_quantiles(events: DataFrame) -> DataFrame:
    located = events.filter(F.col("location_x").isNotNull())
    q = F.percentile_approx("location_x", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return located.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_type", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def row_draw(seed: int, cols: list[Column]) -> Column:
    """A uniform draw in [0, 1) fixed by the seed and the row's values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def stratified_sample(df: DataFrame, seed: int, fraction: float, identity: list[Column]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``identity`` must tell rows apart (for a table read from files, the
    file name and row position) so that exact duplicates get their own draws.
    Every stratum is sampled at the same rate, so each event type keeps about
    ``fraction`` of its rows.
    """
    return df.filter(row_draw(seed, identity) < fraction)


def approx_top_players(events: DataFrame, share: float = HEAVY_SHARE,
                       cutoff: float = HEAVY_CUTOFF) -> DataFrame:
    """Players holding at least ``share`` of the rows, from one sketch pass.

    The sketch tracks ``SKETCH_ITEMS`` items, so an estimate is off by at most
    a few ten-thousandths of the row count; keeping estimates at or above
    ``cutoff`` of the rows returns every player above ``share`` and none far
    below it.
    """
    players = events.filter(F.col("player_id").isNotNull())
    sketch = players.agg(F.count(F.lit(1)).alias("n"),
                         F.expr(f"approx_top_k(player_id, {HEAVY_K}, {SKETCH_ITEMS})").alias("top"))
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") >= F.col("n") * cutoff).select(
        F.col("t.item").alias("player_id"), F.col("t.count").cast("bigint").alias("approx_events"))
