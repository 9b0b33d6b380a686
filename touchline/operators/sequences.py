"""Event-order reports: possession chains, passing links, transitions, PageRank.

Order within a match is the event ``index``.  A match is a bounded group
(a few thousand events), so windows partitioned by ``match_id`` never gather
an unbounded group in one task, and they reuse the ``match_id`` partitioning
of the current events.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.ordered import positions
from touchline.operators.snapshots import CURRENT_EVENTS_SQL


def possession_chains(events: DataFrame) -> DataFrame:
    """One row per (match, possession) with its team, length, duration and shot flag.

    One chain of aggregates: first per (match, possession, team), then per
    (match, possession), so the current events beneath are read once.
    """
    ev = events.filter(F.col("possession").isNotNull())
    keys = ["match_id", "possession"]
    clock = F.col("minute") * 60 + F.col("second")
    per_team = ev.groupBy(*keys, "team_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("index").alias("_min"), F.max("index").alias("_max"),
        F.min(F.struct("index", "event_id", clock.alias("clock"), "play_pattern")).alias("_first"),
        F.min(F.struct((-F.col("index")).alias("neg_index"), "event_id", clock.alias("clock")))
         .alias("_last"),
        F.max(F.col("event_type") == "Shot").alias("_shot"))
    owner = F.when(F.col("team_id").isNotNull(), F.struct((-F.col("_n")).alias("n"), "team_id"))
    chains = per_team.groupBy(*keys).agg(
        F.sum("_n").alias("events"), F.min("_min").alias("first_index"),
        F.max("_max").alias("last_index"), F.min("_first").alias("_first"),
        F.min("_last").alias("_last"), F.max("_shot").alias("has_shot"),
        F.min(owner).alias("_owner"))
    return chains.select(
        *keys, F.col("_owner.team_id").alias("team_id"), "events", "first_index", "last_index",
        (F.col("_last.clock") - F.col("_first.clock")).cast("bigint").alias("duration_s"),
        F.col("_first.play_pattern").alias("play_pattern"), "has_shot")


def _index_slots(events: DataFrame) -> DataFrame:
    """Per (match, index): the next greater index of the match and what sits there.

    Slots (one row per index, with its row count and, when single, its
    columns) are numbered within their match on ordered positions
    (:func:`touchline.operators.ordered.positions`), and each slot meets its
    successor by an equi-join on ``(match, position + 1)``.  No window spans a
    whole match, so even a match holding a large share of the rows is split
    over tasks.
    """
    slots = events.groupBy("match_id", "index").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("team_id").alias("team_id"),
        F.first("player_id").alias("player_id"), F.first("possession").alias("possession"),
        F.first("event_type").alias("event_type"))
    numbered = positions(slots, "match_id", [F.col("index")])
    nxt = numbered.select(
        "match_id", (F.col("_pos") - 1).alias("_pos"), F.col("index").alias("next_index"),
        F.col("n_rows").alias("next_n_rows"), F.col("team_id").alias("next_team_id"),
        F.col("player_id").alias("next_player_id"), F.col("possession").alias("next_possession"),
        F.col("event_type").alias("next_event_type"))
    return numbered.select("match_id", "index", "_pos").join(nxt, ["match_id", "_pos"]).drop("_pos")


def _order_columns(events: DataFrame) -> DataFrame:
    """The columns the order reports read, checkpointed once for their two branches."""
    return events.select("match_id", "index", "team_id", "player_id", "possession",
                         "event_type").checkpoint()


def pass_links(events: DataFrame) -> DataFrame:
    """Passer -> next team-mate to act, counted per (match, team, from, to)."""
    events = _order_columns(events)
    passes = events.filter((F.col("event_type") == "Pass") & F.col("player_id").isNotNull()
                           & F.col("team_id").isNotNull()).select(
        "match_id", "index", "team_id", F.col("player_id").alias("from_player_id"))
    nxt = _index_slots(events).select("match_id", "index", "next_n_rows", "next_team_id",
                                      "next_player_id")
    linked = passes.join(nxt, ["match_id", "index"]).filter(
        (F.col("next_n_rows") == 1) & (F.col("next_team_id") == F.col("team_id"))
        & F.col("next_player_id").isNotNull() & (F.col("next_player_id") != F.col("from_player_id")))
    return (linked.groupBy("match_id", "team_id", "from_player_id",
                           F.col("next_player_id").alias("to_player_id"))
            .agg(F.count(F.lit(1)).alias("passes")))


def event_transitions(events: DataFrame) -> DataFrame:
    """How often one event type follows another within one possession."""
    events = _order_columns(events)
    rows = events.select("match_id", "index", "event_type", "possession")
    nxt = _index_slots(events).select("match_id", "index", "next_n_rows", "next_possession",
                                      "next_event_type")
    pairs = rows.join(nxt, ["match_id", "index"]).filter(
        (F.col("next_n_rows") == 1) & F.col("possession").isNotNull()
        & (F.col("possession") == F.col("next_possession")))
    counts = pairs.groupBy("event_type", "next_event_type").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("event_type"))
    return counts.withColumn("share", F.col("transitions") / total)


DAMPING, TOLERANCE = 0.85, 1e-10

PAGERANK_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("team_id", T.LongType()),
    T.StructField("player_id", T.LongType()), T.StructField("score", T.DoubleType())])


def _pagerank_group(links: pd.DataFrame) -> pd.DataFrame:
    """PageRank of one team's passing graph in one match (a few dozen nodes)."""
    nodes = np.unique(np.concatenate([links["from_player_id"].to_numpy(),
                                      links["to_player_id"].to_numpy()]))
    n = len(nodes)
    pos = {p: i for i, p in enumerate(nodes)}
    src = np.array([pos[p] for p in links["from_player_id"]], dtype=np.int64)
    dst = np.array([pos[p] for p in links["to_player_id"]], dtype=np.int64)
    w = links["passes"].to_numpy(dtype=np.float64)
    out_weight = np.bincount(src, weights=w, minlength=n)
    dangling = out_weight == 0
    share = w / out_weight[src]
    score = np.full(n, 1.0 / n)
    for _ in range(100_000):
        flow = np.bincount(dst, weights=score[src] * share, minlength=n)
        new = (1 - DAMPING) / n + DAMPING * (flow + score[dangling].sum() / n)
        moved = np.abs(new - score).max()
        score = new
        if moved <= TOLERANCE:
            break
    return pd.DataFrame({"match_id": links["match_id"].iloc[0], "team_id": links["team_id"].iloc[0],
                         "player_id": nodes.astype(np.int64), "score": score})


def pass_network_rank(links: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of each player in each team's passing network.

    One group per (match, team): a passing graph holds only the players of
    one side in one match, so each group is small and bounded.
    """
    return links.groupBy("match_id", "team_id").applyInPandas(_pagerank_group, PAGERANK_SCHEMA)


SET_PIECE_PATTERNS = ("From Corner", "From Free Kick", "From Throw In", "From Goal Kick",
                      "From Kick Off", "From Keeper")
TRANSITION_STARTS = ("Ball Recovery", "Interception", "Duel", "Block", "Clearance")
SET_PIECE_EVENTS, TRANSITION_SECONDS = 3, 10
# Order of events inside a possession: index, then every other column, so ties are impossible
# among distinct rows.
PHASE_ORDER = ("index", "event_id", "period", "minute", "second", "timestamp", "team_id", "team_name",
               "player_id", "player_name", "event_type", "event_type_id", "play_pattern",
               "location_x", "location_y", "metadata_file_path", "ingestion_date")


def phase_of_play_labels(events: DataFrame) -> DataFrame:
    """Label each current event with its phase of play.

    * ``set_piece``: one of the first three events of a possession that
      started from a restart (corner, free kick, throw-in, goal kick, kick-off).
    * ``transition``: within ten seconds of a possession won in open play
      (ball recovery, interception, duel, block, clearance).
    * ``attack``: open play in the final third (``x >= 80``).
    * ``build_up``: open play in the own half (``x < 60``).
    * ``progression``: open play between them.
    * ``unknown``: no possession or no location to decide on.
    """
    keys = ["match_id", "possession"]
    clock = F.col("minute") * 60 + F.col("second")
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in PHASE_ORDER])
    ev = events.select("*", clock.alias("_clock"))
    ranked = ev.select(
        "*", F.row_number().over(w).alias("_n"),
        F.first("_clock").over(w).alias("_start_clock"),
        F.first("event_type").over(w).alias("_start_type"),
        F.first("play_pattern").over(w).alias("_start_pattern"))
    since = F.col("_clock") - F.col("_start_clock")
    x = F.col("location_x")
    phase = (F.when(F.col("possession").isNull(), "unknown")
             .when(F.col("_start_pattern").isin(*SET_PIECE_PATTERNS) & (F.col("_n") <= SET_PIECE_EVENTS),
                   "set_piece")
             .when(F.col("_start_type").isin(*TRANSITION_STARTS) & (since <= TRANSITION_SECONDS),
                   "transition")
             .when(x.isNull(), "unknown")
             .when(x >= 80, "attack")
             .when(x < 60, "build_up")
             .otherwise("progression"))
    return ranked.select("match_id", "event_id", "index", "ingestion_date", "team_id",
                         "possession", "event_type", "play_pattern", phase.alias("phase"))


# Reference SQL (DuckDB) of the order reports.
POSSESSION_CHAINS_SQL = "WITH " + CURRENT_EVENTS_SQL + """,
ev AS (SELECT * FROM current_events WHERE possession IS NOT NULL),
firsts AS (
  SELECT match_id, possession, minute * 60 + second AS c, play_pattern FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY index, event_id) AS r FROM ev)
  WHERE r = 1
),
lasts AS (
  SELECT match_id, possession, minute * 60 + second AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY index DESC, event_id) AS r
    FROM ev)
  WHERE r = 1
),
owner AS (
  SELECT match_id, possession, team_id FROM (
    SELECT match_id, possession, team_id,
           row_number() OVER (PARTITION BY match_id, possession ORDER BY c DESC, team_id) AS r
    FROM (SELECT match_id, possession, team_id, count(*) AS c FROM ev
          WHERE team_id IS NOT NULL GROUP BY match_id, possession, team_id))
  WHERE r = 1
),
agg AS (
  SELECT match_id, possession, count(*) AS events, min(index) AS first_index,
         max(index) AS last_index, bool_or(event_type = 'Shot') AS has_shot
  FROM ev GROUP BY ALL
)
SELECT a.match_id, a.possession, o.team_id, a.events, a.first_index, a.last_index,
       CAST(l.c - f.c AS BIGINT) AS duration_s, f.play_pattern, a.has_shot
FROM agg a JOIN firsts f USING (match_id, possession) JOIN lasts l USING (match_id, possession)
LEFT JOIN owner o USING (match_id, possession)
"""

_SLOTS_SQL = """slots AS (
  SELECT match_id, index, count(*) AS n_rows, min(team_id) AS team_id, min(player_id) AS player_id,
         min(possession) AS possession, min(event_type) AS event_type
  FROM current_events GROUP BY ALL
),
nxt AS (
  SELECT match_id, index,
         lead(n_rows) OVER w AS next_n_rows, lead(team_id) OVER w AS next_team_id,
         lead(player_id) OVER w AS next_player_id, lead(possession) OVER w AS next_possession,
         lead(event_type) OVER w AS next_event_type
  FROM slots WINDOW w AS (PARTITION BY match_id ORDER BY index)
)"""

PASS_LINKS_SQL = "WITH " + CURRENT_EVENTS_SQL + ", " + _SLOTS_SQL + """
SELECT e.match_id, e.team_id, e.player_id AS from_player_id, n.next_player_id AS to_player_id,
       count(*) AS passes
FROM current_events e JOIN nxt n USING (match_id, index)
WHERE e.event_type = 'Pass' AND e.player_id IS NOT NULL AND e.team_id IS NOT NULL
  AND n.next_n_rows = 1 AND n.next_team_id = e.team_id AND n.next_player_id IS NOT NULL
  AND n.next_player_id <> e.player_id
GROUP BY ALL
"""

EVENT_TRANSITIONS_SQL = "WITH " + CURRENT_EVENTS_SQL + ", " + _SLOTS_SQL + """,
c AS (
  SELECT e.event_type, n.next_event_type, count(*) AS transitions
  FROM current_events e JOIN nxt n USING (match_id, index)
  WHERE n.next_n_rows = 1 AND e.possession IS NOT NULL AND e.possession = n.next_possession
  GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY event_type) AS share FROM c
"""

PHASE_OF_PLAY_LABELS_SQL = "WITH " + CURRENT_EVENTS_SQL + """,
r AS (
  SELECT *, row_number() OVER w AS n, first_value(minute * 60 + second) OVER w AS start_clock,
         first_value(event_type) OVER w AS start_type, first_value(play_pattern) OVER w AS start_pattern
  FROM current_events
  WINDOW w AS (PARTITION BY match_id, possession ORDER BY """ + ", ".join(
    f"{c} ASC NULLS FIRST" for c in PHASE_ORDER) + """)
)
SELECT match_id, event_id, index, ingestion_date, team_id, possession, event_type, play_pattern,
  CASE WHEN possession IS NULL THEN 'unknown'
       WHEN start_pattern IN ('From Corner', 'From Free Kick', 'From Throw In', 'From Goal Kick',
                              'From Kick Off', 'From Keeper') AND n <= 3 THEN 'set_piece'
       WHEN start_type IN ('Ball Recovery', 'Interception', 'Duel', 'Block', 'Clearance')
            AND minute * 60 + second - start_clock <= 10 THEN 'transition'
       WHEN location_x IS NULL THEN 'unknown'
       WHEN location_x >= 80 THEN 'attack'
       WHEN location_x < 60 THEN 'build_up'
       ELSE 'progression' END AS phase
FROM r
"""
