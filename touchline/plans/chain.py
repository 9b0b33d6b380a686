"""Multi-step jobs: merge of match snapshots, the full chain, resumable loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline import schemas
from touchline.operators import event_files as EF
from touchline.operators import gold
from touchline.operators import snapshots as S
from touchline.plans import loading as L
from touchline.operators.joins import semi_join_checked
from touchline.plans.common import feed, lasting_tables, run_store
from touchline.sources.lasting import Change, LastingTables
from touchline.sources.tables import FeedTables, TableStore

CURRENT_MATCHES, MATCH_CONFLICTS = "current_matches", "match_conflicts"


def merge_into(tables: LastingTables, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` match rows into the lasting current-matches table.

    The tables keep the current rows and, for conflicting matches, all their
    distinct newest rows; merging always starts from both, so the result does
    not depend on how the rows were split into batches or ordered.  Both
    tables change together.
    """
    change = tables.change()
    state = (change.read(CURRENT_MATCHES, schemas.MATCHES)
             .unionByName(change.read(MATCH_CONFLICTS, schemas.MATCHES)))
    merged, conflicts = S.merge_match_snapshots(state, incoming.select(*schemas.columns(schemas.MATCHES)))
    change.replace(CURRENT_MATCHES, merged)
    change.replace(MATCH_CONFLICTS, conflicts)
    change.commit()
    return tables.read(CURRENT_MATCHES, schemas.MATCHES)


def merge_match_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed's match rows into the table kept from earlier runs."""
    return merge_into(lasting_tables(spark, root, "current_matches"), feed(spark, root).matches())


class LayeredSilver:
    """Silver tables as the feed's tables plus the rows this run appended.

    The feed's tables are read-only inputs; loads append to ``delta`` and
    every read sees both, which is what appending to the silver tables means
    without copying them.
    """

    TABLES = {"competitions": ("competition_seasons", schemas.COMPETITIONS),
              "matches": ("match_records", schemas.MATCHES),
              "events": ("match_events", schemas.EVENTS),
              "lineups": ("starting_lineups", schemas.LINEUPS)}

    def __init__(self, base: FeedTables, delta: TableStore):
        self.base, self.delta = base, delta

    def read(self, name: str) -> DataFrame:
        feed_name, schema = self.TABLES[name]
        return self.base.read(feed_name, schema).unionByName(self.delta.read_or_empty(name, schema))


def bronze_to_gold_run(spark: SparkSession, root: str) -> DataFrame:
    """Load landed files into silver, then rebuild both gold tables.

    Competitions, matches and events (with lineups, dead letters and rejected
    rows) are appended; the gold team and player tables are replaced whole
    from the grown silver tables.  Returns the new gold team table.
    """
    base = feed(spark, root)
    store = run_store(spark, "bronze_to_gold_run")
    landed = base.landed_files()
    L.load_competition_files(landed, store)
    L.load_match_files(landed, store)
    L.load_event_files(landed, store)
    silver = LayeredSilver(base, store)
    matches, events, lineups = silver.read("matches"), silver.read("events"), silver.read("lineups")
    store.replace("gold_team_match_stats", gold.team_match_stats(matches, events))
    store.replace("gold_player_match_stats", gold.player_match_stats(matches, events, lineups))
    return store.read("gold_team_match_stats", schemas.GOLD_TEAM_MATCH_STATS)


# --- resumable events load ---------------------------------------------------

LOADED_FILES = "loaded_files"
PATHS = T.StructType([T.StructField("path", T.StringType())])


class ResumableEventLoad:
    """Incremental events load over a growing set of landed files.

    Each run takes the landed event files whose path is not recorded yet.  Their
    events, lineups, dead letters, rejected rows and counters become visible
    together with the record of their paths, so a run stopped at any point leaves
    nothing behind that counts, and the next one loads the same files again.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.tables = LastingTables(spark, state_root)

    def stage(self, landed: DataFrame) -> Change:
        """Load the pending files; nothing is visible before the change is committed."""
        change = self.tables.change()
        files = EF.event_files(landed)
        pending = files.select("path").join(change.read(LOADED_FILES, PATHS), "path", "left_anti")
        change.append(LOADED_FILES, pending)
        L.load_event_files(semi_join_checked(files, change.new_rows(LOADED_FILES, PATHS), "path"), change)
        return change

    def run(self, landed: DataFrame) -> DataFrame:
        self.stage(landed).commit()
        return self.table(L.EVENTS, schemas.EVENTS)

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        return self.tables.read(name, schema)


def resume_events_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the event files that earlier runs have not; returns the whole events table."""
    load = ResumableEventLoad(spark, lasting_tables(spark, root, "resumable_events").root)
    return load.run(feed(spark, root).landed_files())
