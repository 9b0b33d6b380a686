"""Bronze-to-silver loads: competitions, matches, events and squad sheets.

Each load parses every file once.  The parse is persisted and feeds all of the
load's outputs -- silver rows, dead letters, rejected rows and counters -- and
is released when the writes are done.  Rows that break a required field go to
the rejected-rows table as JSON, so accepted plus rejected rows equal the
parsed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import paths as P
from touchline.operators import event_files as EF
from touchline.operators import listing_files as LF
from touchline.operators import quality as Q
from touchline.operators import snapshots as S
from touchline.operators import squad_sheets as SQ
from touchline.plans.common import feed, run_store
from touchline.operators.joins import semi_join_checked, spread_small_input
from touchline.sources.tables import TableStore

# Table names inside a store.
EVENTS, LINEUPS, COMPETITIONS, MATCHES = "events", "lineups", "competitions", "matches"
DEAD_LETTERS, REJECTED_ROWS, LOAD_METRICS = "dead_letters", "rejected_rows", "load_metrics"
SQUAD_LINEUPS, SQUAD_DEAD_LETTERS = "squad_lineups", "squad_dead_letters"


@dataclass
class EventOutputs:
    events: DataFrame
    lineups: DataFrame
    dead_letters: DataFrame
    rejected_rows: DataFrame
    counters: DataFrame


def event_outputs(parsed: DataFrame) -> EventOutputs:
    """All outputs of one events parse, as lazy DataFrames."""
    return _outputs(parsed, EF.event_rows(parsed), EF.lineup_rows(parsed))


def _outputs(parsed: DataFrame, events: DataFrame, lineups: DataFrame) -> EventOutputs:
    ev_ok, ev_bad = Q.split_rejects(events, EVENTS)
    lu_ok, lu_bad = Q.split_rejects(lineups, LINEUPS)
    rejects = Q.rejects_union(Q.rejected_rows(ev_bad, EVENTS), Q.rejected_rows(lu_bad, LINEUPS))
    return EventOutputs(ev_ok, lu_ok, EF.dead_letters(parsed), rejects, EF.parse_counters(parsed))


def write_event_outputs(out: EventOutputs, store: TableStore, replace: bool = False) -> None:
    write = store.replace if replace else store.append
    write(EVENTS, out.events)
    write(LINEUPS, out.lineups)
    store.append(DEAD_LETTERS, out.dead_letters)
    store.append(REJECTED_ROWS, out.rejected_rows)
    store.append(LOAD_METRICS, out.counters)


def load_event_files(files: DataFrame, store: TableStore, replace: bool = False) -> None:
    """Parse landed event files once and write events, lineups and error tables.

    The parse is persisted, and so are the flat event and lineup rows taken
    from it, so each element is read out of its VARIANT once even though the
    accepted and the rejected rows are written separately.
    """
    event_files = spread_small_input(EF.event_files(files), "path")
    parsed = EF.parse_event_files(event_files).persist(StorageLevel.MEMORY_AND_DISK)
    events = EF.event_rows(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    lineups = EF.lineup_rows(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_event_outputs(_outputs(parsed, events, lineups), store, replace)
    finally:
        for df in (lineups, events, parsed):
            df.unpersist()


def load_competition_files(files: DataFrame, store: TableStore) -> None:
    parsed = (LF.parse_competition_files(files.filter(F.col("path").contains(LF.COMPETITION_FILE_MARKER)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        ok, bad = Q.split_rejects(LF.competition_rows(parsed), COMPETITIONS)
        store.append(COMPETITIONS, ok)
        store.append(REJECTED_ROWS, Q.rejected_rows(bad, COMPETITIONS))
        store.append(DEAD_LETTERS, EF.dead_letters(parsed))
    finally:
        parsed.unpersist()


def load_match_files(files: DataFrame, store: TableStore) -> None:
    parsed = (LF.parse_match_files(files.filter(F.col("path").contains(LF.MATCH_FILE_MARKER)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rows = LF.match_rows(parsed)
        ok, bad = Q.split_rejects(rows, MATCHES, F.size("invalid_fields") > 0)
        store.append(MATCHES, ok)
        store.append(REJECTED_ROWS, Q.rejected_rows(bad, MATCHES))
        store.append(DEAD_LETTERS, EF.dead_letters(parsed))
    finally:
        parsed.unpersist()


def _events_from(store: TableStore) -> DataFrame:
    return store.read_or_empty(EVENTS, schemas.EVENTS)


# --- registered jobs -------------------------------------------------------

def load_events(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed event file; returns the event rows appended."""
    store = run_store(spark, "load_events")
    load_event_files(feed(spark, root).landed_files(), store)
    return _events_from(store)


def load_event_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed event file; returns the lineup rows appended."""
    store = run_store(spark, "load_event_lineups")
    load_event_files(feed(spark, root).landed_files(), store)
    return store.read_or_empty(LINEUPS, schemas.LINEUPS)


def file_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Events load; returns its dead letters as ``file_name, reason``."""
    store = run_store(spark, "file_dead_letters")
    load_event_files(feed(spark, root).landed_files(), store)
    return store.read_or_empty(DEAD_LETTERS, schemas.DEAD_LETTERS).select("file_name", "reason")


def rejected_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Events load; returns the event and lineup rows refused by their schema."""
    store = run_store(spark, "rejected_rows_audit")
    load_event_files(feed(spark, root).landed_files(), store)
    return store.read_or_empty(REJECTED_ROWS, schemas.REJECTED_ROWS)


def parse_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Events load; returns its counters."""
    store = run_store(spark, "parse_metrics")
    load_event_files(feed(spark, root).landed_files(), store)
    return store.read(LOAD_METRICS)


def load_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Load landed competition listings; returns the rows appended."""
    store = run_store(spark, "load_competitions")
    load_competition_files(feed(spark, root).landed_files(), store)
    return store.read_or_empty(COMPETITIONS, schemas.COMPETITIONS)


def load_matches(spark: SparkSession, root: str) -> DataFrame:
    """Load landed match listings; returns the rows appended."""
    store = run_store(spark, "load_matches")
    load_match_files(feed(spark, root).landed_files(), store)
    return store.read_or_empty(MATCHES, schemas.MATCHES)


SQUAD_RUN_DATE = "2024-03-26"


def load_squad_sheet_rows(sheets: DataFrame, store: TableStore, run_date: str) -> None:
    parsed = SQ.parse_squad_sheets(sheets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = SQ.squad_rows(parsed, F.lit(run_date)).drop("start_reason")
        store.append(SQUAD_LINEUPS, rows)
        store.append(SQUAD_DEAD_LETTERS, SQ.squad_dead_letters(parsed))
    finally:
        parsed.unpersist()


def load_squad_sheets(spark: SparkSession, root: str, run_date: str = SQUAD_RUN_DATE) -> DataFrame:
    """Flatten every fetched squad sheet; ``run_date`` stamps the rows."""
    store = run_store(spark, "load_squad_sheets")
    load_squad_sheet_rows(feed(spark, root).squad_sheets(), store, run_date)
    return store.read_or_empty(SQUAD_LINEUPS, schemas.LINEUPS)


def newest_event_files(files: DataFrame) -> DataFrame:
    """Per match, the landed event file with the greatest path date (then path).

    Only paths that pass the events path gate compete.  The choice is made on
    the ``path`` column alone, so file contents are read only for winners.
    """
    paths = EF.event_files(files).select(
        "path", P.path_id(F.col("path"), "match_id").alias("_m"),
        P.path_date(F.col("path")).alias("_d"))
    gated = paths.filter(F.col("_m").isNotNull() & (F.col("_m") != 0) & F.col("_d").isNotNull())
    newest = gated.groupBy("_m").agg(F.max(F.struct("_d", "path")).alias("_w")).select("_w.path")
    return semi_join_checked(files, newest, "path")


def reload_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild events and lineups from each match's newest snapshot file.

    The tables are overwritten, so running twice gives identical tables.
    """
    store = run_store(spark, "reload_latest_snapshots")
    load_event_files(newest_event_files(feed(spark, root).landed_files()), store, replace=True)
    return _events_from(store)


DATES_FROM, DATES_TO = "2024-02-01", "2024-02-29"


def event_files_for_dates(files: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """Landed event files whose real path date lies in ``[date_from, date_to]``."""
    d = P.path_date(F.col("path"))
    return files.filter(d.between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))


def load_events_for_dates(spark: SparkSession, root: str, date_from: str = DATES_FROM,
                          date_to: str = DATES_TO) -> DataFrame:
    """Load only event files of snapshot dates ``date_from`` to ``date_to``."""
    store = run_store(spark, "load_events_for_dates")
    files = event_files_for_dates(EF.event_files(feed(spark, root).landed_files()), date_from, date_to)
    load_event_files(files, store)
    return _events_from(store)


def current_events_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Replace each match's events with its newest snapshot, rerun copies dropped.

    Written by replacing whole ``match_id`` partitions, so rerunning on the
    output changes nothing.
    """
    store = run_store(spark, "current_events_snapshot")
    current = S.current_events(feed(spark, root).events())
    store.replace_keys(EVENTS, current, "match_id")
    return store.read(EVENTS, schemas.EVENTS)
