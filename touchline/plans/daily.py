"""Daily loads: each day's files go into silver tables that last, and gold follows."""

from __future__ import annotations

import datetime
from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.operators import event_files as EF
from touchline.operators import event_reports as ER
from touchline.operators import listing_files as LF
from touchline.operators import snapshots as S
from touchline.operators.joins import semi_join_checked
from touchline.plans import loading as L
from touchline.session import activate
from touchline.sources.bronze import arrival_days, read_arrivals
from touchline.sources.lasting import Change, LastingTables

GOLD, RUNS = "gold_team_match_stats", "load_runs"
#: What gold is made of: the newest match rows, and the counts of each match's current events.
NEWEST_MATCHES, NAME_COUNTS = "newest_matches", "newest_event_counts"
COUNTED = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("ingestion_date", T.DateType()), T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()), *[T.StructField(x, T.LongType()) for x in (*ER.TEAM_TYPES, "n")]])
KEY = ["match_id", "team_id"]
#: Days whose files are loaded at once.
AHEAD = 4
#: The load for each kind of file, by a part of its path.
LOADS = {LF.COMPETITION_FILE_MARKER: L.load_competition_files, LF.MATCH_FILE_MARKER: L.load_match_files, EF.EVENT_FILE_MARKER: L.load_event_files}
RUN_LOG = T.StructType([T.StructField("run_date", T.DateType())] + [
    T.StructField(x, T.LongType()) for x in ("files", "match_rows", "event_rows", "dead_letters", "gold_added", "gold_changed", "gold_removed")])


def newest_matches(change: Change) -> DataFrame:
    """All distinct match rows of each match's newest snapshot, from those kept so far and the new ones."""
    if change.stored(NEWEST_MATCHES):
        rows = change.read(NEWEST_MATCHES, schemas.MATCHES).unionByName(change.new_rows(L.MATCHES, schemas.MATCHES))
    else:
        rows = change.read(L.MATCHES, schemas.MATCHES)
    return S.newest_snapshot(rows).dropDuplicates()


def newest_counts(change: Change) -> DataFrame:
    """Counts by team name of each match's current events.

    Only new events are counted.  Stored ones are read again where a snapshot that
    is already counted gets more rows, since copies count once.
    """
    by = ["match_id", "ingestion_date"]
    if not change.stored(NAME_COUNTS):
        return ER.name_counts(S.current_events(change.read(L.EVENTS, schemas.EVENTS)), *by)
    kept, new = change.read(NAME_COUNTS, COUNTED), change.new_rows(L.EVENTS, schemas.EVENTS)
    known = kept.groupBy("match_id").agg(F.max("ingestion_date").alias("known"))
    newest = new.groupBy("match_id").agg(F.max("ingestion_date").alias("ingestion_date")).join(known, "match_id", "left")
    newest = newest.where("known IS NULL OR ingestion_date >= known").checkpoint()
    again = newest.where("ingestion_date = known")
    rows = new.join(newest, by, "left_semi")
    dates = [x[0] for x in again.select("ingestion_date").distinct().collect()]
    if dates:
        stored = change.read(L.EVENTS, schemas.EVENTS).where(F.col("ingestion_date").isin(dates))
        rows = rows.unionByName(semi_join_checked(stored, again.select(*by), by))
    counts = ER.name_counts(rows.dropDuplicates(), *by)
    return kept.join(newest, "match_id", "left_anti").unionByName(counts)


def update_gold(change: Change) -> tuple[int, int, int]:
    """Bring the gold team table in line with the silver rows that ``change`` has added.

    Tables with the newest match rows and the counts of current events last too,
    so a run's work follows its new rows and not all that is stored.  Returns how many
    keys are new, differ and are gone.
    """
    matches, counts = newest_matches(change), newest_counts(change)
    change.replace(NEWEST_MATCHES, matches)
    change.replace(NAME_COUNTS, counts)
    fresh = ER.match_stats(S.current_matches(change.read(NEWEST_MATCHES, schemas.MATCHES)),
                           ER.team_totals(change.read(NAME_COUNTS, COUNTED), "match_id"))
    old = change.read(GOLD, schemas.ALL_TEAM_MATCH_STATS)
    change.replace(GOLD, fresh)
    whole = lambda rows, name: rows.select(*KEY, F.struct(*[x for x in rows.columns if x not in KEY]).alias(name))
    both = whole(old, "old").join(whole(change.read(GOLD, schemas.ALL_TEAM_MATCH_STATS), "new"), KEY, "full")
    return tuple(both.agg(
        F.count_if(F.col("old").isNull()).alias("gold_added"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("gold_changed"),
        F.count_if(F.col("new").isNull()).alias("gold_removed")).first())


def load_day(tables: LastingTables, files: DataFrame, day: str) -> tuple[Change, list[int]]:
    """Load the files of one day into a change that is not visible yet, and count them and their rows."""
    change = tables.change(day)
    found = files.agg(F.count("path").alias("all"), *[F.count_if(F.col("path").contains(x)).alias(x) for x in LOADS]).first()
    for marker, load in LOADS.items():
        if found[marker]:
            load(files, change)
    return change, [found["all"], *(change.new_rows(table, schema).count() for table, schema in (
        (L.MATCHES, schemas.MATCHES), (L.EVENTS, schemas.EVENTS), (L.DEAD_LETTERS, schemas.DEAD_LETTERS)))]


def finish_day(change: Change, counts: list[int]) -> None:
    """Update gold, log the run and make all of the day visible at once."""
    change.catch_up()
    _, match_rows, event_rows, _ = counts
    gold = update_gold(change) if match_rows or event_rows else (0, 0, 0)
    change.append(RUNS, _log_row(change.spark, (datetime.date.fromisoformat(change.run), *counts, *gold)))
    change.commit()


def _log_row(spark: SparkSession, values: tuple) -> DataFrame:
    """One row of the log of runs."""
    return spark.range(1).select(*[F.lit(x).cast(f.dataType).alias(f.name) for x, f in zip(values, RUN_LOG.fields, strict=True)])


def run_days(spark: SparkSession, bronze: str, root: str) -> DataFrame:
    """One run for each day on which files arrived in ``bronze``, in order; returns the log of runs.

    The tables below ``root`` last.  Days that an earlier call finished are left alone.
    The files of the next few days are loaded while gold follows a day.  All tables of a
    day change together when everything is written, so a stopped run is simply repeated.
    """
    tables = LastingTables(spark, root)
    done = set(tables.state()["runs"])
    days = deque(x for x in arrival_days(spark, bronze) if x not in done)
    loads: deque[Future] = deque()
    with ThreadPoolExecutor(AHEAD, initializer=activate, initargs=(spark,)) as pool:
        while days or loads:
            while days and len(loads) < AHEAD:
                day = days.popleft()
                loads.append(pool.submit(load_day, tables, read_arrivals(spark, bronze, day), day))
            finish_day(*loads.popleft().result())
    return tables.read(RUNS, RUN_LOG)
