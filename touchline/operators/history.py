"""Snapshot and rerun bookkeeping of the append-only silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.quality import null_profile


def _distinct_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows, and distinct rows (all columns, nulls equal)."""
    per_row = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*keys).agg(F.sum("_copies").alias("rows"),
                                      F.count(F.lit(1)).alias("distinct_rows"))


def snapshot_history(matches: DataFrame, events: DataFrame) -> DataFrame:
    m = matches.groupBy("match_id").agg(
        F.count_distinct("ingestion_date").alias("match_snapshots"),
        F.count(F.lit(1)).alias("match_rows"),
        F.min("ingestion_date").alias("_m_first"), F.max("ingestion_date").alias("_m_last"))
    per_row = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))
    e = per_row.groupBy("match_id").agg(
        F.count_distinct("ingestion_date").alias("event_snapshots"),
        F.sum("_copies").alias("event_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("rerun_copies"),
        F.min("ingestion_date").alias("_e_first"), F.max("ingestion_date").alias("_e_last"))
    both = m.join(e, "match_id", "full")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "match_id",
        F.coalesce("match_snapshots", zero).alias("match_snapshots"),
        F.coalesce("match_rows", zero).alias("match_rows"),
        F.coalesce("event_snapshots", zero).alias("event_snapshots"),
        F.coalesce("event_rows", zero).alias("event_rows"),
        F.coalesce("rerun_copies", zero).alias("rerun_copies"),
        F.least("_m_first", "_e_first").alias("first_date"),
        F.greatest("_m_last", "_e_last").alias("last_date"))


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    counts = _distinct_counts(events, ["match_id", "ingestion_date"])
    return (counts.withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))
            .filter(F.col("extra_rows") > 0))


def orphan_events(matches: DataFrame, events: DataFrame) -> DataFrame:
    event_counts = events.groupBy("match_id").agg(F.count(F.lit(1)).alias("event_rows"))
    match_ids = matches.select("match_id").distinct()
    no_row = (event_counts.join(match_ids, "match_id", "left_anti")
              .select("match_id", F.lit("no_match_row").alias("issue"), "event_rows"))
    available = matches.filter(F.col("match_status") == "available").select("match_id").distinct()
    no_events = (available.join(event_counts, "match_id", "left_anti")
                 .select("match_id", F.lit("no_events").alias("issue"),
                         F.lit(0).cast("bigint").alias("event_rows")))
    return no_row.unionByName(no_events)


def event_index_gaps(events: DataFrame) -> DataFrame:
    distinct = events.dropDuplicates()
    per = distinct.groupBy("match_id", "ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("index").alias("min_index"),
        F.max("index").alias("max_index"), F.count_distinct("index").alias("distinct_indexes"))
    return per.select(
        "*", (F.col("rows") - F.col("distinct_indexes")).alias("repeated_indexes"),
        (F.col("max_index") - F.col("min_index") + 1 - F.col("distinct_indexes")).alias("missing_indexes"))


def silver_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and null counts of every column of every given table."""
    parts = [null_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of the bookkeeping reports.
SNAPSHOT_HISTORY_SQL = """
WITH m AS (
  SELECT match_id, count(DISTINCT ingestion_date) AS ms, count(*) AS mr,
         min(ingestion_date) AS mf, max(ingestion_date) AS ml FROM match_records GROUP BY match_id
),
d AS (SELECT *, count(*) AS c FROM match_events GROUP BY ALL),
e AS (
  SELECT match_id, count(DISTINCT ingestion_date) AS es, CAST(sum(c) AS BIGINT) AS er,
         CAST(sum(c) - count(*) AS BIGINT) AS rc, min(ingestion_date) AS ef, max(ingestion_date) AS el
  FROM d GROUP BY match_id
)
SELECT coalesce(m.match_id, e.match_id) AS match_id, coalesce(ms, 0) AS match_snapshots,
       coalesce(mr, 0) AS match_rows, coalesce(es, 0) AS event_snapshots, coalesce(er, 0) AS event_rows,
       coalesce(rc, 0) AS rerun_copies, least(mf, ef) AS first_date, greatest(ml, el) AS last_date
FROM m FULL JOIN e ON m.match_id = e.match_id
"""

DUPLICATE_EVENT_ROWS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM match_events GROUP BY ALL),
g AS (SELECT match_id, ingestion_date, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows
      FROM d GROUP BY ALL)
SELECT *, rows - distinct_rows AS extra_rows FROM g WHERE rows > distinct_rows
"""

ORPHAN_EVENTS_SQL = """
SELECT match_id, 'no_match_row' AS issue, count(*) AS event_rows FROM match_events
WHERE match_id NOT IN (SELECT match_id FROM match_records) GROUP BY match_id
UNION ALL
SELECT DISTINCT match_id, 'no_events', CAST(0 AS BIGINT) FROM match_records
WHERE match_status = 'available' AND match_id NOT IN (SELECT match_id FROM match_events)
"""

EVENT_INDEX_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
g AS (SELECT match_id, ingestion_date, count(*) AS rows, min(index) AS min_index,
             max(index) AS max_index, count(DISTINCT index) AS distinct_indexes FROM d GROUP BY ALL)
SELECT *, rows - distinct_indexes AS repeated_indexes,
       max_index - min_index + 1 - distinct_indexes AS missing_indexes FROM g
"""


def _null_profile_sql() -> str:
    from touchline import schemas
    parts = []
    for table, schema in (("competition_seasons", schemas.COMPETITIONS), ("match_records", schemas.MATCHES),
                          ("match_events", schemas.EVENTS), ("starting_lineups", schemas.LINEUPS)):
        for col in schemas.columns(schema):
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                f"count(*) - count(\"{col}\") AS nulls, CASE WHEN count(*) = 0 THEN 0.0 "
                f"ELSE (count(*) - count(\"{col}\")) / count(*) END AS null_share FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): one aggregate per table and column.
SILVER_NULL_PROFILE_SQL = _null_profile_sql()
