"""What changed between snapshots: validity of match rows, and corrections of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import jsonvalues as J
from touchline.operators.event_reports import team_counts, team_match_columns


def match_versions(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions of match rows with ``valid_from`` and ``valid_to``, and conflicting rows.

    A version is a run of successive snapshots of a match that agree in all but
    their date.  It holds until the day before ``valid_to``; the last one has none.
    A match with different rows on one date has no versions: its rows are conflicts.
    """
    columns = [x for x in matches.columns if x != "ingestion_date"]
    rows = matches.distinct()
    unclear = rows.groupBy("match_id", "ingestion_date").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("match_id").distinct()
    # Exact repeats are gone, so a match has at most one row a day here.
    days = Window.partitionBy("match_id").orderBy("ingestion_date")
    values = F.struct(*columns)
    opened = rows.join(unclear, "match_id", "left_anti").withColumn("before", F.lag(values).over(days)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    versions = opened.withColumn("valid_to", F.lead("ingestion_date").over(days))
    return (versions.select(*columns, F.col("ingestion_date").alias("valid_from"), "valid_to"),
            rows.join(unclear, "match_id", "left_semi").select(*matches.columns))


def team_stats_history(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Every state of the team statistics with ``valid_from`` and ``valid_to``.

    The rows valid on a day are ``all_team_match_stats`` of the snapshots up to
    that day.  Each event snapshot is counted once; what follows works on a row
    per team and day on which a match got a snapshot.
    """
    rows = matches.distinct()
    single = rows.groupBy("match_id", "ingestion_date").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("match_id", "ingestion_date")
    found = rows.join(single, ["match_id", "ingestion_date"], "left_semi").where("match_status = 'available'").select(
        "match_id", F.col("ingestion_date").alias("match_date"), "home_team_id", "away_team_id", "home_score", "away_score")
    counts = team_counts(events.distinct(), "match_id", "ingestion_date").withColumnRenamed("ingestion_date", "events_date")

    dates = lambda table, name: table.groupBy("match_id", "ingestion_date").agg(F.lit(True).alias(name))
    by_day = Window.partitionBy("match_id").orderBy("ingestion_date")
    newest = lambda name: F.last(F.when(F.col(name), F.col("ingestion_date")), ignorenulls=True).over(by_day)
    days = dates(matches, "has_match").join(dates(events, "has_events"), ["match_id", "ingestion_date"], "full").select(
        "match_id", F.col("ingestion_date").alias("day"), F.lead("ingestion_date").over(by_day).alias("next_day"),
        F.row_number().over(by_day).alias("place"), newest("has_match").alias("match_date"), newest("has_events").alias("events_date"))

    states = days.join(found, ["match_id", "match_date"]).join(counts, ["match_id", "events_date"]).select(
        *team_match_columns(), "day", "next_day", "place")
    columns = [x for x in states.columns if x not in ("day", "next_day", "place")]
    by_team = Window.partitionBy("match_id", "team_id").orderBy("place")
    values = F.struct(*columns)
    goes_on = (F.lag("place").over(by_team) == F.col("place") - 1) & F.lag(values).over(by_team).eqNullSafe(values)
    runs = states.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("opens").over(by_team))
    return runs.groupBy(*columns, "run").agg(
        F.min("day").alias("valid_from"), F.max_by("next_day", "place").alias("valid_to")).drop("run")


def event_changes(events: DataFrame) -> DataFrame:
    """Events added, removed, changed and unchanged by each snapshot of a match but its first.

    An event's content is the set of its distinct rows in the snapshot, whatever
    files they came from.
    """
    key = ["match_id", "ingestion_date", "event_id"]
    row = J.to_json_keep_nulls(F.struct(*[x for x in events.columns if x not in (*key, "metadata_file_path")]))
    contents = events.select(*key, F.sha2(row, 256).alias("row")).groupBy(*key).agg(
        F.sort_array(F.collect_set("row")).alias("content")).checkpoint()
    order = Window.partitionBy("match_id").orderBy("ingestion_date")
    snapshots = contents.select("match_id", "ingestion_date").distinct().withColumn(
        "previous_date", F.lag("ingestion_date").over(order)).where("previous_date IS NOT NULL")
    new = contents.join(snapshots, ["match_id", "ingestion_date"]).select(*key, F.col("content").alias("new"))
    earlier = contents.withColumnRenamed("ingestion_date", "previous_date").join(snapshots, ["match_id", "previous_date"]).select(
        *key, F.col("content").alias("old"))
    old, here = F.col("old"), F.col("new")
    counts = new.join(earlier, key, "full").groupBy("match_id", "ingestion_date").agg(
        F.count_if(old.isNull()).alias("added"), F.count_if(here.isNull()).alias("removed"),
        F.count_if(old != here).alias("changed"), F.count_if(old == here).alias("unchanged"))
    return snapshots.join(counts, ["match_id", "ingestion_date"]).select(
        "match_id", "ingestion_date", "previous_date", "added", "removed", "changed", "unchanged")
