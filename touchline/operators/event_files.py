"""Flatten landed match event files into events, lineups and dead letters.

One pass over ``(path, content)`` rows.  Each file is parsed once into VARIANT;
the first element that would stop the file is found inside the file's own row
(``transform`` + ``array_position``), so no shuffle is needed, and only the
elements before it are exploded into rows.

Stopping rules, in element order:

* an element that is not an object;
* an ``index`` that is JSON null or not an integer (``"7"`` and ``7.9`` give 7;
  an absent index gives 0);
* a ``location`` that is JSON null, not an array, or holds a non-number;
* a ``Starting XI`` element whose ``tactics.lineup`` is truthy but not an
  array, or holds a non-object entry (entries before it still give rows).

``Starting XI`` elements become lineup rows; every other element, untyped ones
included, becomes an event row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import jsonvalues as J
from touchline.functions import paths as P
from touchline.session import apply_required_conf

LINEUP_EVENT = "Starting XI"


def _empty_variants() -> Column:
    return F.array().cast("array<variant>")

# Stable dead-letter reason codes, in the order they are checked.
BAD_PATH, BAD_UTF8, BAD_JSON, NOT_ARRAY, BAD_ELEMENT = (
    "bad_path", "bad_utf8", "bad_json", "not_array", "bad_element")

EVENT_FILE_MARKER = "/events/"


def event_files(landed: DataFrame) -> DataFrame:
    """Landed files that belong to the events feed."""
    return landed.filter(F.col("path").contains(EVENT_FILE_MARKER))


def _event_name(e: Column) -> Column:
    return J.as_text(J.get(e, "$.type.name"))


def _is_lineup(e: Column) -> Column:
    return F.coalesce(_event_name(e) == F.lit(LINEUP_EVENT), F.lit(False))


def _lineup_cut(e: Column) -> Column:
    """Position of the first lineup entry that stops the file, 0 if none."""
    raw = J.get(e, "$.tactics.lineup")
    arr = J.as_array(raw)
    first_bad_entry = F.array_position(F.transform(arr, lambda x: ~J.is_object(x)), True)
    return (F.when(arr.isNotNull(), first_bad_entry)
            .when(J.truthy(raw), F.lit(1))
            .otherwise(F.lit(0)))


def _event_ok(e: Column) -> Column:
    index = J.get(e, "$.index")
    index_ok = index.isNull() | J.as_int(index).isNotNull()
    _, _, location_ok = J.location_xy(J.get(e, "$.location"))
    return J.is_object(e) & index_ok & location_ok


def _annotate(e: Column, i: Column) -> Column:
    lineup = _is_lineup(e)
    cut = F.when(lineup, _lineup_cut(e)).otherwise(F.lit(0))
    bad = F.when(lineup, cut > 0).otherwise(~_event_ok(e))
    return F.struct(i.alias("pos"), e.alias("e"), lineup.alias("lineup"),
                    cut.alias("cut"), bad.alias("bad"))


def parse_event_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per file: path keys, dead-letter reason and kept elements.

    Input columns: ``path`` (string) and ``content`` (binary or string).
    Output: ``path, match_id, ingestion_date, reason, elements`` where
    ``elements`` holds, in order, the annotated elements before the stopping
    one plus the stopping one (whose lineup entries before the cut still count).
    """
    apply_required_conf(files.sparkSession)
    path = F.col("path")
    content = F.col("content")
    is_binary = dict(files.dtypes)["content"] == "binary"
    utf8_ok = F.is_valid_utf8(content) if is_binary else F.lit(True)
    text = content.cast("string")
    match_id = P.path_id(path, "match_id")
    date = P.path_date(path)
    gate_ok = match_id.isNotNull() & (match_id != 0) & date.isNotNull()

    parsed = files.select(
        path, *keep, match_id.alias("match_id"), date.alias("ingestion_date"),
        gate_ok.alias("_gate_ok"), utf8_ok.alias("_utf8_ok"),
        F.when(gate_ok & utf8_ok & ~J.is_large(text), J.strict_parse(text)).alias("_root"),
        F.when(gate_ok & utf8_ok & J.is_large(text), J.large_array(text)).alias("_large"))
    root = F.col("_root")
    arr = F.coalesce("_large", J.as_array(root))
    items = F.when(arr.isNotNull(), arr).when(J.is_empty_object(root), _empty_variants())
    first_bad = F.array_position(F.transform(F.col("_annotated"), lambda a: a["bad"]), True)

    staged = parsed.select(
        "path", *keep, "match_id", "ingestion_date", "_gate_ok", "_utf8_ok",
        (root.isNotNull() | F.col("_large").isNotNull()).alias("_parsed"),
        F.transform(items, _annotate).alias("_annotated"))
    reason = (F.when(~F.col("_gate_ok"), F.lit(BAD_PATH))
              .when(~F.col("_utf8_ok"), F.lit(BAD_UTF8))
              .when(~F.col("_parsed"), F.lit(BAD_JSON))
              .when(F.col("_annotated").isNull(), F.lit(NOT_ARRAY))
              .when(first_bad > 0, F.lit(BAD_ELEMENT)))
    kept = F.when(first_bad > 0, F.slice(F.col("_annotated"), 1, first_bad)).otherwise(F.col("_annotated"))
    return staged.select(
        "path", *keep, "match_id", "ingestion_date", reason.alias("reason"),
        F.when(F.col("_annotated").isNotNull(), kept).alias("elements"))


def _elements(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "path", "match_id", "ingestion_date",
        F.explode(F.coalesce(F.col("elements"), F.array())).alias("a"))


def event_rows(parsed: DataFrame, details: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Event rows (schema ``EVENTS``) emitted before the required-field check.

    ``details`` adds columns, each computed from an event's element in the file.
    """
    el = _elements(parsed).filter(~F.col("a.lineup") & ~F.col("a.bad"))
    e = F.col("a.e")
    x, y, _ = J.location_xy(J.get(e, "$.location"))
    index = J.get(e, "$.index")
    return el.select(
        F.col("match_id"),
        J.as_text(J.get(e, "$.id")).alias("event_id"),
        F.when(index.isNull(), F.lit(0).cast("bigint")).otherwise(J.as_int(index)).alias("index"),
        J.as_int(J.get(e, "$.period")).alias("period"),
        J.as_int(J.get(e, "$.minute")).alias("minute"),
        J.as_int(J.get(e, "$.second")).alias("second"),
        J.as_text(J.get(e, "$.timestamp")).alias("timestamp"),
        J.as_int(J.get(e, "$.team.id")).alias("team_id"),
        J.as_text(J.get(e, "$.team.name")).alias("team_name"),
        J.as_int(J.get(e, "$.player.id")).alias("player_id"),
        J.as_text(J.get(e, "$.player.name")).alias("player_name"),
        F.coalesce(_event_name(e), F.lit("None")).alias("event_type"),
        J.as_int(J.get(e, "$.type.id")).alias("event_type_id"),
        J.as_int(J.get(e, "$.possession")).alias("possession"),
        J.as_text(J.get(e, "$.play_pattern.name")).alias("play_pattern"),
        F.col("ingestion_date"),
        x.alias("location_x"), y.alias("location_y"),
        F.col("path").alias("metadata_file_path"),
        *[make(e).alias(name) for name, make in (details or {}).items()],
    )


def lineup_rows(parsed: DataFrame) -> DataFrame:
    """Lineup rows (schema ``LINEUPS``): one per entry of a Starting XI lineup."""
    el = _elements(parsed).filter(F.col("a.lineup"))
    e = F.col("a.e")
    entries = J.as_array(J.get(e, "$.tactics.lineup"))
    cut = F.col("a.cut")
    kept = F.when(cut > 0, F.slice(entries, 1, cut - 1)).otherwise(entries)
    flat = el.select(
        "match_id", "ingestion_date",
        J.as_int(J.get(e, "$.team.id")).alias("team_id"),
        J.as_text(J.get(e, "$.team.name")).alias("team_name"),
        J.as_text(J.get(e, "$.tactics.formation")).alias("formation"),
        F.explode(F.coalesce(kept, _empty_variants())).alias("p"))
    p = F.col("p")
    return flat.select(
        "match_id", "team_id", "team_name", "formation",
        J.as_int(J.get(p, "$.player.id")).alias("player_id"),
        J.as_text(J.get(p, "$.player.name")).alias("player_name"),
        J.as_int(J.get(p, "$.jersey_number")).alias("jersey_number"),
        J.as_int(J.get(p, "$.position.id")).alias("position_id"),
        J.as_text(J.get(p, "$.position.name")).alias("position_name"),
        "ingestion_date",
    )


def dead_letters(parsed: DataFrame, run_time: Column | None = None) -> DataFrame:
    """One row per failed file: ``file_name, reason, error, timestamp``."""
    stamp = run_time if run_time is not None else F.current_timestamp()
    return parsed.filter(F.col("reason").isNotNull()).select(
        F.col("path").alias("file_name"), F.col("reason"),
        F.concat(F.lit("file stopped: "), F.col("reason")).alias("error"),
        stamp.alias("timestamp"))


def parse_counters(parsed: DataFrame) -> DataFrame:
    """events_processed, lineups_processed, files_failed of one parse.

    Each file's counts are folded inside its own row, then summed: a plain
    aggregate, so the numbers are exact whatever the partitioning, task
    retries or speculative execution.
    """
    def lineup_entries(a: Column) -> Column:
        entries = F.size(F.coalesce(J.as_array(J.get(a["e"], "$.tactics.lineup")), _empty_variants()))
        return F.when(a["cut"] > 0, a["cut"] - 1).otherwise(entries).cast("bigint")

    elements = F.coalesce(F.col("elements"), F.array())
    zero = F.lit(0).cast("bigint")
    per_file = parsed.select(
        F.aggregate(elements, zero, lambda acc, a: acc + F.when(~a["lineup"] & ~a["bad"], 1)
                    .otherwise(0)).alias("n_events"),
        F.aggregate(elements, zero, lambda acc, a: acc + F.when(a["lineup"], lineup_entries(a))
                    .otherwise(zero)).alias("n_lineups"),
        F.col("reason").isNotNull().alias("failed"))
    return per_file.agg(
        F.coalesce(F.sum("n_events"), zero).alias("events_processed"),
        F.coalesce(F.sum("n_lineups"), zero).alias("lineups_processed"),
        F.count_if("failed").alias("files_failed"))


EVENT_COLUMNS = schemas.columns(schemas.EVENTS)
LINEUP_COLUMNS = schemas.columns(schemas.LINEUPS)
