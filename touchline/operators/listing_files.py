"""Flatten landed competition and match listings into typed rows.

A listing file is one JSON array.  As with event files, each file is parsed
once into VARIANT, the first element that stops it is found inside the file's
row, and only the elements before it are exploded.  The snapshot date comes
from the path (``ingestion_date=YYYY-MM-DD``, else 1970-01-01); ids always
come from the payload, never from the path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import jsonvalues as J
from touchline.functions import paths as P
from touchline.operators.event_files import BAD_ELEMENT, BAD_JSON, BAD_UTF8, NOT_ARRAY
from touchline.session import apply_required_conf

COMPETITION_FILE_MARKER = "/competitions/"
MATCH_FILE_MARKER = "/matches/"


def parse_array_files(files: DataFrame, element_ok: Callable[[Column], Column]) -> DataFrame:
    """``path, date_text, reason, elements`` for files holding one JSON array.

    ``elements`` keeps the elements before the first one for which
    ``element_ok`` is false; ``[]`` and ``{}`` give no elements and no error.
    """
    apply_required_conf(files.sparkSession)
    content = F.col("content")
    is_binary = dict(files.dtypes)["content"] == "binary"
    utf8_ok = F.is_valid_utf8(content) if is_binary else F.lit(True)
    text = content.cast("string")
    staged = files.select(
        "path", P.snapshot_date_or_epoch(F.col("path")).alias("date_text"),
        utf8_ok.alias("_utf8_ok"),
        F.when(utf8_ok & ~J.is_large(text), J.strict_parse(text)).alias("_root"),
        F.when(utf8_ok & J.is_large(text), J.large_array(text)).alias("_large"))
    root = F.col("_root")
    arr = F.coalesce("_large", J.as_array(root))
    items = F.when(arr.isNotNull(), arr).when(J.is_empty_object(root), F.array().cast("array<variant>"))
    with_items = staged.select("path", "date_text", "_utf8_ok", items.alias("_items"),
                               (root.isNotNull() | F.col("_large").isNotNull()).alias("_parsed"))
    items = F.col("_items")
    first_bad = F.array_position(F.transform(items, lambda e: ~element_ok(e)), True)
    reason = (F.when(~F.col("_utf8_ok"), F.lit(BAD_UTF8))
              .when(~F.col("_parsed"), F.lit(BAD_JSON))
              .when(items.isNull(), F.lit(NOT_ARRAY))
              .when(first_bad > 0, F.lit(BAD_ELEMENT)))
    kept = F.when(first_bad > 0, F.slice(items, 1, first_bad - 1)).otherwise(items)
    return with_items.select("path", "date_text", reason.alias("reason"), kept.alias("elements"))


def _explode(parsed: DataFrame) -> DataFrame:
    return parsed.select("path", "date_text",
                         F.explode(F.coalesce("elements", F.array().cast("array<variant>"))).alias("e"))


# --- competitions ----------------------------------------------------------

def _competition_ok(e: Column) -> Column:
    ok = J.is_object(e)
    for key in ("competition_id", "season_id"):
        v = J.get(e, "$." + key)
        ok = ok & (v.isNull() | J.as_int(v).isNotNull())
    return ok


def parse_competition_files(files: DataFrame) -> DataFrame:
    return parse_array_files(files, _competition_ok)


def competition_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the competitions schema; an impossible path date gives NULL."""
    e = F.col("e")

    def int_or_zero(key: str) -> Column:
        v = J.get(e, "$." + key)
        return F.when(v.isNull(), F.lit(0).cast("bigint")).otherwise(J.as_int(v)).alias(key)

    def flag(key: str) -> Column:
        v = J.get(e, "$." + key)
        return F.when(v.isNull(), F.lit(False)).otherwise(J.truthy(v)).alias(key)

    return _explode(parsed).select(
        int_or_zero("competition_id"), int_or_zero("season_id"),
        J.python_str(J.get(e, "$.competition_name"), "").alias("competition_name"),
        J.python_str(J.get(e, "$.country_name"), "").alias("country_name"),
        J.python_str(J.get(e, "$.season_name"), "").alias("season_name"),
        J.python_str(J.get(e, "$.competition_gender"), "unknown").alias("competition_gender"),
        flag("competition_youth"), flag("competition_international"),
        F.col("date_text").try_cast("date").alias("ingestion_date"))


# --- matches ---------------------------------------------------------------

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"

MATCH_INT_FIELDS = {
    "match_id": "$.match_id",
    "competition_id": "$.competition.competition_id",
    "season_id": "$.season.season_id",
    "home_team_id": "$.home_team.home_team_id",
    "away_team_id": "$.away_team.away_team_id",
    "home_score": "$.home_score",
    "away_score": "$.away_score",
    "match_week": "$.match_week",
}
MATCH_TEXT_FIELDS = {
    "competition_name": "$.competition.competition_name",
    "competition_country": "$.competition.country_name",
    "season_name": "$.season.season_name",
    "home_team_name": "$.home_team.home_team_name",
    "away_team_name": "$.away_team.away_team_name",
    "match_status": "$.match_status",
    "stadium_name": "$.stadium.name",
    "referee_name": "$.referee.name",
}


def parse_match_files(files: DataFrame) -> DataFrame:
    return parse_array_files(files, J.is_object)


def match_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the matches schema plus ``invalid_fields`` and ``given``.

    ``invalid_fields`` lists the values present that do not convert without
    loss (a non-date ``match_date``, a ``kick_off`` that is not
    ``HH:mm:ss[.fraction]``, non-integer ids or scores); such rows belong in
    the rejected-rows table.  ``given`` maps their names to the text that came.
    """
    e = F.col("e")
    bad_value = lambda bad, name, raw: F.when(bad, F.struct(F.lit(name).alias("name"), raw.alias("value")))
    cols: dict[str, Column] = {}
    invalid: list[Column] = []
    for name, path in MATCH_INT_FIELDS.items():
        value, ok = J.as_lossless_int(J.get(e, path))
        cols[name] = value
        invalid.append(bad_value(~ok, name, J.as_text(J.get(e, path))))
    for name, path in MATCH_TEXT_FIELDS.items():
        cols[name] = J.as_text(J.get(e, path))
    date_raw = J.as_text(J.get(e, "$.match_date"))
    date_val = F.when(date_raw.rlike(DATE_TEXT), date_raw.try_cast("date"))
    invalid.append(bad_value(date_raw.isNotNull() & date_val.isNull(), "match_date", date_raw))
    kick_raw = J.as_text(J.get(e, "$.kick_off"))
    kick_ok = kick_raw.rlike(CLOCK_TEXT)
    invalid.append(bad_value(kick_raw.isNotNull() & ~kick_ok, "kick_off", kick_raw))
    cols["match_date"] = date_val
    cols["kick_off"] = F.when(kick_ok, kick_raw)
    cols["ingestion_date"] = F.col("date_text").try_cast("date")
    order = ["match_id", "match_date", "kick_off", "competition_id", "competition_name",
             "competition_country", "season_id", "season_name", "home_team_id", "home_team_name",
             "away_team_id", "away_team_name", "home_score", "away_score", "match_status",
             "match_week", "stadium_name", "referee_name", "ingestion_date"]
    rows = _explode(parsed).select(
        *[cols[c].alias(c) for c in order],
        F.filter(F.array(*invalid), lambda x: x.isNotNull()).alias("_invalid"))
    return rows.select(*order, F.col("_invalid.name").alias("invalid_fields"), F.map_from_entries("_invalid").alias("given"))
