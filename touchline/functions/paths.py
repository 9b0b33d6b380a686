"""Keys and snapshot dates encoded in bronze paths.

Bronze paths are ``key=value`` folders, for example
``events/competition_id=16/season_id=4/match_id=22912/ingestion_date=2024-01-01/events.json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"ingestion_date=(\d{4}-\d{2}-\d{2})"
EPOCH_DATE = "1970-01-01"

# Folder layout of each kind of landed payload: the keys its path carries.
KIND_KEYS = {
    "competitions": (),
    "matches": ("competition_id", "season_id"),
    "events": ("competition_id", "season_id", "match_id"),
}


def _digits_after(path: Column, key: str) -> Column:
    return F.nullif(F.regexp_extract(path, key + r"=(\d+)", 1), F.lit(""))


def path_id(path: Column, key: str) -> Column:
    """The integer after ``key=`` (first occurrence), NULL if absent."""
    return _digits_after(path, key).try_cast("bigint")


def path_date_text(path: Column) -> Column:
    """The ``YYYY-MM-DD`` text after ``ingestion_date=``, NULL if absent."""
    return F.nullif(F.regexp_extract(path, DATE_SHAPE, 1), F.lit(""))


def path_date(path: Column) -> Column:
    """The snapshot date of a path; NULL when absent or not a real date."""
    return path_date_text(path).try_cast("date")


def snapshot_date_or_epoch(path: Column) -> Column:
    """Path date text, else 1970-01-01; an impossible date stays as text."""
    return F.coalesce(path_date_text(path), F.lit(EPOCH_DATE))


def path_keys(path: Column) -> dict[str, Column]:
    """Ids and date of a path; ``is_valid`` when all four patterns are found.

    The date counts as found by its shape alone, as the loaders check it.
    """
    keys = {k: path_id(path, k) for k in ("competition_id", "season_id", "match_id")}
    found = [_digits_after(path, k).isNotNull() for k in keys] + [path_date_text(path).isNotNull()]
    is_valid = found[0]
    for f in found[1:]:
        is_valid = is_valid & f
    return {**keys, "ingestion_date": path_date(path), "is_valid": is_valid}


def path_kind(path: Column, root: str = "/data/bronze") -> Column:
    """``competitions``, ``matches`` or ``events`` from the folder below ``root``."""
    folder = F.regexp_extract(path, "^" + root.rstrip("/") + r"/([^/]+)/", 1)
    return F.when(folder.isin(*KIND_KEYS), folder).otherwise(F.lit("other"))


def partition_path(kind: Column | str, keys: dict[str, Column], date: Column) -> Column:
    """``<kind>/k1=v1/.../ingestion_date=D/<kind>.json`` from its keys."""
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    parts = [kind_col]
    for name, value in keys.items():
        parts.append(F.concat(F.lit(name + "="), value.cast("string")))
    parts.append(F.concat(F.lit("ingestion_date="), F.date_format(date, "yyyy-MM-dd")))
    parts.append(F.concat(kind_col, F.lit(".json")))
    return F.concat_ws("/", *parts)
