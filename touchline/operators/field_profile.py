"""Every field that the landed files hold, with types, counts and dates."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import paths as P

TYPES = ("array", "boolean", "number", "object", "string")
_KINDS = {list: 1, bool: 2, float: 4, dict: 8, str: 16}


def _refused(name: str):
    raise ValueError(f"{name} is not JSON")


def fields(content: bytes) -> dict[str, list[int]]:
    """Occurrences, nulls and a bit for each type (in the order of ``TYPES``), by field path.

    A path names a value's place below the root: ``[]`` for any element of a
    list, ``.`` and the key for a member of an object.  Content that isn't UTF-8
    JSON with an array as its root has no fields, nor has content nested too
    deeply for the JSON reader.
    """
    try:
        root = json.loads(content.decode("utf-8"), parse_int=float, parse_constant=_refused)
    except (ValueError, RecursionError):
        return {}
    if not isinstance(root, list):
        return {}
    found: dict[str, list[int]] = {}
    open_values = [("", root)]
    while open_values:
        path, value = open_values.pop()
        members = ((path + "[]", x) for x in value) if isinstance(value, list) else ((f"{path}.{k}", x) for k, x in value.items())
        for name, member in members:
            counts = found.setdefault(name, [0, 0, 0])
            counts[0] += 1
            if member is None:
                counts[1] += 1
                continue
            counts[2] |= _KINDS[type(member)]
            if isinstance(member, (list, dict)):
                open_values.append((name, member))
    return found


def field_profile(landed: DataFrame, root: str = "/data/bronze") -> DataFrame:
    """One row per kind of file and field path.

    Each file is summed up where it is read, so that only a row per file and
    field is shuffled.
    """

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, date, content in zip(*batch.columns, strict=True):
                found = fields(content.as_py())
                n = len(found)
                names = [x.encode("utf-8", "replace").decode("utf-8") for x in found]
                occurrences, nulls, types = zip(*found.values(), strict=True) if n else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind.as_py()] * n, pa.string()), pa.array([date.as_py()] * n, pa.date32()), pa.array(names, pa.string()),
                     *(pa.array(x, pa.int64()) for x in (occurrences, nulls, types))],
                    ["kind", "date", "field_path", "occurrences", "nulls", "types"])

    path = F.col("path")
    files = landed.select(P.path_kind(path, root).alias("kind"), P.path_date(path).alias("date"),
                          F.col("content").cast("binary").alias("content")).where("kind <> 'other' AND content IS NOT NULL")
    rows = files.mapInArrow(profiled, "kind string, date date, field_path string, occurrences long, nulls long, types long")
    seen = F.bit_or("types")
    types = F.array_compact(F.array(*[F.when(seen.bitwiseAND(1 << i) != 0, F.lit(x)) for i, x in enumerate(TYPES)]))
    return rows.groupBy("kind", "field_path").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("nulls").alias("nulls"), types.alias("types"),
        F.count(F.lit(1)).alias("files"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
