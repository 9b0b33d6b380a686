"""Dirty-JSON helpers on Spark's VARIANT type.

A typed ``from_json`` cannot tell an absent key from a null one, turns ``"7"``
into NULL and drops a whole array for one bad element.  Parsing into VARIANT
keeps every distinction the loaders need, and all of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of document 5d1f0c"


def strict_parse(text: Column) -> Column:
    """Parse a whole document; NULL if it is not exactly one JSON value.

    ``try_parse_json`` alone stops at the end of the first value and accepts
    trailing text.  Here the text is the first of two array elements, and a
    marker is the second.  Text that goes on after its value breaks the array
    or moves the marker, so it is an error.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), "$", "array<variant>")
    alone = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "string") == _END)
    return F.when(alone, F.get(pair, 0))


#: Beyond so many bytes, a document may not fit into one VARIANT value (128 MiB).
LARGE = 64 << 20
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def is_large(text: Column) -> Column:
    return F.octet_length(text) > LARGE


def large_array(text: Column) -> Column:
    """Elements of a document that is one JSON array of any size; NULL otherwise.

    Each element becomes a VARIANT of its own.  As in ``strict_parse``, a marker
    must come out last, or the array was broken or went on after its end.
    """
    ended = F.rtrim(text, F.lit(" \t\r\n"))
    body = F.concat(F.left(ended, F.length(ended) - 1), F.lit(f',"{_END}"]'))
    items = F.when(ended.endswith("]"), F.from_json(body, "array<variant>", _STRICT))
    whole = F.try_variant_get(F.element_at(items, -1), "$", "string") == _END
    return F.when(whole, F.slice(items, 1, F.size(items) - 1))


def array_items(text: Column) -> Column:
    """Elements of a document that is a JSON array, whatever its size; NULL otherwise."""
    return F.when(is_large(text), large_array(text)).otherwise(as_array(strict_parse(text)))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def get(v: Column, path: str) -> Column:
    """Sub-value at ``path``; SQL NULL when absent or a parent is not an object."""
    return F.variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True for a JSON object (of any size)."""
    return F.try_variant_get(v, "$", "struct<__probe__:variant>").isNotNull()


def is_null_value(v: Column) -> Column:
    """The key exists and holds JSON null."""
    return v.isNotNull() & F.is_variant_null(v)


def as_int(v: Column) -> Column:
    """Integer as Python's ``int()`` reads it: ``7.9`` and ``"7"`` give 7.

    Text with a fraction, other text, JSON null and out-of-range numbers give
    NULL.
    """
    return F.try_variant_get(v, "$", "bigint")


def as_lossless_int(v: Column) -> tuple[Column, Column]:
    """(value, ok): an integral number or digit text, without rounding; booleans are refused."""
    i = F.try_variant_get(v, "$", "bigint")
    d = F.try_variant_get(v, "$", "double")
    whole = i.isNotNull() & (d.isNull() | (d == i.cast("double"))) & (F.schema_of_variant(v) != "BOOLEAN")
    ok = v.isNull() | F.is_variant_null(v) | whole
    return F.when(ok, i), ok


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_text(v: Column) -> Column:
    """Strings as they are; other scalars and containers as JSON text."""
    return F.try_variant_get(v, "$", "string")


def type_name(v: Column) -> Column:
    return F.schema_of_variant(v)


def python_str(v: Column, absent: str) -> Column:
    """``str(record.get(key, absent))``: NULL values become ``'None'``."""
    return (F.when(v.isNull(), F.lit(absent))
            .when(F.is_variant_null(v), F.lit("None"))
            .otherwise(as_text(v)))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: the text ``"false"`` is true.

    NULL / JSON null, false, zero, empty text, empty arrays and empty objects
    are false.
    """
    t = type_name(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(t == "STRING", F.length(as_text(v)) > 0)
            .when(t.startswith("ARRAY"), F.size(as_array(v)) > 0)
            .when(t.startswith("OBJECT"), F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
            .otherwise(F.coalesce(as_double(v) != 0, F.lit(True))))


def is_empty_iterable(v: Column) -> Column:
    """An empty string or empty object: iterating it yields nothing."""
    t = type_name(v)
    return (((t == "STRING") & (F.length(as_text(v)) == 0))
            | (t.startswith("OBJECT") & (F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 0)))


def is_empty_object(v: Column) -> Column:
    """``{}``: a root that holds no records and is not an error."""
    return is_object(v) & (F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 0)


def as_strict_int(v: Column) -> Column:
    """An integral number (fractions truncated) or digit text; booleans are not integers."""
    return F.when(type_name(v) != "BOOLEAN", as_int(v))


def location_xy(location: Column) -> tuple[Column, Column, Column]:
    """(x, y, ok) from a ``location`` array: elements 0 and 1 as doubles.

    An absent location gives NULLs.  A JSON null, a non-array or an element
    that is not a number fails the element; further elements are ignored.
    """
    arr = as_array(location)

    def coord(i: int) -> tuple[Column, Column]:
        raw = F.get(arr, i)
        val = as_double(raw)
        ok = raw.isNull() | F.is_variant_null(raw) | val.isNotNull()
        return val, ok

    x, x_ok = coord(0)
    y, y_ok = coord(1)
    ok = location.isNull() | (arr.isNotNull() & x_ok & y_ok)
    return x, y, ok


def to_json_keep_nulls(struct_col: Column) -> Column:
    return F.to_json(struct_col, {"ignoreNullFields": "false"})
