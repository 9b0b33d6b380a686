"""Schema enforcement, rejected rows and feed checks.

Spark file sources ignore ``NOT NULL``; :func:`split_rejects` applies the
declared required fields so a bad row lands in the rejected-rows table instead
of the silver table.  Accepted plus rejected rows always equal the input rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import jsonvalues as J


GIVEN = "given"


def breaks_schema(table: str, extra_bad: Column | None = None) -> Column:
    """True when a required field of ``table`` is NULL (or ``extra_bad`` holds)."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.REQUIRED[table]])
    return missing if extra_bad is None else (missing | F.coalesce(extra_bad, F.lit(False)))


def split_rejects(rows: DataFrame, table: str, bad: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of ``table``; both keep the table's columns.

    Rejected rows also keep ``given``, if there, the text of values that didn't convert.
    """
    cols = schemas.columns(schemas.SILVER[table])
    flag = breaks_schema(table, bad)
    return rows.filter(~flag).select(*cols), rows.filter(flag).select(*cols, *(x for x in rows.columns if x == GIVEN))


def rejected_rows(rejected: DataFrame, table: str) -> DataFrame:
    """Rejected rows as JSON text (every column, nulls written) with their table.

    A value that didn't convert appears as the text that came.
    """
    cols = [F.col(c) for c in schemas.columns(schemas.SILVER[table])]
    if GIVEN in rejected.columns:
        plain = lambda f: F.col(f.name).cast("string" if f.dataType.typeName() == "date" else f.dataType)
        cols = [F.coalesce(F.col(GIVEN)[f.name].cast("variant"), plain(f).cast("variant")).alias(f.name) for f in schemas.SILVER[table].fields]
    return rejected.select(
        J.to_json_keep_nulls(F.struct(*cols)).alias("failed_row_data"),
        F.lit(table).alias("destination_table"))


def rejects_union(*parts: DataFrame) -> DataFrame:
    """Merge rejected-row outputs, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), parts)


FEED_KEYS = ("competition_id", "season_id", "competition_name")


def feed_contract_check(records: DataFrame, expected: tuple[str, ...] = FEED_KEYS) -> DataFrame:
    """Per expected key: records read and records lacking it.

    ``records`` has one VARIANT column ``r`` per element.  A key present with
    a JSON null counts as present; a non-object lacks every key.
    """
    r = F.col("r")
    aggs = []
    for key in expected:
        present = J.is_object(r) & J.get(r, "$." + _json_key(key)).isNotNull()
        aggs.append(F.count_if(~present).alias(key))
    totals = records.agg(F.count(F.lit(1)).alias("n_records"), *aggs)
    stack = ", ".join(f"'{k}', `{k}`" for k in expected)
    return totals.selectExpr(f"stack({len(expected)}, {stack}) as (expected_key, n_missing)",
                             "n_records").select("expected_key", "n_records", "n_missing")


def _json_key(key: str) -> str:
    return '["' + key.replace('"', '\\"') + '"]' if not key.isidentifier() else key


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows and NULL counts of every column of one table, in one pass."""
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return totals.selectExpr(
        f"'{table_name}' as table_name",
        f"stack({len(cols)}, {stack}) as (column_name, nulls)", "__rows as rows"
    ).select("table_name", "column_name", "rows", "nulls",
             F.when(F.col("rows") == 0, F.lit(0.0))
              .otherwise(F.col("nulls") / F.col("rows")).alias("null_share"))
