"""Remove byte strings that an earlier document already holds.

Each string of the full length is served by a string of half the length inside
it, which ``windows.anchors`` picks by the smallest hash.  Those are counted once
over the corpus.  Only around the ones that repeat are the full strings compared,
by 64-bit hashes, since equality is all that the removal needs.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.repeats import repeated_spans, replaced, with_spans
from touchline.llm.tables import table
from touchline.llm.windows import byte_symbols


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (BINARY), ``n_removed`` and ``n_spans``.

    Each byte is removed that lies in a string of ``length`` bytes which also
    starts in a document with a smaller id.  Strings are judged on the input.
    A null text counts as empty.  Rows with the same id don't remove each
    other's text, and rows without an id come last.  Input columns stay, but
    for those named like a result.
    """
    spans = repeated_spans(docs, byte_symbols, length, (length + 1) // 2, False, id_column, text_column)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for body, found in zip(text, spans, strict=True):
            if found is None or not len(found):
                out.append((body, 0, 0))
                continue
            pieces, at, runs = [], 0, 0
            end = -1
            for x in sorted((x["begin"], x["end"]) for x in found):
                if x[0] > end:
                    pieces.append(body[at:x[0]])
                    runs += 1
                end = at = max(end, x[1])
            kept = b"".join([*pieces, body[at:]])
            out.append((kept, len(body) - len(kept), runs))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    text = F.encode(F.coalesce(F.col("row")[text_column].cast("string"), F.lit("")), "utf-8")
    return replaced(with_spans(docs, spans, id_column, text_column), cut(text, F.col("spans")))


def byte_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    found = remove_repeated_bytes(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
