"""Remove passages of words that already stood earlier in the corpus.

Runs of half a window's length are counted first, and only those that repeat are
extended, in one step, to whole windows and compared again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.repeats import kept_flags, repeated_spans, replaced, with_spans
from touchline.llm.tables import table
from touchline.llm.windows import word_symbols


def remove_repeated_words(docs: DataFrame, length: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (words joined by one space), ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space.  Each word is removed that lies in
    a window of ``length`` words which also starts earlier: in a document with a
    smaller id, or sooner in the same one.  Windows are judged on the input.  A
    null text has no words.  Rows with the same id count as parts of one document,
    ordered by a hash of their text, and equal rows get equal results.  Rows
    without an id come last.  Input columns stay, but for those named like a result.
    """
    spans = repeated_spans(docs, word_symbols, length, (length + 1) // 2, True, id_column, text_column)

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for body, found in zip(text, spans, strict=True):
            words = body.split()
            kept = words
            if found is not None and len(found):
                kept = [words[i] for i in np.flatnonzero(kept_flags(found, len(words)))]
            out.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    text = F.encode(F.coalesce(F.col("row")[text_column].cast("string"), F.lit("")), "utf-8")
    return replaced(with_spans(docs, spans, id_column, text_column), cut(text, F.col("spans")))


def word_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 20-word windows that stood earlier."""
    found = remove_repeated_words(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "utf-8"), 256).alias("kept_sha256"))
