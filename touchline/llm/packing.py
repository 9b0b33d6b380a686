"""Pack tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table, written
from touchline.llm.tokens import encoder, pieces, tokenizer_file

GROUP = 1 << 15
#: Texts that Python gets, and turns into strings, at once.
SOME = 1000


def token_pieces(docs: DataFrame, path: str, window: int = 2048, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids, followed by ``end_id``, cut into pieces of at most ``window``.

    Returns ``doc_id, start, length, doc_tokens`` and ``ids`` (BINARY, little-endian
    unsigned 32-bit).  All pieces of a document but its last are full windows.
    A null text counts as empty, so its one piece holds the end id.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, SOME):
                part, done = batch.slice(at, SOME), 0
                for some in pieces(part.column(1).to_pylist()):
                    rows = []
                    for key, ids in zip(part.column(0)[done:done + len(some)].to_pylist(), tokens.ids(some), strict=True):
                        ids += end
                        rows += [(key, i // 4, len(x) // 4, len(ids) // 4, x) for i in range(0, len(ids), 4 * window)
                                 for x in [ids[i:i + 4 * window]]]
                    done += len(some)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.binary()], strict=True)],
                        ["doc_id", "start", "length", "doc_tokens", "ids"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each piece.

    A segment tree over remaining capacities counts the open sequences, and a
    walk down the tree finds the smallest capacity that a piece fits into.
    """
    size = 1 << int(window).bit_length()
    count = [0] * (2 * size)
    free: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def change(capacity: int, by: int) -> None:
        node = capacity + size
        while node:
            count[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        node = length + size
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node = 2 * node if count[2 * node] else 2 * node + 1
        if node > 1:
            capacity = node - size
            which = free[capacity].pop()
            change(capacity, -1)
        else:
            capacity, which = window, opened
            opened += 1
        sequence[i], offset[i] = which, window - capacity
        if capacity > length:
            free[capacity - length].append(which)
            change(capacity - length, 1)
    return sequence, offset


def packed(cut: DataFrame, window: int = 2048, group: int = GROUP) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``: where each piece lies.

    ``cut`` has a ``length`` from 1 to ``window`` for each piece.  Pieces are dealt
    evenly into groups of about ``group`` rows, and each group fills its own
    sequences, so padding stays small and no task sees more than one group.
    """
    rows = written(cut.drop("sequence_id", "offset").withColumn("dealt", F.monotonically_increasing_id()), "pieces", SOME)
    groups = max(1, -(-rows.count() // group))

    def fill(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(lengths["length"].to_numpy(), window)
        return pd.DataFrame({"dealt": lengths["dealt"], "sequence_id": (int(key[0]) << 32) + sequence, "offset": offset})

    lengths = rows.select("dealt", F.col("length").cast("long"), F.pmod(F.xxhash64("dealt"), F.lit(groups)).alias("bin"))
    places = lengths.groupBy("bin").applyInPandas(fill, "dealt long, sequence_id long, offset long")
    return rows.join(places, "dealt").drop("dealt")


def pack_documents(spark: SparkSession, root: str, path: str | None = None, window: int = 2048) -> DataFrame:
    """Where each piece of each document lies in sequences of ``window`` tokens."""
    cut = token_pieces(table(spark, root, "documents"), path or tokenizer_file("word_bpe_49k.json"), window)
    rows = cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(rows, window)
