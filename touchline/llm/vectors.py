"""Compare a set of query vectors with all vectors, block against block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, TURN = 1 << 13, 1 << 11


def usable(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows that have an id and only finite components."""
    vector = F.col(vector_column).cast("array<double>")
    rows = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return rows.where("id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")


def squared_norm(vector: str = "vector"):
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A column of number lists as rows; short lists are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
    flat = pc.list_flatten(column).to_numpy().astype(np.float64)
    width = max(width, int(sizes.max(initial=0)))
    if len(sizes) and (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, largest first; ties go to the lower position."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((chosen, -scores[chosen]))]


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def nearest(rows: DataFrame, queries: DataFrame, n_rows: int, n_queries: int, k: int, search: Search, score: str) -> DataFrame:
    """The ``k`` best of ``rows`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Rows and queries, each with ``id`` and ``vector``, are dealt into blocks of
    bounded size.  Each pair of blocks is one small task, and the best of every
    pair are merged by query.  ``search`` gets ids and vectors of the queries and
    of a block's rows, sorted by id, and returns query ids, row ids and scores.
    """
    blocks, turns = max(1, -(-n_rows // BLOCK)), max(1, -(-n_queries // TURN))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"), each(turns).alias("turn"))
    queries = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int").alias("turn"), each(blocks).alias("block"))
    kind = pa.int64() if score == "long" else pa.float64()

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if asked.num_rows and held.num_rows:
            held = held.sort_by("id")
            width = max(pc.max(pc.list_value_length(x["vector"])).as_py() for x in (asked, held))
            found = search(asked["id"].to_numpy(), matrix(asked["vector"], width), held["id"].to_numpy(), matrix(held["vector"], width))
        else:
            found = ([], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), kind), strict=True)], ["query_id", "vec_id", "score"])

    found = queries.groupBy("block", "turn").cogroup(rows.groupBy("block", "turn")).applyInArrow(
        compare, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def one_per_id(queries: DataFrame) -> DataFrame:
    """One vector for each query id; of several, the smallest."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))
