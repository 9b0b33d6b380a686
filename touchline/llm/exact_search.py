"""Exact top-k search by integer inner product, one component after another."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table
from touchline.llm.vectors import best, nearest, one_per_id, usable

#: Queries whose scores are summed at once; with a block's rows, they fit a core's cache.
TOGETHER = 16
SAFE = 2.0**62
LONG = 2**63 - 1


def whole_numbers(vectors: np.ndarray, scale: float) -> np.ndarray:
    """``floor(scale * x)`` as doubles, which hold it exactly; none is infinite."""
    most = np.finfo(np.float64).max
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * scale), -most, most)


def longs(numbers: np.ndarray) -> np.ndarray:
    """Whole doubles as int64; what lies beyond ``SAFE`` is cut, and ``mend`` replaces its scores."""
    return np.clip(numbers, -SAFE, SAFE).astype(np.int64)


def mend(scores: np.ndarray, weights: np.ndarray, terms: np.ndarray) -> None:
    """Compute again, in integers of any length, each score whose sum might have left a long on the way."""
    with np.errstate(over="ignore"):
        if np.abs(weights).max(initial=0) * np.abs(terms).max(initial=0) * weights.shape[1] < SAFE:
            return
        reach = np.abs(weights) @ np.abs(terms).T
    for row, query in np.argwhere(~(reach < SAFE)):
        both = np.flatnonzero((weights[row] != 0) & (terms[query] != 0))
        exact = sum(int(x) * int(y) for x, y in zip(weights[row, both], terms[query, both], strict=True))
        scores[row, query] = max(-LONG, min(LONG, exact))


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id, rank, vec_id, score``.

    Components become ``floor(scale * x)``, and scores are exact; one beyond the
    range of a long counts as 2^63 - 1 or its negative.  Each component has a posting list of the rows where it isn't zero, and a query
    adds its weight times the list to one score for each row of a block.  A row
    with the query's own id doesn't count.  Of several queries with one id, the
    smallest vector counts.
    """
    queries = one_per_id(queries)

    def search(asked, questions, ids, vectors):
        numbers, asked_numbers = whole_numbers(vectors, scale), whole_numbers(questions, scale)
        weights, terms = longs(numbers), longs(asked_numbers)
        lists = [np.flatnonzero(x) for x in weights.T]
        # A list of over a quarter of the rows is kept as a whole column, whose zeros add nothing.
        weights = [np.ascontiguousarray(x) if 4 * len(some) > len(ids) else x[some] for x, some in zip(weights.T, lists, strict=True)]
        products = np.empty((TOGETHER, len(ids)), np.int64)
        out = []
        for start in range(0, len(asked), TOGETHER):
            some = terms[start:start + TOGETHER]
            scores = np.zeros((len(some), len(ids)), np.int64)
            for term in np.flatnonzero(some.any(0)):
                if len(weights[term]) == len(ids):
                    scores += np.multiply(some[:, term, None], weights[term], out=products[:len(some)])
                else:
                    scores[:, lists[term]] += some[:, term, None] * weights[term]
            mend(scores.T, numbers, asked_numbers[start:start + TOGETHER])
            for query, score in zip(asked[start:start + TOGETHER], scores, strict=True):
                others = np.flatnonzero(ids != query)
                top = others[best(score[others], k)]
                out.append((np.full(len(top), query), ids[top], score[top]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    return nearest(rows, queries, rows.count(), queries.count(), k, search, "long")


def top_scores(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The highest integer scores of each vector whose id is divisible by ``every``."""
    rows = usable(table(spark, root, "embeddings"))
    return top_products(rows, rows.where(F.col("id") % every == 0), k)
