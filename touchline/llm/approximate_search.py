"""Approximate search for the largest inner products by counting collisions.

Each block of vectors keeps one sorted array for each of many projections.
A query opens a window around its own projection in every array, and a vector
collides where it lies in the window.  Windows widen until enough vectors
collide in most arrays; these are verified by their exact inner products.

Vectors get one more component that makes all norms equal, so that the nearest
vector is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table
from touchline.llm.vectors import best, nearest, one_per_id, squared_norm, usable


def projections(width: int, count: int, seed: int = 5) -> np.ndarray:
    """At least ``count`` unit directions (or ``width``, if fewer), orthogonal in sets of ``width``."""
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-count // width))]
    return np.hstack(turns)[:, :max(count, min(width, 2 * count))]


def largest_products(rows: DataFrame, queries: DataFrame, k: int = 20, arrays: int = 64, share: float = 0.08,
                     collisions: float = 0.9, start: float = 1.6, growth: float = 1.12) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id, rank, vec_id, score``.

    ``rows`` and ``queries`` have ``id`` and ``vector`` (``vectors.usable``).  Zero
    vectors take no part, nor does a row with the query's own id.  Of several
    queries with one id, the smallest vector counts.  A block's windows start at
    ``start`` standard deviations and grow by ``growth`` until ``share`` of its
    vectors collide in ``collisions`` of the arrays.
    """
    rows = rows.where(squared_norm() > 0)
    queries = one_per_id(queries.where(squared_norm() > 0))
    n_rows, longest = rows.agg(F.count(F.lit(1)), F.max(squared_norm())).first()
    n_queries = queries.count()
    norm = float(np.sqrt(longest or 1.0))

    def search(asked, questions, ids, vectors):
        rest = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(1), 0))
        lines = projections(vectors.shape[1] + 1, arrays)
        placed = np.hstack((vectors, rest[:, None])) @ lines
        order = np.argsort(placed, axis=0).T
        placed = np.sort(placed, axis=0).T
        sought = (questions * (norm / np.sqrt((questions**2).sum(1)))[:, None]) @ lines[:-1]
        unit = norm / np.sqrt(len(lines))
        wanted = min(len(ids), max(10 * k, int(share * len(ids))))
        most_missed = int((1 - collisions) * len(placed))
        widths = unit * start * growth ** np.arange(40)
        edges: dict[int, tuple[list, list]] = {}

        def collided(row: int, step: int) -> np.ndarray:
            """Vectors that the windows of one query hold in enough arrays."""
            if step not in edges:
                # One lookup an array finds the edges of all queries' windows.
                low = [x.searchsorted(c - widths[step]) for x, c in zip(placed, sought.T, strict=True)]
                high = [x.searchsorted(c + widths[step], "right") for x, c in zip(placed, sought.T, strict=True)]
                edges[step] = np.array(low).T.tolist(), np.array(high).T.tolist()
            low, high = edges[step]
            # Counting what the windows miss is less work than what they hold.
            outside = np.concatenate([y for x, a, b in zip(order, low[row], high[row], strict=True) for y in (x[:a], x[b:])])
            return np.flatnonzero(np.bincount(outside, minlength=len(ids)) <= most_missed)

        step, out = 0, []
        for row, (query, question) in enumerate(zip(asked, questions, strict=True)):
            # Wider windows only add vectors, so the search for the narrowest that do starts at the last query's.
            close = collided(row, step)
            if len(close) >= wanted:
                while step and len(fewer := collided(row, step - 1)) >= wanted:
                    close, step = fewer, step - 1
            while len(close) < wanted and step < len(widths) - 1:
                step += 1
                close = collided(row, step)
            close = close[ids[close] != query]
            scores = (vectors[close] * question).sum(1)
            top = best(scores, k)
            out.append((np.full(len(top), query), ids[close[top]], scores[top]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    return nearest(rows, queries, n_rows, n_queries, k, search, "double")


def similar_vectors(spark: SparkSession, root: str, every: int = 20, k: int = 20) -> DataFrame:
    """The nearest vectors of each vector whose id is divisible by ``every``."""
    rows = usable(table(spark, root, "embeddings"))
    return largest_products(rows, rows.where(F.col("id") % every == 0), k)
