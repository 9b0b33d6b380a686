"""Vector searches against brute force, on small made-up vectors with odd rows."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import approximate_search, exact_search
from touchline.llm.approximate_search import largest_products
from touchline.llm.exact_search import top_products
from touchline.llm.vectors import usable

ODD = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf"), 1.0]), (1004, [0.0] * 8), (None, [1.0] * 8), (1005, [0.5, -0.5])]


def made_up() -> list[tuple]:
    vectors = np.random.default_rng(8).normal(size=(300, 8)).round(2).tolist()
    return [*enumerate(vectors), (500, vectors[0]), (501, vectors[0])]


def best(rows, query, k, lift):
    vectors = {i: np.pad(np.array(v), (0, 8 - len(v))) for i, v in rows}
    scores = sorted((-(lift(v) * lift(vectors[query])).sum(), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def test_exact_scores_and_ties(spark):
    rows = usable(spark.createDataFrame(made_up() + ODD, "vec_id long, embedding array<double>"))
    got: dict = {}
    for r in sorted(top_products(rows, rows.where("id % 50 = 0")).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    usable_rows = [*made_up(), ODD[4], ODD[6]]
    assert got == {i: best(usable_rows, i, 5, lambda v: np.floor(v * 256)) for i, _ in usable_rows if i % 50 == 0}


def test_lists_with_few_zeros_are_added_as_whole_columns(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "nearest", lambda *found: found[5])
    numbers = np.random.default_rng(7).integers(-9, 10, (40, 4))
    numbers[0], numbers[5:, 2], numbers[:, 3] = 0, 0, 0      # one full list, another, a short one and an empty one
    ids = np.arange(40)
    rows = usable(spark.createDataFrame([(0, [0.0])], "vec_id long, embedding array<double>"))
    search = top_products(rows, rows, 39, 1.0)
    columns, multiply = [], np.multiply
    monkeypatch.setattr(np, "multiply", lambda *given, **named: columns.append(1) or multiply(*given, **named))
    queries, found, scores = search(ids, numbers.astype(float), ids, numbers.astype(float))
    assert len(found) == 40 * 39 and (scores == (numbers[queries] * numbers[found]).sum(1)).all()
    assert len(columns) == 2 * 3                             # two columns for each of three groups of queries


def test_large_components_keep_exact_scores(spark):
    """Only sums that no long can hold are held at its ends."""
    vectors = {0: [1.0, 0.0, 1.0], 1: [1e10, 5.0, 0.0], 2: [2.0**52, 0.0, -(2.0**52)], 3: [1e300, 0.0, 0.0], 4: [-1e300, 1e308, 0.0], 5: [2.0**50, 9.0, 3.0]}
    rows = usable(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.vec_id): r.score for r in top_products(rows, rows).collect()}
    whole = {i: [math.floor(Fraction(x) * 256) for x in v] for i, v in vectors.items()}
    exact = {(i, j): sum(x * y for x, y in zip(whole[i], whole[j], strict=True)) for i in whole for j in whole if i != j}
    assert got == {pair: max(-(2**63 - 1), min(2**63 - 1, x)) for pair, x in exact.items()}


def test_counted_collisions_find_most(spark):
    rows = usable(spark.createDataFrame(made_up() + ODD, "vec_id long, embedding array<double>"))
    found = largest_products(rows, rows.where(F.col("id") % 20 == 0), 10).collect()
    assert not {r.vec_id for r in found} & {1000, 1001, 1002, 1003, 1004} and all(r.vec_id != r.query_id for r in found)
    usable_rows = [*made_up(), ODD[6]]
    queries = {r.query_id for r in found}
    hits = sum(r.vec_id in best(usable_rows, r.query_id, 10, np.asarray) for r in found)
    assert len(queries) == 16 and hits >= 0.9 * 10 * len(queries)


def test_empty_table(spark):
    rows = usable(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert top_products(rows, rows).count() == largest_products(rows, rows).count() == 0


def test_windows_start_where_those_of_the_last_query_ended(spark, monkeypatch):
    monkeypatch.setattr(approximate_search, "nearest", lambda *found: found[5])
    vectors = np.random.default_rng(3).normal(size=(500, 64))
    rows = usable(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    search = largest_products(rows, rows, 10)
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *given, **named: counted.append(1) or count(*given, **named))
    ids = np.arange(len(vectors))
    together = search(ids[:50], vectors[:50], ids, vectors)
    assert len(counted) <= 3 * 50
    alone = [search(ids[i:i + 1], vectors[i:i + 1], ids, vectors) for i in range(50)]
    assert (together[1] == np.concatenate([x[1] for x in alone])).all()
