"""Codes and codebooks of vectors against plain loops over all entries."""

import hashlib
import math
import random

import numpy as np
import pytest

from touchline.llm.vector_codes import compressed, entry_codes, entry_sums, entry_tree, point_order, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string, code int"


def made_up(seed: int = 1) -> list[tuple]:
    """Invented vectors in groups, with copies, ties, nulls and infinite components."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(9)]
    rows = []
    for i in range(700):
        spread = draw.choice([0, 0.01, 0.3])
        rows.append((i * 3 % 701, [x + draw.gauss(0, spread) for x in draw.choice(centres)], draw.choice(["a", "b", None]), i))
    odd = [None, [None] * 8, [0.5] * 7 + [math.inf], [0.5] * 7 + [math.nan]]
    return [*rows, *((1000 + i, x, "a", 1) for i, x in enumerate(odd)), (None, rows[0][1], "a", 1)]


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    rows = sorted((r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in rows
                  if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    size = len(rows[0][1]) // parts
    cut = {r[0]: [r[1][i * size:(i + 1) * size] for i in range(parts)] for r in rows}
    books = [[cut[r[0]][i] for r in rows[:entries]] for i in range(parts)]
    far = lambda x, y: sum((a - b)**2 for a, b in zip(x, y, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda i: (far(part, book[i]), i))
    for _ in range(rounds):
        for i, book in enumerate(books):
            members = [[] for _ in book]
            for x in cut.values():
                members[nearest(x[i], book)].append(x[i])
            books[i] = [[sum(c) // len(some) for c in zip(*some, strict=True)] if some else old for old, some in zip(book, members, strict=True)]
    out = {}
    for key, x in cut.items():
        codes = [nearest(x[i], books[i]) for i in range(parts)]
        out[key] = (bytes(codes), sum(far(x[i], books[i][c]) for i, c in enumerate(codes)))
    return out, books


@pytest.mark.parametrize("parts, entries, rounds", [(4, 16, 2), (2, 64, 3), (8, 1, 1), (1, 7, 0)])
def test_codes_as_fitted_plainly(spark, parts, entries, rounds):
    rows = made_up()
    codes, books = compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries, rounds)
    want, want_books = plain(rows, parts, entries, rounds)
    assert books.tolist() == want_books
    assert {r.id: (bytes(r.code), r.error) for r in codes.collect()} == want


@pytest.mark.parametrize("n, size, reach", [(1, 1, 5), (15, 2, 2), (33, 3, 4), (1000, 2, 3), (5000, 4, 100)])
def test_trees_settle_what_all_comparisons_give(n, size, reach):
    draw = np.random.default_rng(n)
    points, entries = draw.integers(-reach, reach, (n, size)), draw.integers(-reach, reach, (37, size))
    points = points[point_order(points)]
    want = ((points[:, None] - entries)**2).sum(2).argmin(1)
    tree = entry_tree(entries)
    assert (entry_codes(points, entries, tree) == want).all()
    sums = entry_sums(points, entries, tree)
    assert (sums[:, 0] == np.bincount(want, minlength=37)).all()
    assert all((sums[i, 1:] == points[want == i].sum(0)).all() for i in range(37))


def test_report_and_empty_table(spark, tmp_path):
    rows = made_up(2)
    wide = [(i, x and x * 2, label, n) for i, x, label, n in rows]
    spark.createDataFrame(wide, SCHEMA).write.parquet(f"{tmp_path}/full/embeddings.parquet")
    want, books = plain(wide, 16, 64, 2)
    got = vector_codes(spark, f"{tmp_path}/full").collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {k: (code.hex(), error) for k, (code, error) in want.items()}
    label_of, totals = {r[0]: r[2] for r in wide}, {}
    for key, (_, error) in want.items():
        totals[label_of[key]] = totals.get(label_of[key], 0) + error
    assert all(r.label_error == totals[label_of[r.vec_id]] for r in got)
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(numbers.encode()).hexdigest()}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_codes(spark, f"{tmp_path}/none").collect() == []
