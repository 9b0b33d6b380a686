"""Passages of items in documents against a plain search, on small made-up tables."""

import random
import re

import pytest

from touchline.llm import leaks
from touchline.llm.leaks import leaked

DOCS, ITEMS = "doc_id long, text string, spans int", "item_id string, text string, doc_id int"


def made_up(seed: int = 2) -> tuple[list[tuple], list[tuple]]:
    """Invented items, some short, repeated, empty or null, and documents that quote them."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["Ab", "cd", "é", "x1", "ÉF", "日本", "gh", "ij"])
    text = lambda words: "".join(x + draw.choice([" ", ", ", "\n", "--", "\x7f"]) for x in words)
    items = [[word() for _ in range(draw.choice([2, 4, 9, 10, 11, 25]))] for _ in range(25)]
    docs = []
    for i in range(80):
        words = [word() for _ in range(draw.choice([0, 1, 30]))]
        for _ in range(draw.randint(0, 2)):
            quoted = draw.choice(items)
            start = draw.randint(0, 3)
            at = draw.randint(0, len(words))
            words[at:at] = [x.upper() if x.isascii() else x for x in quoted[start:]]
        docs.append((i, text(words), i))
    rows = [(str(i), text(x), i) for i, x in enumerate(items)]
    return [*docs, docs[5], (None, docs[6][1], 1), (90, None, 1), (91, "", 1)], [*rows, rows[1], ("again", rows[2][1], 0), ("none", None, 0), ("dots", "...", 0), (None, rows[7][1], 0)]


def plain(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    split = lambda x: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes(b + 32 if 65 <= b <= 90 else b for b in (x or "").encode()))
    wanted = {}
    for item, text, _ in items:
        words = split(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            wanted.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for doc, text, _ in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(x) for x in wanted}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found |= wanted[tuple(words[i:i + size])]
        out.append((doc, len(words), len(hit), sorted(x for x in found if x is not None)))
    return out


@pytest.mark.parametrize("window", [1, 6, 10])
def test_quoted_items(spark, window):
    docs, items = made_up()
    got = leaked(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window)
    key = lambda x: (-1 if x[0] is None else x[0], *x[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=key) == sorted(plain(docs, items, window), key=key)


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(leaks, "MAP_BITS", leaks.SLICE_BITS)
    docs, items = made_up(3)
    got = leaked(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert sum(r.n_hit for r in got.collect()) == sum(x[2] for x in plain(docs, items, 10))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame(x, y) for x, y in zip(made_up(), (DOCS, ITEMS), strict=True))
    assert leaked(docs.limit(0), items).collect() == []
    assert {r.n_hit for r in leaked(docs, items.limit(0)).collect()} == {0}
