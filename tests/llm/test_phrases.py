"""Phrase counts and scores against a plain count, on small made-up tables."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import phrases
from touchline.llm.phrase_counters import filters, merged, permuted, restored, summed
from touchline.llm.phrases import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, phrase int"


def made_up(seed: int = 4) -> list[tuple]:
    """Invented texts of few words, with odd separators, accents, nulls and repeated rows."""
    draw = random.Random(seed)
    vocabulary = ["Alpha", "beta", "gamma", "dé", "DÉ", "x", "one", "two", "-", " "]
    rows = []
    for i in range(150):
        words = [draw.choice(vocabulary[:draw.randint(2, 10)]) for _ in range(draw.choice([0, 1, 3, 30]))]
        text = "".join(x + draw.choice([" ", " ", " ", "  ", "\t", ". ", ";", "\n", "\v"]) for x in words)
        rows.append((i, text, draw.choice(["en", "en", "fr", None]), i))
    return [*rows, rows[3], rows[3], (500, None, "en", 1), (501, "", "de", None), (None, "alpha beta" * 3, "en", 2)]


def plain_counts(rows: list[tuple]) -> tuple[dict, dict]:
    found, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                found.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    return found, totals


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    found, totals = plain_counts(rows)
    often = {x: a for x, a in found.items() if a >= least and len(x[1]) > 1}
    out = []
    for (lang, words), a in often.items():
        inside = [b for (other, longer), b in often.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        parts = [(found[lang, words[:k]], found[lang, words[k:]], k) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in parts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        seen[lang] += 1
        if seen[lang] <= most:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("entries, fan", [(1 << 22, 8), (60, 2)])
def test_phrases_as_counted_plainly(spark, monkeypatch, entries, fan):
    """Few entries a shard make several rounds of merging; small slices cut texts anywhere."""
    if fan == 2:
        monkeypatch.setattr(phrases, "SLICE", 40)
        monkeypatch.setattr(phrases, "WORDS", 7)
        monkeypatch.setattr(phrases, "TEXT", 500)
    rows = made_up()
    counts = phrase_counts(spark.createDataFrame(rows, SCHEMA), 5, entries=entries, fan_bits=fan)
    found, totals = plain_counts(rows)
    want = sorted((lang, " ".join(words), len(words), a, totals[lang]) for (lang, words), a in found.items() if a >= 5)
    assert sorted((r.lang, r.phrase, r["size"], r.a, r.n) for r in counts.collect()) == want
    assert [tuple(x) for x in collocations(counts, 12).orderBy("lang", "rank").collect()] == plain_collocations(rows, 5, 12)


def test_no_frequent_phrase(spark):
    rows = spark.createDataFrame([(1, "a b", "en", 1)], SCHEMA)
    assert collocations(phrase_counts(rows, 5)).collect() == []
    assert collocations(phrase_counts(rows.limit(0), 5)).collect() == []


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 32])
def test_filters_lose_nothing(bits):
    random_ = np.random.default_rng(bits)
    width = 2 * bits
    left, right = (random_.integers(0, 2**width - 1, 3000, dtype=np.uint64, endpoint=True) for _ in range(2))
    left[:1200], right[:1200] = left[0], right[0]
    for shard_bits in (0, 1, min(width, 9)):
        rows = summed(*permuted(left, right, width))
        both = pa.Table.from_batches([filters(*rows, width, shard_bits)] * 2)
        got = []
        for shard in set(both["shard"].to_pylist()):
            one = both.filter(pa.compute.equal(both["shard"], shard))
            a, b, n = merged(one, width, shard_bits)
            got += zip(*(x.tolist() for x in restored(a, b, width)), n.tolist(), strict=True)
        want = Counter(zip(left.tolist(), right.tolist(), strict=True))
        assert {(a, b): n for a, b, n in got} == {x: 2 * n for x, n in want.items()} and len(got) == len(want)
