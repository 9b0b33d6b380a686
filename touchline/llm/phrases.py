"""Mine the phrases of each language whose words occur together unusually often.

1. Each task codes the words of its texts with a dictionary of its own.
2. Words are counted over the corpus.  Those that are frequent enough get a
   number, and each piece of coded text learns the numbers of its own words.  A
   rare word ends a phrase, since no phrase occurs more often than its words.
3. Phrases of two to four numbers are counted in quotient filters
   (``phrase_counters``), which are merged shard by shard.
4. Frequent phrases get their words back, are scored and ranked.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.phrase_counters import COLUMNS, filters, merged, permuted, phrase_halves, restored, summed, word_ids
from touchline.llm.tables import discard, table, written

BREAK = b";"
#: Lower case for A-Z, and one byte for everything that ends a piece.
PLAIN = bytes(ord(BREAK) if x in b".,;:!?\n\v\f\r" else x + 32 if 65 <= x <= 90 else x for x in range(256))
#: Bytes of text under one dictionary, and bytes split into words at once.
TEXT, SLICE = 32 << 20, 4 << 20
#: Words whose phrases are sorted at once, and phrases merged at once.
WORDS, ENTRIES = 1 << 20, 1 << 22
#: Shards are told apart by so many bits at a time.
FAN_BITS = 8
LONGEST = 4


def _coded(texts: list[bytes]) -> Iterator[tuple[np.ndarray, int, list[bytes], np.ndarray]]:
    """Codes of the words of texts, in rows of about ``WORDS``; 0 parts pieces.

    Yields codes, how many of them repeat the end of the last row, and at the end
    of all rows the words by code with their counts.
    """
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    known[BREAK]
    total = np.zeros(1, np.int64)
    tail = np.zeros(0, np.int32)

    def slices() -> Iterator[bytes]:
        held, size = [], 0
        for text in texts:
            at = 0
            while len(text) - at > SLICE:
                end = max(text.rfind(b" ", at, at + SLICE), text.rfind(b"\n", at, at + SLICE))
                if end <= at:
                    break
                yield BREAK.join([*held, text[at:end]])
                held, size, at = [], 0, end
            held.append(text[at:])
            size += len(text) - at
            if size > SLICE:
                yield BREAK.join([*held, b""])
                held, size = [], 0
        yield BREAK.join(held)

    for some in slices():
        words = some.translate(PLAIN).replace(BREAK, b" ; ").split()
        codes = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
        added = np.bincount(codes, minlength=len(known))
        added[:len(total)] += total
        total = added
        for at in range(0, len(codes), WORDS):
            row = np.concatenate((tail, codes[at:at + WORDS]))
            yield row, len(tail), [], total
            tail = row[1 - LONGEST:]
    yield np.zeros(0, np.int32), 0, list(known), total


def _read(docs: DataFrame, lang_column: str, text_column: str) -> DataFrame:
    """Rows of two kinds for each dictionary: coded text, and words with their counts.

    Of all codes the lowest bytes come first, then the next ones, since that compresses well.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                book = uuid.uuid4().int >> 65
                for codes, old, words, total in _coded(texts):
                    if len(codes):
                        yield batch(lang, book, [codes.view(np.uint8).reshape(-1, 4).T.tobytes()], old, [None], [None], [None])
                    for at in range(1, len(words), 10_000):
                        some = words[at:at + 10_000]
                        yield batch(lang, book, [None] * len(some), 0, some, range(at, at + len(some)), total[at:at + len(some)])

        def batch(lang, book, codes, old, words, code, n) -> pa.RecordBatch:
            size = len(codes)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([book] * size, pa.int64()), pa.array(codes, pa.binary()),
                 pa.array([old] * size, pa.int32()), pa.array(words, pa.binary()), pa.array(code, pa.int32()), pa.array(n, pa.int64())],
                ["lang", "book", "codes", "old", "word", "code", "n"])

        held: defaultdict[str, list[bytes]] = defaultdict(list)
        size = 0
        for rows in batches:
            for lang, text in zip(rows.column(0), rows.column(1), strict=True):
                held[lang.as_py()].append(text.as_py())
                size += len(held[lang.as_py()][-1])
                if size > TEXT:
                    yield from flush(held)
                    held.clear()
                    size = 0
        yield from flush(held)

    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    text = F.encode(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "utf-8")
    return docs.select(lang.alias("lang"), text.alias("text")).where("octet_length(text) > 0").mapInArrow(
        read, "lang string, book long, codes binary, old int, word binary, code int, n long")


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows``, written, with ``id`` from 1 without gaps, and their number."""
    rows = written(rows.withColumn("place", F.monotonically_increasing_id()), "words")
    # The upper bits of a place name the task that wrote it.
    sizes = rows.groupBy(F.shiftright("place", 33).alias("task")).agg((F.max("place") + 1).alias("end"))
    sizes = sorted((x["task"], x["end"] - (x["task"] << 33)) for x in sizes.collect())
    total, starts = 0, []
    for task, size in sizes:
        starts.append((task, total - (task << 33) + 1))
        total += size
    starts = rows.sparkSession.createDataFrame(starts, "task long, start long")
    numbered = rows.withColumn("task", F.shiftright("place", 33)).join(F.broadcast(starts), "task")
    return numbered.withColumn("id", F.col("place") + F.col("start")).drop("place", "task", "start"), total


def phrase_counts(docs: DataFrame, least: int = 30, lang_column: str = "lang", text_column: str = "text",
                  entries: int = ENTRIES, fan_bits: int = FAN_BITS) -> DataFrame:
    """``lang, phrase, size, a`` of all phrases of one to four words that occur ``least`` times, and each ``lang``'s ``n``.

    A-Z are lower-cased.  Phrases lie within pieces that end at ``. , ; : ! ?`` or a
    line break; overlapping occurrences count.  Counts are exact.  A null language
    is ``und``, and a null text is empty.
    """
    coded = written(_read(docs, lang_column, text_column), "coded")
    words = coded.where("word IS NOT NULL").select("lang", F.col("word").cast("string").alias("word"), "book", "code", "n")
    counts = words.groupBy("lang", "word").agg(F.sum("n").alias("a"))
    known, size = _numbered(counts.where(F.col("a") >= least))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    bits = max(1, int(size).bit_length())
    width = 2 * bits

    numbers = words.join(known.select("lang", "word", "id"), ["lang", "word"]).groupBy("book").agg(
        F.collect_list(F.struct("code", "id")).alias("numbers"))
    occurrences = (LONGEST - 1) * (words.agg(F.sum("n")).first()[0] or 0)
    shard_bits = min(width, max(0, math.ceil(math.log2(max(1, occurrences / entries)))))
    first_bits = min(shard_bits, fan_bits)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, old, pairs in zip(*batch.columns, strict=True):
                codes = np.ascontiguousarray(np.frombuffer(codes.as_py(), np.uint8).reshape(4, -1).T).view(np.int32)[:, 0]
                code, number = (x.to_numpy() for x in pairs.values.flatten())
                of = np.zeros(max(int(code.max()), int(codes.max(initial=0))) + 1, np.uint64)
                of[code] = number.astype(np.uint64)
                yield filters(*summed(*permuted(*phrase_halves(of[codes], old.as_py(), bits), width)), width, first_bits)

    rows = coded.where("codes IS NOT NULL").select("book", "codes", "old").join(numbers, "book")
    found = rows.select("codes", "old", "numbers").mapInArrow(gather, COLUMNS)

    def splitter(now: int, then: int):
        return lambda rows: pa.Table.from_batches([filters(*merged(rows, width, now), width, then)])

    # With very many shards, a filter would hold next to nothing for each.  So shards are
    # split step by step, and each step first merges many filters of one shard.
    now = first_bits
    while now < shard_bits:
        then = min(shard_bits, now + fan_bits)
        batches = max(1, occurrences // (entries << now))
        found = found.withColumn("batch", F.pmod(F.xxhash64("right_rest"), F.lit(batches))).groupBy("shard", "batch").applyInArrow(
            splitter(now, then), COLUMNS)
        now = then

    def total(rows: pa.Table) -> pa.Table:
        left, right, a = merged(rows, width, shard_bits)
        often = a >= least
        ids = word_ids(*restored(left[often], right[often], width), bits)
        return pa.table([*(pa.array(x) for x in ids.T), pa.array(a[often])], ["w1", "w2", "w3", "w4", "a"])

    often = found.groupBy("shard").applyInArrow(total, "w1 long, w2 long, w3 long, w4 long, a long")
    often = written(often.withColumn("key", F.monotonically_increasing_id()), "phrases")
    places = often.select("key", "a", F.posexplode(F.array("w1", "w2", "w3", "w4")).alias("place", "id")).where("id > 0")
    spelt = places.join(known.select("id", "lang", "word"), "id").groupBy("key", "a").agg(
        F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    longer = spelt.select("lang", F.array_join("words.word", " ").alias("phrase"), F.size("words").alias("size"), "a")
    single = known.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "a")
    result = written(longer.unionByName(single).join(F.broadcast(sizes) if _few(sizes) else sizes, "lang"), "phrase-counts")
    discard(coded, often)
    return result


def _few(rows: DataFrame, most: int = 10_000) -> bool:
    return rows.limit(most + 1).count() <= most


def collocations(counts: DataFrame, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``counts`` is a result of ``phrase_counts``.  A phrase cut into two parts that occur
    l and r times scores 2,000,000 a / (l + r), rounded down; its lowest cut counts, of
    equal ones the first.  A phrase is left out if a longer one that holds it occurs
    ``covered`` percent as often.
    """
    wide = lambda x: F.col(x).cast("decimal(20,0)") if isinstance(x, str) else F.lit(x).cast("decimal(10,0)")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "n", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    one = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    two = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    scored = cuts.join(one, ["lang", "first"]).join(two, ["lang", "rest"]).withColumn("top", wide(2_000_000) * wide("a")).withColumn(
        "under", wide("l") + wide("r")).withColumn("score", F.expr("top div under"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("outer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (wide("outer") * wide(100) < wide("a") * wide(covered)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
                         F.col("cut.score").cast("long").alias("score"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(phrase_counts(table(spark, root, "documents").select("lang", "text")))
