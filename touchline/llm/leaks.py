"""Find passages of test items in training documents by winnowing.

Of each window of words, the shorter run with the smallest hash is kept as its
fingerprint.  Equal windows keep equal runs, so every shared window shows in
both texts' fingerprints, and neighbouring windows mostly share one.  A bitmap
of bounded size holds the items' fingerprints, and documents send on only those
that it may hold.  These are joined with the items' fingerprints and extended
to whole windows, which must agree word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table, written
from touchline.llm.windows import joined, mixed, word_symbols

#: ASCII letters and digits and all bytes of other characters form words.
GAPS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
#: Lower case for A-Z, and spaces between words.
PLAIN = bytes(32 if GAPS[x] else x + 32 if 65 <= x <= 90 else x for x in range(256))
TOGETHER = 500
MAP_BITS, SLICE_BITS = 27, 15
SALTS = 16


def fingerprints(symbols: list[np.ndarray], lengths: list[int]) -> Iterator[tuple]:
    """Text number, word count of the windows, fingerprints, and first and last window that each serves."""
    for length in lengths:
        for row, name, _, first, last, *_ in joined(symbols, length, (length + 1) // 2):
            yield row, length, mixed(name + np.uint64(length)), first, last


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """``item, print, window`` for each window of the items; fewer words than ``window`` make one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                items, texts = (x.to_pylist() for x in batch.slice(at, TOGETHER).columns)
                split = [x.translate(PLAIN).split() for x in texts]
                found = []
                for length in {min(len(x), window) for x in split if x}:
                    some = [i for i, x in enumerate(split) if min(len(x), window) == length]
                    for row, _, prints, first, last in fingerprints([word_symbols(texts[i].translate(PLAIN), GAPS) for i in some], [length]):
                        found += [(items[some[i]], mark, b" ".join(split[some[i]][x:x + length]), length)
                                  for i, mark, start, end in zip(row.tolist(), prints.view(np.int64).tolist(), first.tolist(), last.tolist(), strict=True)
                                  for x in range(start, end + 1)]
                if found:
                    kinds = [pa.string(), pa.int64(), pa.binary(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), kinds, strict=True)],
                                                     ["item", "print", "window", "length"])

    return rows.mapInArrow(cut, "item string, print long, window binary, length int")


def _bitmap(prints: DataFrame) -> np.ndarray:
    """A bit for each value of the first bits of the fingerprints; of 16 MB at most, however many there are."""
    size = max(prints.count(), 1)
    bits = min(MAP_BITS, max(SLICE_BITS, size.bit_length() + 7))

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        some = np.zeros(1 << SLICE_BITS, bool)
        some[rows["place"].to_numpy() & ((1 << SLICE_BITS) - 1)] = True
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int64()), "body": pa.array([np.packbits(some).tobytes()], pa.binary())})

    place = F.shiftrightunsigned("print", 64 - bits)
    rows = prints.select(place.alias("place")).distinct().withColumn("slice", F.shiftright("place", SLICE_BITS))
    out = np.zeros((1 << (bits - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
    for row in rows.groupBy("slice").applyInArrow(fill, "slice long, body binary").collect():
        out[row["slice"]] = np.frombuffer(row["body"], np.uint8)
    return out.reshape(-1)


def leaked(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for each row of ``docs``.

    A word is hit if it lies in ``window`` consecutive words of an item, or in the
    whole of a shorter item.  ``spans`` are the words (begin, end) of such windows in
    order, and ``items`` the ids, as sorted text, of all items that they belong to.
    A-Z count as a-z, and other ASCII characters than letters and digits part words.
    Texts that are null or hold no words hit nothing.  Repeated rows of ``docs`` each
    give a row; an item without an id hits words but isn't named.
    """
    body = lambda x: F.encode(F.coalesce(F.col(x).cast("string"), F.lit("")), "utf-8")
    found = written(_windows(items.select(F.col(item_column).cast("string"), body(item_text_column)), window), "item-windows")
    marks = found.select("print").distinct()
    bitmap = _bitmap(marks)
    shift = np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    lengths = sorted(x["length"] for x in found.select("length").distinct().collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                texts = some.column(1).to_pylist()
                hits = [defaultdict(list) for _ in texts]
                split: dict[int, list[bytes]] = {}
                symbols = [word_symbols(x.translate(PLAIN), GAPS) for x in texts]
                for row, length, prints, first, last in fingerprints(symbols, lengths):
                    place = (prints >> shift).astype(np.int64)
                    maybe = np.flatnonzero(bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
                    for i, mark, start, end in zip(*(x[maybe].tolist() for x in (row, prints.view(np.int64), first, last)), strict=True):
                        words = split.get(i) or split.setdefault(i, texts[i].translate(PLAIN).split())
                        for begin in range(start, end + 1):
                            hits[i][mark, b" ".join(words[begin:begin + length]), length].append(begin)
                rows = [[{"print": mark, "window": text, "length": length, "begins": begins} for (mark, text, length), begins in x.items()] for x in hits]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array([len(x) for x in symbols], pa.int64()), pa.array(rows, KIND)], ["doc_id", "n_words", "found"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), body(text_column)).mapInArrow(
        search, f"doc_id {kind}, n_words long, found array<struct<print: long, window: binary, length: int, begins: array<int>>>")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "read")

    # A window may stand in many items and documents, so equal lists of items are handled once.
    sets = found.groupBy("print", "window").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn(
        "owners", F.sha2(F.concat_ws("\0", F.transform("items", lambda x: F.concat(F.length(x).cast("string"), F.lit(":"), x))), 256))
    sets = written(sets, "owners")
    salted = sets.select("print", "window", "owners", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    seen = rows.select("row", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int").alias("salt"), F.explode("found").alias("hit")).select("row", "salt", "hit.*")
    hits = seen.join(salted, ["print", "window", "salt"])
    spans = F.transform("begins", lambda x: F.struct(x.alias("begin"), (x + F.col("length")).alias("end")))
    hits = hits.groupBy("row").agg(F.sort_array(F.flatten(F.collect_list(spans))).alias("spans"), F.sort_array(F.collect_set("owners")).alias("group"))
    hits = written(hits, "hits")
    members = hits.select("group").distinct().select("group", F.explode("group").alias("owners"))
    named = members.join(sets.select("owners", "items").dropDuplicates(["owners"]), "owners").groupBy("group").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, x: F.struct(
        (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["begin"], done["end"]))).alias("n"), F.greatest(x["end"], done["end"]).alias("end")))
    hits = hits.join(named, "group").select("row", "spans", "items", covered["n"].cast("long").alias("n_hit"))
    return rows.drop("found").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


KIND = pa.list_(pa.struct([("print", pa.int64()), ("window", pa.binary()), ("length", pa.int32()), ("begins", pa.list_(pa.int32()))]))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items, and of which ones."""
    found = leaked(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "utf-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
