"""Find near copies of documents with chosen-path trees over minwise tokens.

A document's set of word shingles gives ``TOKENS`` minwise tokens.  A tree
sends the document down two branches at each node, each chosen by the node for
one token, so similar documents meet in some leaf with high probability and
others rarely do.  The threshold and the wanted recall give the number of trees.
The depth grows with the logarithm of the number of sets, which keeps leaves small.

Equal sets are one node from the start.  In each leaf, all are compared with
the leaf's first member.  Confirmed links join most of a large group of copies
at once, and only pairs that are still apart are compared afterwards.  In a small
leaf those are few.  The sets of larger leaves are compared if they share one of
their rarest shingles, as all linked ones do; what a large group has in common is
frequent there, so documents that are only somewhat like the group don't meet all
of its members.  A 64-bit sketch screens the pairs of leaves, and the full sets
confirm every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.repeats import keyed, with_keys
from touchline.llm.tables import discard, table, written
from touchline.llm.windows import mixed, names, word_symbols

TOKENS = 64
#: Rows with whole sets that Python gets at once, and partners of one set that a task compares.
BATCH, PARTNERS = 500, 2000
#: Members of a leaf up to which all pairs that are still apart are compared.
FEW = 8
RECALL, LEAST_TREES, MOST_TREES = 0.999, 4, 64
FACTORS = np.random.default_rng(23).integers(1, 2**63, TOKENS, dtype=np.uint64) | np.uint64(1)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingles(text: bytes, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted; fewer words make one run."""
    words = word_symbols(text.translate(LOWER))
    if 0 < len(words) < size:
        return mixed(names(words, len(words)) + np.uint64(len(words)))
    return np.unique(mixed(names(words, size)))


def minwise(found: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each of ``TOKENS`` hash functions."""
    least = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 4096):
        least = np.minimum(least, (found[at:at + 4096, None] * FACTORS).min(0))
    return least


def leaves(tokens: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The leaves that each row of tokens reaches; a node's name picks its two tokens."""
    rows = np.arange(len(tokens))[:, None]
    node = np.broadcast_to(mixed(np.arange(1, trees + 1, dtype=np.uint64) << np.uint64(20)), (len(tokens), trees))
    for _ in range(depth):
        pick = (node >> np.uint64(7)) % np.uint64(TOKENS)
        other = (pick + np.uint64(1) + (node >> np.uint64(17)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
        node = np.hstack([mixed(node * np.uint64(0x9E3779B97F4A7C15) + mixed(tokens[rows, x.astype(np.int64)] + x)) for x in (pick, other)])
    return node


def trees_for(percent: int, depth: int, recall: float = RECALL) -> int:
    """How many trees bring a pair with ``percent`` of its shingles in common together with probability ``recall``."""
    share = percent / 100
    equal = np.arange(TOKENS + 1)
    # All trees draw on the same tokens, of which a pair has a binomial number in common.
    chance = np.array([math.comb(TOKENS, int(x)) * share**int(x) * (1 - share)**(TOKENS - int(x)) for x in equal])
    meet = np.ones(TOKENS + 1)
    for _ in range(depth):
        meet = 1 - (1 - equal / TOKENS * meet)**2
    for trees in range(LEAST_TREES, MOST_TREES + 1):
        if chance @ (1 - meet)**trees <= 1 - recall:
            return trees
    raise ValueError(f"{MOST_TREES} trees don't find pairs at {percent} percent with a recall of {recall}; take a higher threshold.")


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``component``, the smallest key that it is linked with, for links ``a, b``."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("key", "other").distinct()
    both = written(both, "links")
    labels = both.groupBy("key").agg(F.min("other").alias("least")).select("key", F.least("key", "least").alias("component"))
    while True:
        labels = written(labels, "components")
        near = both.join(labels.toDF("other", "near"), "other").groupBy("key").agg(F.min("near").alias("near"))
        moved = labels.join(near, "key").select("key", "component", F.least("component", "near").alias("next"))
        ahead = labels.toDF("next", "beyond")
        moved = written(moved.join(ahead, "next").select("key", "component", F.least("next", "beyond").alias("next")), "components")
        labels = moved.select("key", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return labels


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, recall: float = RECALL,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc, part, n_shingles, component, component_id`` for each row of ``docs``.

    Two documents are linked if ``100 * common >= percent * all`` shingles.  A pair
    at the threshold is found with probability ``recall``, a closer one with a
    higher one; a threshold too low for that is refused.  The
    component's id is the smallest document id reachable, and ``component`` tells
    components apart even where no row has an id.  A document without words is
    linked with nothing and has no ``component``.  ``doc`` and ``part`` are those of
    ``repeats.keyed``; equal rows belong to one component, and rows without an id
    come last.
    """
    keys = keyed(docs, id_column, text_column)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x.as_py(), size) for x in batch.column(2)]
            tokens = np.array([minwise(x) for x in sets]).reshape(len(sets), TOKENS)
            sketch = ((tokens >> np.uint64(40) & np.uint64(1)) << np.arange(TOKENS, dtype=np.uint64)).sum(1, dtype=np.uint64)
            key = np.array([mixed(x).sum(dtype=np.uint64) for x in sets], np.uint64)
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * TOKENS * 4
            short = np.ascontiguousarray((tokens >> np.uint64(32)).astype(np.uint32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(x) for x in sets], pa.int64()), pa.array(key.view(np.int64)), pa.array(sketch.view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(sets), [None, pa.py_buffer(offsets), pa.py_buffer(short)])],
                ["doc", "part", "n_shingles", "key", "sketch", "tokens"])

    rows = written(keys.mapInArrow(describe, "doc long, part long, n_shingles long, key long, sketch long, tokens binary"), "sets")
    full = rows.where("n_shingles > 0")
    unique = full.groupBy("key").agg(F.min("sketch").alias("sketch"), F.min("tokens").alias("tokens"))
    depth = max(3, math.ceil(math.log(max(full.count(), 2), 24)))
    trees = trees_for(percent, depth, recall)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                tokens = np.frombuffer(b"".join(some.column(2).to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
                node = leaves(tokens, trees, depth)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.ravel().view(np.int64)), *(pa.array(np.repeat(some.column(i).to_numpy(), node.shape[1])) for i in (0, 1))],
                    ["node", "key", "sketch"])

    met = unique.mapInArrow(descend, "node long, key long, sketch long")
    crowd = met.groupBy("node").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("key").alias("members")).where("first < last")
    met = written(met.join(crowd.select("node", "first", "members"), "node"), "leaves")
    # J >= 0.8 leaves 6.4 of 64 bits different on average; the margin is more than four deviations.
    apart = (100 - percent) / 200 * TOKENS
    margin = math.ceil(apart + 4.6 * math.sqrt(apart * (1 - apart / TOKENS)))
    close = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= margin

    heads = met.where("key = first").select("node", F.col("sketch").alias("head"))
    pairs = met.where("key <> first").join(heads, "node").where(close("sketch", "head"))
    listed = lambda pairs: written(pairs.distinct(), "pairs")
    pairs = listed(pairs.select(F.col("first").alias("a"), F.col("key").alias("b")))
    # The texts are long, so they are gone through once, also for sets that may only be compared later.
    two = pairs.select(F.explode(F.array("a", "b")).alias("key"), F.lit(2).cast("long").alias("members"))
    wanted = two.union(met.where("members > 2").select("key", "members")).groupBy("key").agg(F.max("members").alias("members"))
    sets = whole_sets(wanted, keys, full, size)
    sure = confirmed(pairs, sets, percent)
    known = components(sure)

    met = met.where("members > 2").join(known, "key", "left").withColumn("component", F.coalesce("component", "key"))
    apart = met.groupBy("node").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    met = written(met.join(apart.select("node"), "node"), "apart")
    # The first member has met all already.
    some = met.where((F.col("members") <= FEW) & (F.col("key") != F.col("first"))).select("node", "key", "sketch", "component")
    others = some.toDF("node", "b", "mark", "group")
    few = some.join(others, "node").where((F.col("key") < F.col("b")) & (F.col("component") != F.col("group")) & close("sketch", "mark"))

    # Sets that share a rare shingle first meet the one for which it is least rare, the most ordinary of them.
    large = F.col("members") > FEW
    rare = rarest(sets.where(large).join(met.where(large).select("key").distinct(), "key", "left_semi").select("key", "found"), percent)
    middle = rare.groupBy("shingle").agg(F.min(F.struct("place", "n", "key")).alias("m")).select(
        "shingle", F.col("m.place").alias("at"), F.col("m.n").alias("size"), F.col("m.key").alias("b"))
    enough = (100 + percent) * F.least(F.col("n") - F.col("place"), F.col("size") - F.col("at")) >= percent * (F.col("n") + F.col("size"))
    grouped = lambda labels: rare.join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    heads = middle.join(known.toDF("b", "group"), "b", "left").withColumn("group", F.coalesce("group", "b"))
    ordinary = grouped(known).join(heads, "shingle").where((F.col("component") != F.col("group")) & enough)
    pair = F.least("key", "b").alias("a"), F.greatest("key", "b").alias("b")
    sure = sure.union(confirmed(listed(few.select(*pair).union(ordinary.select(*pair))), sets.where("members > 2"), percent))

    left = written(grouped(components(sure)), "left")
    # The smaller set of a pair shares one of even fewer shingles.
    smaller = left.where((100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n")).select(
        "shingle", F.col("place").alias("at"), F.col("n").alias("size"), F.col("key").alias("b"), F.col("component").alias("group"))
    rest = left.join(smaller, "shingle").where(
        (F.struct("size", "b") < F.struct("n", "key")) & (F.col("component") != F.col("group")) & enough)
    linked = components(sure.union(confirmed(listed(rest.select(*pair)), sets.where(large), percent)))
    discard(sets)

    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "key"))
    rows = rows.select("doc", "part", "n_shingles", "key").join(linked, "key", "left").withColumn("component", component)
    first = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc").alias("component_id"))
    return rows.join(first, "component", "left").select(
        "doc", "part", "n_shingles", "component", F.coalesce("component_id", "doc").alias("component_id"))


def whole_sets(wanted: DataFrame, keys: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``key, members, found``: the full sets of the wanted keys, written; ``members`` comes from ``wanted``, once for each key."""
    chosen = rows.join(wanted, "key").groupBy("key", "members").agg(F.min(F.struct("doc", "part")).alias("row")).select("key", "members", "row.*")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                found = pa.array([shingles(x.as_py(), size).tobytes() for x in some.column(2)], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), found], ["key", "members", "found"])

    texts = keys.join(chosen, ["doc", "part"]).select("key", "members", "body")
    sets = texts.mapInArrow(build, "key long, members long, found binary").dropDuplicates(["key"])
    return written(sets, "compared", BATCH)


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``key, n, shingle, place``: the rarest of each set's ``n`` shingles, written.

    ``place`` counts the rarer ones of the set.  All sets are sorted alike, so a
    pair has at most ``n - place`` shingles in common from the first common one on.
    Two sets that are similar enough therefore share one of those given here.
    """
    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50):
                some = batch.slice(at, 50)
                found = [np.frombuffer(x.as_py(), np.int64) for x in some.column(1)]
                n = np.array([len(x) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(some.column(0).to_numpy(), n)), pa.array(np.repeat(n, n)), pa.array(np.concatenate(found))], ["key", "n", "shingle"])

    parts = written(sets.mapInArrow(take_apart, "key long, n long, shingle long"), "shingles", BATCH)
    counts = parts.groupBy("shingle").agg(F.count("key").alias("sets"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("sets", "shingle")) - 1
    rare = parts.join(counts, "shingle").withColumn("place", place).where(
        (F.col("sets") > 1) & (100 * (F.col("n") - F.col("place")) >= percent * F.col("n")))
    rare = written(rare.select("key", "n", "shingle", "place"), "rarest")
    discard(parts)
    return rare


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the written pairs ``a, b`` whose full ``sets`` are similar enough, written.

    A task meets the set of ``a`` once and then those of its partners, one after
    another.  Very many partners are shared out among tasks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.zeros(0, np.uint64)
        for batch in batches:
            good = []
            for other, found in zip(batch.column(1), batch.column(2), strict=True):
                found = np.frombuffer(found.as_py(), np.uint64)
                if not other.is_valid:
                    one = found
                    good.append(False)
                    continue
                common = 0
                if 100 * min(len(one), len(found)) >= percent * max(len(one), len(found)):
                    both = np.sort(np.concatenate((one, found)), kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(one) + len(found) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    shares = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("shares"))
    first = shares.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.lit(None).cast("long").alias("b"))
    dealt = pairs.join(shares, "a").select("a", F.pmod(F.xxhash64("b"), "shares").alias("share"), "b")
    both = first.union(dealt).withColumn("key", F.coalesce("b", "a")).join(sets.select("key", "found"), "key")
    both = both.repartition("a", "share").sortWithinPartitions("a", "share", F.asc_nulls_first("b")).select("a", "b", "found")
    links = written(both.mapInArrow(compare, "a long, b long"), "confirmed", BATCH)
    discard(pairs)
    return links


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near copies, and all rows without words.

    A row that occurs several times, with equal id and text, counts once.
    """
    found = near_copies(docs, size, percent, id_column=id_column, text_column=text_column)
    first = found.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc", "part")).alias("row")).select("row.*")
    kept = first.union(found.where("component IS NULL").select("doc", "part").distinct())
    rows = with_keys(docs, id_column, text_column).join(kept, ["doc", "part"]).dropDuplicates(["doc", "part"])
    return rows.select("row.*")


def near_copy_groups(spark: SparkSession, root: str, size: int = 2) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    found = near_copies(table(spark, root, "documents"), size)
    missing = F.lit(2**63 - 1)
    return found.select(F.nullif("doc", missing).alias("doc_id"), "n_shingles", F.nullif("component_id", missing).alias("component_id"),
                        (F.col("doc") == F.col("component_id")).alias("kept"))
