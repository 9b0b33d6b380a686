"""Compress vectors into short codes with one codebook for each part of a vector.

The codebooks are fitted by Lloyd's algorithm with two trees: one over the parts
of a block of vectors, kept from round to round, and one over a codebook's
entries.  Pairs of nodes are compared first.  Where one entry is nearest to all
of a node's box, the node's stored sum is added whole.  Only leaves that stay
uncertain compare their points one by one.  All of it is done in whole numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table, written
from touchline.llm.vectors import matrix

LEAF = 16
SALTS = 16


def edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level start among ``n`` sorted points, and the end."""
    return (np.arange((1 << level) + 1) * n) >> level


def depth(n: int) -> int:
    return max(0, (n // LEAF).bit_length() - 1)


def point_order(points: np.ndarray) -> np.ndarray:
    """The order that puts each node's points together; nodes are halved across their widest side."""
    order = np.arange(len(points))
    for level in range(depth(len(points))):
        starts = edges(len(points), level)
        here = points[order]
        side = (np.maximum.reduceat(here, starts[:-1]) - np.minimum.reduceat(here, starts[:-1])).argmax(1)
        node = np.repeat(np.arange(1 << level), np.diff(starts))
        order = order[np.lexsort((here[np.arange(len(here)), side[node]], node))]
    return order


@dataclass
class EntryTree:
    """Boxes of groups of entries, their two halves, an entry inside, and the entry's number in single ones."""

    low: np.ndarray
    high: np.ndarray
    halves: np.ndarray
    inside: np.ndarray
    single: np.ndarray


def entry_tree(entries: np.ndarray) -> EntryTree:
    nodes = []

    def add(some: np.ndarray) -> int:
        here, own = entries[some], len(nodes)
        nodes.append(None)
        low, high = here.min(0), here.max(0)
        middle = some[((2 * here - low - high)**2).sum(1).argmin()]
        if len(some) == 1:
            halves = (own, own)
        else:
            some = some[np.argsort(here[:, (high - low).argmax()], kind="stable")]
            halves = (add(some[:len(some) // 2]), add(some[len(some) // 2:]))
        nodes[own] = (low, high, halves, entries[middle], some[0] if len(some) == 1 else -1)
        return own

    add(np.arange(len(entries)))
    return EntryTree(*(np.array(x) for x in zip(*nodes, strict=True)))


def nearest_entries(points: np.ndarray, entries: np.ndarray, tree: EntryTree) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Nearest entries of points in ``point_order``; of equally near ones the first.

    Returns what was settled for whole nodes (level, nodes, entries), and the
    positions and entries of all other points.
    """
    n, last = len(points), depth(len(points))
    lows, highs = [np.minimum.reduceat(points, edges(n, last)[:-1])], [np.maximum.reduceat(points, edges(n, last)[:-1])]
    for _ in range(last):
        lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
        highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
    settled, level = [], 0
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        low, high = lows[level][node], highs[level][node]
        # The entry nearest to the middle of a node's box stands against all others.
        away = ((low + high - 2 * tree.inside[group])**2).sum(1)
        order = np.lexsort((away, node))
        node, group, low, high = node[order], group[order], low[order], high[order]
        first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        rival = np.repeat(tree.inside[group[first]], np.diff(np.append(first, len(node))), 0)
        # On each side, how much nearer the group may be than the rival is least at an end of the box.
        ahead = lambda x: np.maximum(np.maximum(tree.low[group] - x, x - tree.high[group]), 0)**2 - (x - rival)**2
        kept = np.minimum(ahead(low), ahead(high)).sum(1) <= 0
        node, group = node[kept], group[kept]
        fresh = np.concatenate(([True], node[1:] != node[:-1]))
        alone = fresh & np.append(fresh[1:], True) & (tree.single[group] >= 0)
        settled.append((level, node[alone], tree.single[group[alone]]))
        node, group = node[~alone], group[~alone]
        if not len(node):
            return settled, np.zeros(0, np.int64), np.zeros(0, np.int64)
        whole = tree.single[group] >= 0
        if level == last and whole.all():
            break
        node = np.concatenate((node, node[~whole]))
        group = np.concatenate((tree.halves[group, 0], tree.halves[group[~whole], 1]))
        if level < last:
            node, group, level = np.concatenate((2 * node, 2 * node + 1)), np.concatenate((group, group)), level + 1

    chosen = tree.single[group]
    order = np.lexsort((chosen, node))
    node, chosen = node[order], chosen[order]
    first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    choices = np.diff(np.append(first, len(node)))
    starts, sizes = edges(n, last)[node[first]], np.diff(edges(n, last))[node[first]]
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    first, choices = np.repeat(first, sizes), np.repeat(choices, sizes)
    best, least = chosen[first], ((points[at] - entries[chosen[first]])**2).sum(1)
    for turn in range(1, int(choices.max())):
        some = np.flatnonzero(choices > turn)
        other = chosen[first[some] + turn]
        far = ((points[at[some]] - entries[other])**2).sum(1)
        nearer = far < least[some]
        best[some[nearer]], least[some[nearer]] = other[nearer], far[nearer]
    return settled, at, best


def entry_sums(points: np.ndarray, entries: np.ndarray, tree: EntryTree) -> np.ndarray:
    """For each entry the number of points nearest to it, and their sum."""
    settled, at, best = nearest_entries(points, entries, tree)
    n, last = len(points), depth(len(points))
    sums = [np.column_stack((np.diff(edges(n, last)), np.add.reduceat(points, edges(n, last)[:-1])))]
    for _ in range(last):
        sums.insert(0, sums[0][::2] + sums[0][1::2])
    out = np.zeros((len(entries), points.shape[1] + 1), np.int64)
    for level, node, entry in settled:
        np.add.at(out, entry, sums[level][node])
    np.add.at(out, best, np.column_stack((np.ones(len(at), np.int64), points[at])))
    return out


def entry_codes(points: np.ndarray, entries: np.ndarray, tree: EntryTree) -> np.ndarray:
    """The nearest entry of each point."""
    settled, at, best = nearest_entries(points, entries, tree)
    out = np.zeros(len(points), np.int64)
    out[at] = best
    for level, node, entry in settled:
        starts = edges(len(points), level)
        sizes = np.diff(starts)[node]
        out[np.repeat(starts[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.repeat(entry, sizes)
    return out


def _blocks(rows: DataFrame, parts: int, width: int, scale: float) -> DataFrame:
    """Vectors as whole numbers, in blocks with the order of each part's tree."""
    limit = math.isqrt(2**60 // width)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(pa.chunked_array([batch.column(2)]), width)
            points = np.clip(np.floor(vectors * scale), -limit, limit).astype(np.int64)
            cut = points.reshape(len(points), parts, -1)
            orders = np.stack([point_order(cut[:, i]) for i in range(parts)])
            rows = [pa.ListArray.from_arrays(pa.array([0, len(points)], pa.int32()), x) for x in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*rows, *(pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (points, orders))],
                                             ["ids", "labels", "points", "orders"])

    kinds = [rows.schema[x].dataType.simpleString() for x in ("id", "label")]
    return rows.select("id", "label", "vector").mapInArrow(build, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, points binary, orders binary")


def _opened(points: bytes, orders: bytes, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each part of a block's vectors: its points in the order of their tree, and that order."""
    orders = np.frombuffer(orders, np.int32).reshape(parts, -1)
    points = np.frombuffer(points, np.int32).astype(np.int64).reshape(orders.shape[1], parts, -1)
    for i, order in enumerate(orders):
        yield points[order, i], order


def compressed(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256.0,
               id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``id, label, code, error`` of each usable vector, and the codebooks (parts, entries, components).

    Components become ``floor(scale * x)`` and are cut into ``parts`` equal parts.  Each
    codebook starts with the parts of the vectors with the smallest ids, and is
    fitted in ``rounds``.  ``code`` (BINARY) has a byte for each part, the number of
    its nearest entry, and ``error`` is the sum of squared distances to them.

    Vectors that are null or hold null or infinite components or NaN are left out,
    and so are rows without an id.  Short vectors count as filled up with zeros.
    Whole numbers are held within bounds that keep all sums exact: about 134 million
    for 64 components.  Equal ids are told apart by their vectors.
    """
    if not 0 < entries <= 256:
        raise ValueError("A code has one byte for each part, so a codebook has 1 to 256 entries.")
    vector = F.col(vector_column).cast("array<double>")
    rows = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector")).where(
        "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    width = max(1, -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)) * parts
    limit = math.isqrt(2**60 // width)
    first = [x["vector"] + [0.0] * (width - len(x["vector"])) for x in rows.orderBy("id", "vector").limit(entries).collect()]
    books = np.clip(np.floor(np.array(first).reshape(-1, width) * scale), -limit, limit).astype(np.int64)
    books = np.ascontiguousarray(books.reshape(len(first), parts, width // parts).transpose(1, 0, 2))
    blocks = written(_blocks(rows, parts, width, scale), "vector-blocks")

    for _ in range(rounds if len(first) else 0):
        trees = [entry_tree(x) for x in books]

        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books, trees: list[EntryTree] = trees) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for points, orders in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    for i, (some, _) in enumerate(_opened(points, orders, parts)):
                        total[i] += entry_sums(some, books[i], trees[i])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

        sums = blocks.select("points", "orders").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        total = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for x in sums.collect():
            total[x["place"]] = x["total"]
        total = total.reshape(*books.shape[:2], -1)
        used = total[..., :1] > 0
        books = np.where(used, total[..., 1:] // np.where(used, total[..., :1], 1), books)

    trees = [entry_tree(x) for x in books] if len(first) else []

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (batch.column(i).slice(row, 1).flatten() for i in (0, 1))
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for i, (some, order) in enumerate(_opened(*(batch.column(x)[row].as_py() for x in (2, 3)), parts)):
                    found = entry_codes(some, books[i], trees[i])
                    codes[order, i] = found
                    error[order] += ((some - books[i][found])**2).sum(1)
                body = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer((np.arange(len(ids) + 1) * parts).astype(np.int32)), pa.py_buffer(codes)])
                yield pa.RecordBatch.from_arrays([ids, labels, body, pa.array(error)], ["id", "label", "code", "error"])

    kinds = [rows.schema[x].dataType.simpleString() for x in ("id", "label")]
    return blocks.mapInArrow(code, f"id {kinds[0]}, label {kinds[1]}, code binary, error long"), books


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's code and error, its label's total error and a checksum of the codebooks."""
    codes, books = compressed(table(spark, root, "embeddings"))
    codes = written(codes, "codes")
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # A label may belong to a large part of all rows, so its total is met in several places.
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).withColumn("salt", salt)
    rows = codes.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return rows.join(totals, (F.col("part") == F.col("salt")) & F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
