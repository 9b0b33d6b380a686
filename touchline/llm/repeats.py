"""Find the windows of a corpus that repeat an earlier document.

Every window is served by one anchor, a shorter run inside it that equal
windows share (``windows.anchors``).  The search has three steps:

1. Count the anchors' names.  An anchor that stands in one place only serves no
   repeated window and is dropped, which leaves a small part of the corpus.
2. Bring the surviving anchors' surroundings together by name, and give each
   whole window the earliest place where it stands.
3. Windows of an anchor with more than ``hot`` occurrences are first put together
   by stretches of text.  Each stretch asks once for the earliest place of a
   window, however often it holds it, so no task gathers a common line.

Names are dealt out to buckets.  What a task has for a bucket travels as one row
of arrays, since a row for each anchor would cost far more than its few bytes.

Document order is the id; rows without an id come last.  Rows that share an id
are told apart by a 64-bit hash of their text.  Exact repeats of a row give the same
result for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import discard, order_key, written
from touchline.llm.windows import CHUNK, joined, mixed, names

HOT = 20_000
#: Anchors that a task gathers before it deals them out, and those whose surroundings it copies at once.
GATHERED, ROWS = 600_000, 100_000
#: Surroundings whose windows are named at once.
STEPS = 10_000
#: Bytes of text for each bucket, least number of buckets for all but small tables, and rows that Python gets at once.
SHARE, SPREAD, BATCH = 2 << 20, 200, 200
PLACE = "struct<doc:long,part:long,at:long>"


def _part(text: Column) -> Column:
    return F.xxhash64(F.encode(text, "utf-8")).alias("part")


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc`` and ``part`` name a document row; ``body`` is its text as UTF-8."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(order_key(id_column).alias("doc"), _part(text),
                       F.encode(text, "utf-8").alias("body"))


def repeated_spans(docs: DataFrame, symbols: Callable[[bytes], np.ndarray], window: int, inner: int,
                   within: bool, id_column: str = "doc_id", text_column: str = "text", hot: int = HOT) -> DataFrame:
    """Spans covered by windows that also start earlier.

    ``within`` also counts an earlier start in the same document.  Returns
    ``doc, part, spans``, where spans is an array of (from, to) in symbols; they
    may overlap.  Documents without repeats are left out.
    """
    keys = keyed(docs, id_column, text_column)
    kind = symbols(b"").dtype
    total = keys.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = max(1, total // SHARE, min(SPREAD, total // 100_000))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _texts(batches):
            doc, part = (batch.column(i).to_numpy() for i in (0, 1))
            for row, name, at, *_ in joined((symbols(x.as_py()) for x in batch.column(2)), window, inner):
                held.append((name, doc[row], part[row], at))
                size += len(at)
                if size >= GATHERED:
                    yield _named(held, buckets)
                    held, size = [], 0
        if size:
            yield _named(held, buckets)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in _whole_buckets(batches):
            held.append(_repeated(*(_array(group, x, kind) for x, kind in (("name", np.uint32), ("doc", np.int64), ("part", np.int64), ("at", np.int64))), within, hot))
            size += len(held[-1][0])
            if size >= GATHERED:
                yield _sent_home(held, buckets)
                held, size = [], 0
        if size:
            yield _sent_home(held, buckets)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_buckets(batches):
            yield _by_document(*(_array(group, x, np.int64) for x in ("doc", "part", "at")))

    found = keys.mapInArrow(find, "bucket long, name binary, doc binary, part binary, at binary")
    found = found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(repeated, "bucket long, doc binary, part binary, at binary")
    found = found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(by_document, "doc long, part long, at binary")
    anchors = written(found, "anchors", BATCH)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts(batches):
            doc, part = (batch.column(i).to_numpy() for i in (0, 1))
            chosen = [np.frombuffer(x, np.int64) for x in batch.column(3).to_pylist()]
            for row, name, at, first, last, held, begin in joined((symbols(x.as_py()) for x in batch.column(2)), window, inner):
                if not len(row):
                    continue
                sought = np.sort(np.concatenate([(np.int64(i) << 33) + chosen[i] for i in range(row[0], row[-1] + 1)]))
                if not len(sought):
                    continue
                mine = (row << 33) + at * 2
                spot = np.minimum(np.searchsorted(sought, mine), len(sought) - 1)
                is_hot, good = sought[spot] == mine + 1, (sought[spot] >> 1) == (mine >> 1)
                pick = np.flatnonzero(good & ~is_hot)
                for lo in range(0, len(pick), ROWS):
                    some = pick[lo:lo + ROWS]
                    order, there, edges = _bucket_order(name[some], buckets)
                    some = some[order]
                    sizes = last[some] - first[some] + window
                    ends = np.cumsum(sizes)
                    near = held[np.repeat(begin[some] + first[some] - ends + sizes, sizes) + np.arange(ends[-1])]
                    near = _blobs(near, np.concatenate(([0], ends))[edges])
                    yield _surroundings(there, [_blobs(x, edges) for x in (doc[row[some]], part[row[some]], first[some], sizes)], near=near)
                some = np.flatnonzero(good & is_hot)
                if len(some):
                    lengths = last[some] - first[some] + 1
                    each = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                    start, owner = np.repeat(first[some], lengths) + each, np.repeat(row[some], lengths)
                    long_name = names(held, window)[np.repeat(begin[some], lengths) + start]
                    order = np.lexsort((start, part[owner], doc[owner], long_name))
                    long_name, places = long_name[order], [x[order] for x in (doc[owner], part[owner], start)]
                    edges = np.concatenate(([0], np.flatnonzero(long_name[1:] != long_name[:-1]) + 1, [len(order)]))
                    # Any label will do that keeps most stretches apart.
                    stretch = np.full(len(edges) - 1, doc[row[0]] ^ part[row[0]])
                    ends = [pa.StructArray.from_arrays([pa.array(x[i]) for x in places], ["doc", "part", "at"]) for i in (edges[:-1], edges[1:] - 1)]
                    yield _surroundings(stretch, [_blobs(x, edges) for x in places], long_name=pa.array(long_name[edges[:-1]].view(np.int64)), first=ends[0], last=ends[1])

    texts = keys.join(anchors, ["doc", "part"]).select("doc", "part", "body", "at")
    near = texts.mapInArrow(surround, ", ".join(f"{x} {y}" for x, y in SURROUNDINGS.items()))
    near = written(near, "surroundings", BATCH)

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_buckets(batches):
            yield from _covered(*(_array(group, x, np.int64) for x in ("doc", "part", "at", "sizes")), _array(group, "near", kind), window, within)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_buckets(batches):
            yield _later(group, window, within)

    spans = "doc long, part long, begin long, end long"
    cold = near.where("near is not null").select("bucket", "doc", "part", "at", "sizes", "near")
    covered = cold.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(earliest, spans)
    single = near.where("near is null").select("bucket", "long_name", "doc", "part", "at", "first", "last")
    # MIN of a struct finds the earliest document and, in it, the earliest start.
    places = single.groupBy("long_name").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    places = places.where("first < last" if within else "first.doc < last.doc").select("long_name", "first")
    common = single.drop("first", "last").join(places, "long_name").select("bucket", "doc", "part", "at", "first.*").toDF(
        "bucket", "doc", "part", "at", "first_doc", "first_part", "first_at")
    common = common.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(later, spans)
    spans = covered.unionByName(common).groupBy("doc", "part").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    spans = written(spans, "spans", BATCH)
    discard(anchors, near)
    return spans


SURROUNDINGS = {"bucket": "long", "doc": "binary", "part": "binary", "at": "binary", "sizes": "binary", "near": "binary",
                "long_name": "long", "first": PLACE, "last": PLACE}
_STRUCT = pa.struct([(x, pa.int64()) for x in ("doc", "part", "at")])
_TYPES = {"long": pa.int64(), "binary": pa.binary(), PLACE: _STRUCT}


def _surroundings(bucket: np.ndarray, arrays: list[pa.Array], **more: pa.Array) -> pa.RecordBatch:
    given = dict(zip(("doc", "part", "at", "sizes"), arrays, strict=False)) | more | {"bucket": pa.array(bucket)}
    return pa.RecordBatch.from_arrays([given[x] if x in given else pa.nulls(len(bucket), _TYPES[y]) for x, y in SURROUNDINGS.items()], list(SURROUNDINGS))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together until they hold enough text to be worth a step."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(2).nbytes
        if size >= CHUNK:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _bucket_order(name: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by bucket, the buckets that occur, and where each begins, with the end."""
    # Anchors are picked by the upper bits, so only the lower ones are spread evenly.
    bucket = ((mixed(name) & np.uint64(2**32 - 1)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))
    edges = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))
    there = np.flatnonzero(np.diff(edges))
    return np.argsort(bucket, kind="stable"), there, np.concatenate((edges[there], edges[-1:]))


def _blobs(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values from each edge to the next, as bytes."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _dealt(by: np.ndarray, buckets: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket of ``by``, with what the arrays have for it."""
    order, there, edges = _bucket_order(by, buckets)
    return pa.RecordBatch.from_arrays([pa.array(there), *(_blobs(x[order], edges) for x in arrays.values())], ["bucket", *arrays])


def _named(held: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """Anchors dealt out by name."""
    name, doc, part, at = (np.concatenate(x) for x in zip(*held, strict=True))
    # Half a name is enough in a bucket: two names taken for one only cost a look at their windows.
    return _dealt(name, buckets, name=name.astype(np.uint32), doc=doc, part=part, at=at)


def _sent_home(held: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """Places dealt out by document."""
    doc, part, at = (np.concatenate(x) for x in zip(*held, strict=True))
    return _dealt(mixed(doc.view(np.uint64)) + part.view(np.uint64), buckets, doc=doc, part=part, at=at)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each bucket, from rows sorted by bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            if lo == hi:
                continue
            if held and held[-1].column(0)[0].as_py() != bucket[lo]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def _array(group: pa.Table, column: str, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(group.column(column).to_pylist()), kind)


def _repeated(name: np.ndarray, doc: np.ndarray, part: np.ndarray, at: np.ndarray, within: bool, hot: int) -> tuple[np.ndarray, ...]:
    """Places of names that stand in several: document, part, and twice the start, plus one if there are more than ``hot``."""
    by = np.argsort(name)
    same = name[by[1:]] == name[by[:-1]]
    by = by[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    by = by[np.lexsort((at[by], part[by], doc[by]))]
    name, doc, part, at = name[by], doc[by], part[by], at[by]
    # Equal rows of the table are one place.
    fresh = np.ones(len(by), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1]) | (at[1:] != at[:-1])
    name, doc, part, at = name[fresh], doc[fresh], part[fresh], at[fresh]
    _, first, which, n = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
    good = n > 1
    if not within:
        last = np.zeros(len(n), np.int64)
        last[which] = doc                      # places come by document, and the last one stays
        good &= doc[first] < last
    keep = good[which]
    return doc[keep], part[keep], (at * 2 + (n > hot)[which])[keep]


def _by_document(doc: np.ndarray, part: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """One row for each document, with its places."""
    by = np.lexsort((part, doc))
    doc, part = doc[by], part[by]
    edges = np.concatenate(([0], np.flatnonzero((doc[1:] != doc[:-1]) | (part[1:] != part[:-1])) + 1, [len(doc)]))
    return pa.RecordBatch.from_arrays([pa.array(doc[edges[:-1]]), pa.array(part[edges[:-1]]), _blobs(at[by], edges)], ["doc", "part", "at"])


def _covered(doc: np.ndarray, part: np.ndarray, at: np.ndarray, sizes: np.ndarray, symbols: np.ndarray,
             window: int, within: bool) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose content also stands earlier, for all surroundings of some anchors."""
    # Names are made piece by piece, since their steps take many times the symbols' memory.
    windows, ends, pieces = sizes - window + 1, np.cumsum(sizes), []
    for lo in range(0, len(doc), STEPS):
        some = slice(lo, lo + STEPS)
        base = ends[lo] - sizes[lo]
        shift = ends[some] - sizes[some] - base - np.cumsum(windows[some]) + windows[some]
        pieces.append(names(symbols[base:ends[some][-1]], window)[np.repeat(shift, windows[some]) + np.arange(windows[some].sum())])
    order = np.lexsort((at, part, doc))
    before = (np.cumsum(windows) - windows)[order]
    doc, part, at, windows = doc[order], part[order], at[order], windows[order]
    row = np.repeat(np.arange(len(doc)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    name = np.concatenate(pieces)[before[row] + step]
    del pieces
    # Rows come by document, part and start, so the first of equal names is the earliest place.
    by = np.argsort(name, kind="stable")
    head = np.concatenate(([True], name[by][1:] != name[by][:-1]))
    first = np.empty(len(by), np.int64)
    first[by] = by[np.flatnonzero(head)[np.cumsum(head) - 1]]
    start = at[row] + step
    source = row[first]
    repeated = doc[source] < doc[row]
    if within:
        sooner = (part[source] < part[row]) | ((part[source] == part[row]) & (start[first] < start))
        repeated |= (doc[source] == doc[row]) & sooner
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return
    fresh = np.concatenate(([True], (row[hit][1:] != row[hit][:-1]) | (hit[1:] != hit[:-1] + 1)))
    begin, end = hit[fresh], hit[np.concatenate((np.flatnonzero(fresh)[1:], [len(hit)])) - 1]
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[row[begin]]), pa.array(part[row[begin]]), pa.array(start[begin]), pa.array(start[end] + window)],
        ["doc", "part", "begin", "end"])


def _later(group: pa.Table, window: int, within: bool) -> pa.RecordBatch:
    """Runs of windows of a stretch of text that stand after their earliest place."""
    doc, part, at = (_array(group, x, np.int64) for x in ("doc", "part", "at"))
    each = np.array([len(x) // 8 for x in group.column("doc").to_pylist()])
    first_doc, first_part, first_at = (np.repeat(group.column(f"first_{x}").to_numpy(), each) for x in ("doc", "part", "at"))
    good = first_doc < doc
    if within:
        good |= (first_doc == doc) & ((first_part < part) | ((first_part == part) & (first_at < at)))
    doc, part, at = doc[good], part[good], at[good]
    by = np.lexsort((at, part, doc))
    doc, part, at = doc[by], part[by], at[by]
    fresh = np.ones(len(by), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1]) | (at[1:] > at[:-1] + 1)
    end = np.concatenate((fresh[1:], [True]))[:len(by)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[fresh], part[fresh], at[fresh], at[end] + window)], ["doc", "part", "begin", "end"])


def with_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row of ``docs`` as one ``row``, with the ``doc`` and ``part`` that name it."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), order_key(id_column).alias("doc"), _part(text))


def with_spans(docs: DataFrame, spans: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each ``row`` of ``docs`` with its ``spans``; null where there are none."""
    return with_keys(docs, id_column, text_column).join(spans, ["doc", "part"], "left").select("row", "spans")


def kept_flags(spans: list | None, length: int) -> np.ndarray:
    """True for each of ``length`` symbols that no span covers."""
    depth = np.zeros(length + 1, np.int64)
    if spans is not None and len(spans):
        edges = np.array([[x["begin"], x["end"]] for x in spans])
        np.add.at(depth, edges[:, 0], 1)
        np.add.at(depth, edges[:, 1], -1)
    return np.cumsum(depth[:-1]) == 0


def replaced(rows: DataFrame, results: Column, row: str = "row") -> DataFrame:
    """The columns of ``row`` and the fields of ``results``, which replace columns of the same name."""
    rows = rows.withColumn("results", results)
    new = rows.schema["results"].dataType.fieldNames()
    old = [x for x in rows.schema[row].dataType.fieldNames() if x.lower() not in {y.lower() for y in new}]
    return rows.select(*[F.col(row)[x].alias(x) for x in old], *[F.col("results")[x].alias(x) for x in new])
