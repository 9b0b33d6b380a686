"""Deal documents into shards that can be added to without moving much."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import table, written


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Jump consistent hashing of uint64 keys.

    From n to n + 1 shards, a key either stays or moves into the new shard.
    """
    keys, shard, ahead = keys.copy(), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    live = np.arange(len(keys))
    while len(live):
        shard[live] = ahead[live]
        keys[live] = keys[live] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[live] = ((shard[live] + 1) * (2.0**31 / ((keys[live] >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def sharded(rows: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard``.

    The id and the number of shards decide the shard, so rows that share an id,
    or lack one, stay together.  Slots number the rows of a shard from 0 without
    gaps.  ``grown_shard`` is the shard once there is one more.  Input columns
    stay, but for those named like a result.
    """
    rows = rows.drop("shard", "slot", "grown_shard", "part", "key")
    columns = rows.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, taken = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
            shard = jump_hash(keys, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            slot = np.empty(len(shard), np.int64)
            slot[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(taken, counts)
            taken += counts
            added = [shard.astype(np.int32), slot, jump_hash(keys, shards + 1).astype(np.int32), np.full(len(shard), part, np.int32)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, added)], [*columns, "shard", "slot", "grown_shard", "part"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = written(rows.withColumn("key", F.xxhash64(id_column)).mapInArrow(
        deal, f"{types}, shard int, slot long, grown_shard int, part int"), "shards")
    # Each task has counted its own rows; a running sum over tasks makes slots gapless.
    counts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    offsets = counts.select("shard", "part", before.alias("before"))
    return dealt.join(offsets, ["shard", "part"]).select(*columns, "shard", (F.col("slot") + F.col("before")).alias("slot"), "grown_shard")


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Each document's size, checksum, shard and place in the shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return sharded(rows, shards).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
