"""Windows over each key's ordered rows without putting a hot key in one task.

``Window.partitionBy(key)`` sends every row of a key to one task, so one team
holding a third of all rows would hold up the whole job.  Here rows are
range-partitioned on ``(key, order...)``, so a hot key spans several
partitions; each row's position within its key is its offset inside its
partition plus the sizes of the key's runs in earlier partitions (a table
of at most partitions x keys rows).  Windows then run per ``(key, block)``
of ``BLOCK`` positions, with the last ``span`` rows of the previous block
copied in as context, so results are exact and every task holds a bounded
number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 50_000


def positions(df: DataFrame, key: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``_pos``: the 0-based position of each row within its key, in ``order``.

    ``order`` must make rows of a key distinct, so positions are well defined.
    The range-partitioned, numbered rows are checkpointed (to the session's
    checkpoint directory) so every later use sees the same numbering.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    numbered = ranged.select("*", F.spark_partition_id().alias("_part"),
                             F.monotonically_increasing_id().alias("_seq")).checkpoint()
    runs = numbered.groupBy("_part", key).agg(F.min("_seq").alias("_first"),
                                                F.count(F.lit(1)).alias("_len"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_len").over(before), F.lit(0)))
    runs = runs.select(F.col("_part").alias("_run"), F.col(key).alias("_key"), "_first", "_offset")
    joined = numbered.join(runs, (F.col("_part") == F.col("_run")) & F.col(key).eqNullSafe(F.col("_key")))
    return joined.select(*df.columns, (F.col("_offset") + F.col("_seq") - F.col("_first")).alias("_pos"))


def with_preceding(df: DataFrame, key: str, order: list[Column], span: int,
                   columns: dict[str, Column], block: int = BLOCK) -> DataFrame:
    """Add ``columns``, window expressions over ``Window.partitionBy(key)`` ordered by
    position and framed within the ``span`` preceding rows.

    Each expression in ``columns`` must be written against the window
    ``preceding_window()`` and look back at most ``span`` rows.
    """
    numbered = positions(df, key, order)
    blk = F.floor(F.col("_pos") / block)
    halo = (F.col("_pos") % block) >= block - span
    copies = numbered.select(
        "*", F.explode(F.when(halo, F.array(F.struct(blk.alias("b"), F.lit(False).alias("ctx")),
                                            F.struct((blk + 1).alias("b"), F.lit(True).alias("ctx"))))
                       .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("ctx"))))).alias("_c"))
    copies = copies.select("*", F.col("_c.b").alias("_block"), F.col("_c.ctx").alias("_ctx")).drop("_c")
    framed = copies.select("*", *[c.alias(name) for name, c in columns.items()])
    return framed.filter(~F.col("_ctx")).select(*df.columns, *columns)


def preceding_window(key: str, span: int):
    """The frame of :func:`with_preceding`: the ``span`` rows before the current one."""
    return Window.partitionBy(key, "_block").orderBy("_pos").rowsBetween(-span, -1)
