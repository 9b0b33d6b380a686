"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key-only side that may be broadcast (a few tens of MB of keys).
BROADCAST_MAX_ROWS = 1_000_000


def semi_join_checked(big: DataFrame, keys: DataFrame, on: str | list[str],
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``big`` whose key is in ``keys``, without shuffling ``big`` if possible.

    ``keys`` is checkpointed to the shared checkpoint folder (so it is
    computed once and survives lost executors) and counted; when it holds at
    most ``max_rows`` rows it is broadcast, so ``big`` (which may carry whole
    file contents) is filtered where it is read.  Beyond that, a shuffled
    semi join is used.
    """
    keys = keys.checkpoint()
    if keys.count() <= max_rows:
        return big.join(F.broadcast(keys), on, "left_semi")
    return big.join(keys, on, "left_semi")


def spread_small_input(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread ``df`` by ``key`` only when it arrives in fewer partitions than cores.

    Parsing whole files is CPU-heavy.  A large input already arrives in many
    scan partitions and is left alone (no shuffle of file contents); a small
    one packed into a few partitions is spread over the available cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
