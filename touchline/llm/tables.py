"""Tables and intermediate results shared by the jobs of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The shuffle files of the write are dropped as soon as it ends.  ``batch_rows``
    bounds the rows that Python gets at once, for tables with long rows.
    """
    spark = df.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    path = f"{shared.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    settings = {CLEANUP: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {x: spark.conf.get(x, None) for x in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(path)
    table.written_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made and that nothing reads any more."""
    for table in tables:
        session = table.sparkSession
        path = session._jvm.org.apache.hadoop.fs.Path(table.written_path)
        path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)


def order_key(column: str | Column) -> Column:
    """An integer id as LONG; rows without one come after all others."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("long"), F.lit(2**63 - 1))
