"""Reading the feed's tables and writing the job's own tables.

``FeedTables`` reads a folder that holds one Parquet table per name
(``<root>/<name>.parquet``).  ``TableStore`` is a writable folder of Parquet
tables with append, replace and replace-partitions writes; every write goes
through Spark's file-commit protocol, so a lost executor never leaves half a
table behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.session import apply_required_conf


class FeedTables:
    """The tables a feed delivers, one Parquet table per name below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        apply_required_conf(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    # The four silver tables, under the names the feed uses.
    def competitions(self) -> DataFrame:
        return self.read("competition_seasons", schemas.COMPETITIONS)

    def matches(self) -> DataFrame:
        return self.read("match_records", schemas.MATCHES)

    def events(self) -> DataFrame:
        return self.read("match_events", schemas.EVENTS)

    def lineups(self) -> DataFrame:
        return self.read("starting_lineups", schemas.LINEUPS)

    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    def manifest(self) -> DataFrame:
        return self.read("match_manifest")

    def squad_sheets(self) -> DataFrame:
        return self.read("squad_sheets")


# Silver tables partitioned by snapshot date; one folder per load day keeps
# files large and lets date-bounded reads prune whole folders.
DATE_PARTITIONED = {"events", "lineups"}



def partitioned_writer(name: str, rows: DataFrame, mode: str):
    """A writer that lays silver tables out by snapshot date.

    Rows of one date come together first, so a load leaves few files for each
    date; adaptive execution splits a large date over several tasks.
    """
    if name in DATE_PARTITIONED and "ingestion_date" in rows.columns:
        rows = rows.sparkSession.sql("SELECT /*+ REBALANCE(ingestion_date) */ * FROM {rows}", rows=rows)
        return rows.write.mode(mode).partitionBy("ingestion_date")
    return rows.write.mode(mode)


# Hash-bucket column of tables whose rows are replaced per key.
BUCKET_COLUMN = "key_bucket"


class TableStore:
    """A writable folder of Parquet tables (``<root>/<name>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table on first write."""
        partitioned_writer(name, df, "append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        partitioned_writer(name, df, "overwrite").option("partitionOverwriteMode", "static") \
            .parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, by: list[str]) -> None:
        """Replace only the partitions (values of ``by``) that ``df`` holds."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*by).parquet(self.path(name))

    def replace_keys(self, name: str, rows: DataFrame, key: str, buckets: int = 64) -> None:
        """Replace every ``key`` value present in ``rows``; other keys stay.

        The table is partitioned by a hash bucket of ``key``.  Only buckets
        that ``rows`` touches are rewritten: their surviving rows plus the
        new rows are staged first, then swapped in with a dynamic partition
        overwrite, so the table is never read and overwritten in one job.
        """
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias(BUCKET_COLUMN)
        incoming = rows.select("*", bucket)
        if self.exists(name):
            old = self.spark.read.parquet(self.path(name))
            touched = incoming.select(BUCKET_COLUMN).distinct()
            kept = (old.join(touched, BUCKET_COLUMN, "left_semi")
                    .join(incoming.select(key).distinct(), key, "left_anti"))
            merged = incoming.unionByName(kept.select(*incoming.columns))
        else:
            merged = incoming
        staging = f"{self.root}/_staging/{name}/{uuid.uuid4().hex}"
        merged.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(staging)
        staged = self.spark.read.parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(BUCKET_COLUMN).parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; with ``schema`` the read needs no inference (empty tables work)."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)
