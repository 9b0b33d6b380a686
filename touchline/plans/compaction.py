"""Rewrite lasting tables into few files, laid out by snapshot date and match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.lasting import LastingTables

TARGET = 128 << 20


def _bytes(tables: LastingTables, name: str) -> int:
    """Size of a table's files."""
    jvm, conf = tables.spark._jvm, tables.spark._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(f"{tables.path(name)}/{x}") for x in tables.folders(name)]
    return sum(x.getFileSystem(conf).getContentSummary(x).getLength() for x in paths)


def _checksum(rows: DataFrame) -> tuple:
    """Number of rows and a sum over them that any lost, added or changed row alters."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first())


def _laid_out(rows: DataFrame, key: str, rows_per_file: int) -> tuple[DataFrame, int]:
    """``rows`` with one partition for each file to write, and their number.

    Keys fill the files of their date in order.  One that is larger than a file is split.
    """
    sizes = rows.groupBy("ingestion_date", key).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("ingestion_date").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.withColumn("part", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / rows_per_file)).withColumn(
        "pieces", F.ceil(F.col("n") / rows_per_file))
    places = places.withColumn("part", F.explode(F.sequence("part", F.col("part") + F.col("pieces") - 1))).withColumn(
        "piece", F.row_number().over(Window.partitionBy("ingestion_date", key).orderBy("part")) - 1).checkpoint()
    files = places.groupBy("ingestion_date").agg((F.max("part") + 1).alias("files")).orderBy("ingestion_date").collect()
    total, starts = 0, []
    for x in files:
        starts.append((x["ingestion_date"], total))
        total += x["files"]
    starts = rows.sparkSession.createDataFrame(starts, T.StructType([T.StructField("date", T.DateType()), T.StructField("start", T.LongType())]))
    places = places.join(F.broadcast(starts), F.col("ingestion_date").eqNullSafe(F.col("date"))).select(
        F.col("ingestion_date").alias("of_date"), F.col(key).alias("of_key"), "piece", "pieces", (F.col("start") + F.col("part")).cast("int").alias("file"))
    split = rows.withColumn("at", F.xxhash64(*rows.columns))
    found = split.join(places, F.col("ingestion_date").eqNullSafe(F.col("of_date")) & F.col(key).eqNullSafe(F.col("of_key"))
                       & (F.pmod("at", "pieces") == F.col("piece")))
    return found.repartitionById(max(total, 1), "file").sortWithinPartitions("ingestion_date", key).select(*rows.columns), total


def compact(tables: LastingTables, schemas: dict[str, tuple[T.StructType, str]], target: int = TARGET) -> DataFrame:
    """Rewrite tables partitioned by date, in files of about ``target`` bytes; report rows and files.

    ``schemas`` has each table's schema and the column whose equal rows lie together.  The
    new files replace the old ones for readers at once, after the rows were compared.
    """
    change = tables.change()
    for name, (schema, key) in schemas.items():
        old = change.read(name, schema)
        before = _checksum(old)
        per_row = _bytes(tables, name) / max(before[0], 1)
        rows, _ = _laid_out(old, key, max(1, int(target / max(per_row, 1e-9))))
        change.replace(name, rows, by_date=True)
        if _checksum(change.new_rows(name, schema)) != before:
            raise RuntimeError(f"Rewriting {name} would have changed its rows; nothing was replaced.")
    change.commit()
    reports = [tables.read(name, schema, files=True).groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file").alias("files")).select(
        F.lit(name).alias("table_name"), "ingestion_date", "rows", "files") for name, (schema, _) in schemas.items()]
    out = reports[0]
    for x in reports[1:]:
        out = out.unionByName(x)
    return out
