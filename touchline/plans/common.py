"""Helpers shared by the runnable jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from touchline.session import new_run_dir, warehouse_root
from touchline.sources.lasting import LastingTables
from touchline.sources.tables import FeedTables, TableStore


def feed(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(spark, root)


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh table store for one run of ``job`` in the warehouse."""
    return TableStore(spark, new_run_dir(spark, job))


def lasting_tables(spark: SparkSession, root: str, job: str) -> LastingTables:
    """The tables that ``job`` keeps from run to run for the feed at ``root``."""
    feed_name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return LastingTables(spark, f"{warehouse_root(spark)}/feeds/{feed_name}/{job}")
