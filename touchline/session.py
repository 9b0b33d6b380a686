"""Spark session settings and the writable warehouse location.

Jobs never pick a machine-local folder: every table they write goes below the
shared checkpoint directory the cluster names in ``spark.checkpoint.dir``
(or an explicit ``touchline.warehouse.dir``), so a lost executor never takes
committed output with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "touchline.warehouse.dir"

# Settings the parsers and reports rely on.  UTC makes dates and hourly
# windows independent of the cluster's zone; duplicate JSON keys keep the
# last value, as Python's json module does.  Texts and files are long rows, so
# Python gets few at once; 10,000 of them, Spark's default, take hundreds of MB a task.
REQUIRED_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "touchline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options that change parse or time semantics."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def activate(spark: SparkSession) -> None:
    """Make ``spark`` the active session of the current thread.

    A new thread has none, and then later plans don't use what the thread persists.
    """
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables to.

    ``touchline.warehouse.dir`` wins; otherwise a ``touchline`` folder below
    the session's checkpoint directory is used.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        raise RuntimeError(
            "No writable shared folder: set spark.checkpoint.dir (or "
            f"{WAREHOUSE_CONF}) on the session before running a job that writes tables.")
    return checkpoint.rstrip("/") + "/touchline"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the warehouse root."""
    return f"{warehouse_root(spark)}/runs/{job}/{uuid.uuid4().hex}"
