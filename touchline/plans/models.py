"""Approximate dashboards and learned enrichments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import approx as A
from touchline.operators import snapshots as S
from touchline.operators import xg
from touchline.plans.common import feed, run_store
from touchline.plans.loading import newest_event_files

SAMPLE_SEED, SAMPLE_FRACTION = 42, 0.01


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    t = feed(spark, root)
    return A.approx_distinct_players(S.current_matches(t.matches()), t.events())


def approx_location_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_location_quantiles(feed(spark, root).events())


def stratified_event_sample(spark: SparkSession, root: str, seed: int = SAMPLE_SEED,
                            fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A reproducible ~1% Bernoulli sample of event rows, rows unchanged.

    Each draw hashes the seed, the row and its number among equal rows.  So equal
    rows are drawn independently, and the files that hold the table don't matter.
    """
    events = feed(spark, root).events()
    counted = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return A.stratified_sample(copies, seed, fraction, [F.col(c) for c in [*events.columns, "_copy"]]).select(*events.columns)


def approx_top_players(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_top_players(feed(spark, root).events())


def xg_shot_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the shot model, save it with its error report, and score every shot."""
    features = xg.shot_features(xg.shots_from_files(feed(spark, root).landed_files()))
    store = run_store(spark, "xg_shot_model")
    store.replace("shot_features", features)
    features = store.read("shot_features")
    model = xg.train_xg(features)
    model.write().overwrite().save(store.path("model"))
    scored = xg.score_xg(model, features)
    store.replace("shot_xg", scored)
    scored = store.read("shot_xg")
    store.replace("xg_errors", xg.prediction_errors(scored))
    return scored


def shot_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Conversion per team and competition season, from each match's newest event file."""
    return xg.shot_conversion(xg.team_shots_from_files(newest_event_files(feed(spark, root).landed_files())))
