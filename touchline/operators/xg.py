"""Expected goals: a goal probability for each shot from where it was taken.

Shots are read straight from the landed event files (the silver events table
does not keep shot outcomes).  The model is a logistic regression on the
distance to the goal centre, the angle the goal mouth subtends and whether
the shot was a header, trained with Spark ML, so the fit is distributed.  With
an intercept and no penalty the fitted probabilities average to the goal
rate, which keeps the model calibrated in the large.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import jsonvalues as J
from touchline.functions import paths as P

GOAL_X, GOAL_Y, POST_HALF_WIDTH = 120.0, 40.0, 4.0
FEATURES = ["distance", "angle", "is_header"]


def shots_from_files(landed: DataFrame) -> DataFrame:
    """``path, event_id, x, y, outcome, body_part`` of every shot element."""
    files = landed.filter(F.col("path").contains("/events/"))
    is_binary = dict(files.dtypes)["content"] == "binary"
    ok = F.is_valid_utf8("content") if is_binary else F.lit(True)
    arr = F.when(ok, J.array_items(F.col("content").cast("string")))
    el = files.select("path", F.explode(arr).alias("e"))
    e = F.col("e")
    loc = J.as_array(J.get(e, "$.location"))
    number = lambda v: F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), J.as_double(v))
    x, y = (F.when(F.size(loc) == 2, number(F.get(loc, i))) for i in (0, 1))
    rows = el.select(
        "path", J.as_text(J.get(e, "$.id")).alias("event_id"),
        J.as_text(J.get(e, "$.type.name")).alias("_type"), x.alias("x"), y.alias("y"),
        J.as_text(J.get(e, "$.shot.outcome.name")).alias("outcome"),
        J.as_text(J.get(e, "$.shot.body_part.name")).alias("body_part"))
    return rows.filter((F.col("_type") == "Shot") & F.col("x").isNotNull() & F.col("y").isNotNull()
                       & F.col("outcome").isNotNull()).drop("_type")


def shot_features(shots: DataFrame) -> DataFrame:
    dx = F.lit(GOAL_X) - F.col("x")
    dy = F.lit(GOAL_Y) - F.col("y")
    distance = F.sqrt(dx * dx + dy * dy)
    left = F.atan2(F.lit(GOAL_Y + POST_HALF_WIDTH) - F.col("y"), dx)
    right = F.atan2(F.lit(GOAL_Y - POST_HALF_WIDTH) - F.col("y"), dx)
    return shots.select(
        "path", "event_id", distance.alias("distance"), F.abs(left - right).alias("angle"),
        (F.coalesce(F.col("body_part"), F.lit("")) == "Head").cast("double").alias("is_header"),
        (F.col("outcome") == "Goal").cast("bigint").alias("label"))


def train_xg(features: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            maxIter=200, tol=1e-10, standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(features.withColumn("label", F.col("label").cast("double")))


def score_xg(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.withColumn("label", F.col("label").cast("double")))
    return scored.select("path", "event_id", "distance", F.col("label").cast("bigint").alias("label"),
                         vector_to_array("probability")[1].alias("xg"))


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Mean squared error of the model and of always predicting the goal rate.

    For 0/1 labels the constant predictor's error is ``p - p^2``, so both
    numbers come from one aggregate.
    """
    agg = scored.agg(F.count(F.lit(1)).alias("shots"), F.avg("label").alias("goal_rate"),
                     F.avg("xg").alias("mean_xg"),
                     F.avg(F.pow(F.col("xg") - F.col("label"), 2)).alias("model_mse"))
    return agg.withColumn("baseline_mse", F.col("goal_rate") - F.col("goal_rate") * F.col("goal_rate"))


def shot_conversion(shots: DataFrame) -> DataFrame:
    """Shots, goals and conversion per competition season and team.

    ``shots`` comes from :func:`team_shots_from_files` over each match's
    newest event file, so re-landed snapshots do not count twice.
    """
    scored = shots.withColumn("_goal", F.col("outcome") == "Goal")
    dx = F.lit(GOAL_X) - F.col("x")
    dy = F.lit(GOAL_Y) - F.col("y")
    return scored.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if("_goal").alias("goals"),
        (F.count_if("_goal") / F.count(F.lit(1))).alias("conversion"),
        F.avg(F.sqrt(dx * dx + dy * dy)).alias("mean_distance"))


def team_shots_from_files(landed: DataFrame) -> DataFrame:
    """Shots with their team and the competition season their path names."""
    files = landed.filter(F.col("path").contains("/events/"))
    is_binary = dict(files.dtypes)["content"] == "binary"
    ok = F.is_valid_utf8("content") if is_binary else F.lit(True)
    arr = F.when(ok, J.array_items(F.col("content").cast("string")))
    el = files.select(P.path_id(F.col("path"), "competition_id").alias("competition_id"),
                      P.path_id(F.col("path"), "season_id").alias("season_id"),
                      F.explode(arr).alias("e"))
    e = F.col("e")
    loc = J.as_array(J.get(e, "$.location"))
    rows = el.select(
        "competition_id", "season_id", J.as_int(J.get(e, "$.team.id")).alias("team_id"),
        J.as_text(J.get(e, "$.type.name")).alias("_type"),
        J.as_double(F.get(loc, 0)).alias("x"), J.as_double(F.get(loc, 1)).alias("y"),
        J.as_text(J.get(e, "$.shot.outcome.name")).alias("outcome"))
    return rows.filter((F.col("_type") == "Shot") & F.col("x").isNotNull() & F.col("y").isNotNull()
                       & F.col("outcome").isNotNull() & F.col("team_id").isNotNull()).drop("_type")
