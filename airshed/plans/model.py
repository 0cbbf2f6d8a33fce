"""Fire cause model: predict the cause of fires reported as Missing/Undefined.

A random forest (Spark MLlib) is trained on the current fire records with a
known cause, from discovery month and hour, state, size, owner and location.
Training and scoring are distributed; features are built with DataFrame
expressions and MLlib transformers, never collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed.functions import doy_to_date
from airshed.functions.codes import NOT_AVAILABLE
from airshed.plans.fires import fire_report_upsert

UNKNOWN_CAUSE = "Missing/Undefined"
HOLDOUT_MODULUS = 10
SEED = 20240611


def cause_features(current: DataFrame) -> DataFrame:
    """Model inputs: month and hour of discovery, state, owner, size, location."""
    start = doy_to_date("fire_year", "discovery_doy")
    hour = F.substring(F.lpad(F.col("discovery_time"), 4, "0"), 1, 2).try_cast("int")
    return current.select(
        "fod_id", "stat_cause_descr",
        F.coalesce(F.when(start != NOT_AVAILABLE, F.month(F.to_date(start))), F.lit(0))
        .cast("double").alias("month"),
        F.coalesce(hour, F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.col("state"), F.lit("")).alias("state"),
        F.coalesce(F.col("owner_descr"), F.lit("")).alias("owner"),
        F.log1p(F.greatest(F.col("fire_size"), F.lit(0.0))).alias("log_size"),
        F.coalesce(F.col("latitude"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("longitude"), F.lit(0.0)).alias("lon"))


def _pipeline(categories: int) -> Pipeline:
    """``categories``: most distinct values of a text feature; each needs a bin."""
    stages = [
        StringIndexer(inputCol="state", outputCol="state_ix", handleInvalid="keep"),
        StringIndexer(inputCol="owner", outputCol="owner_ix", handleInvalid="keep"),
        StringIndexer(inputCol="stat_cause_descr", outputCol="label", handleInvalid="keep"),
        VectorAssembler(inputCols=["month", "hour", "state_ix", "owner_ix", "log_size",
                                   "lat", "lon"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40,
                               maxDepth=8, maxBins=max(64, categories + 1), seed=SEED),
    ]
    return Pipeline(stages=stages)


def predict_causes(current: DataFrame, report: Observation | None = None) -> DataFrame:
    """Learn from the labelled fires outside the hold-out; predict all others.

    Returns (fod_id, predicted_cause). ``report`` receives, once the result is
    computed, the hold-out's ``accuracy`` and the ``baseline``: that of always
    predicting the commonest cause. Both are NULL without a hold-out.
    """
    feats = cause_features(current)
    labelled = F.col("stat_cause_descr") != UNKNOWN_CAUSE
    holdout = F.col("fod_id") % HOLDOUT_MODULUS == 0
    train = feats.where(labelled & ~holdout)
    most = train.agg(F.greatest(F.countDistinct("state"), F.countDistinct("owner"))).first()[0]
    model = _pipeline(most).fit(train)
    causes = model.stages[2].labels  # the commonest first
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_cause", labels=causes)
    scored = to_name.transform(model.transform(feats.where(~labelled | holdout)))
    scored = scored.select("fod_id", "predicted_cause", "stat_cause_descr")
    if report is not None:
        def share(predicted: Column) -> Column:
            return F.avg(F.when(labelled, (predicted == F.col("stat_cause_descr")).cast("double")))
        scored = scored.observe(report, share(F.col("predicted_cause")).alias("accuracy"),
                                share(F.lit(causes[0])).alias("baseline"))
    return scored.select("fod_id", "predicted_cause")


def fire_cause_model(spark: SparkSession, root: str, report: Observation | None = None) -> DataFrame:
    """Predicted cause of every hold-out and every unlabelled fire."""
    return predict_causes(fire_report_upsert(spark, root), report)
