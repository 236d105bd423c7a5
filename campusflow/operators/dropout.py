"""Which learners will stay away in the coming week, learned from their activity so far."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.relay import USER_LOGGEDIN

DAY_MICROS = 86_400_000_000
FEATURES = ("events", "logins", "active_days", "events_7", "active_7", "active_14", "since_last", "since_first")


def activity_before(lms_fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``user_id``, the logarithms of ``FEATURES`` and ``away`` for each user active before ``as_of``.

    Days are counted back from ``as_of``.  A user is ``away`` without any activity in the seven
    days that start there.  Activity is added up by user and day first, so that very active users
    weigh no more than others.
    """
    before = F.unix_micros(F.lit(as_of)) - F.unix_micros("created_at")
    day = F.floor((before - 1) / DAY_MICROS)
    days = (lms_fact.where("user_id is not null and created_at is not null")
            .groupBy("user_id", day.alias("day"))
            .agg(F.count("*").alias("n"), F.count(F.when(F.col("eventname") == USER_LOGGEDIN, 1)).alias("logins")))

    def within(value, last: int | None = None):
        past = F.col("day") >= 0 if last is None else F.col("day").between(0, last - 1)
        return F.when(past, value)

    figures = {"events": F.sum(within(F.col("n"))), "logins": F.sum(within(F.col("logins"))),
               "active_days": F.count(within(1)), "events_7": F.sum(within(F.col("n"), 7)),
               "active_7": F.count(within(1, 7)), "active_14": F.count(within(1, 14)),
               "since_last": F.min(within(F.col("day"))), "since_first": F.max(within(F.col("day")))}
    return (days.groupBy("user_id").agg(
        *(F.log1p(F.coalesce(x, F.lit(0))).alias(name) for name, x in figures.items()),
        (F.count(F.when(F.col("day").between(-7, -1), 1)) == 0).alias("away")).where("active_days > 0"))


def train_dropout(learners: DataFrame, path: str) -> None:
    """Fit the chance of being ``away`` by logistic regression and save the model at ``path``."""
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
             LogisticRegression(labelCol="label", regParam=0.001)]
    labelled = learners.withColumn("label", F.col("away").cast("double"))
    Pipeline(stages=steps).fit(labelled).write().overwrite().save(path)


def dropout_risk(users: DataFrame, path: str) -> DataFrame:
    """``users`` with their ``risk`` under the model saved at ``path``, also one of an earlier week."""
    scored = PipelineModel.load(path).transform(users)
    return scored.withColumn("risk", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def dropout_quality(scored: DataFrame) -> DataFrame:
    """How good the ``risk`` of users with a known outcome is: ``users``, ``ranking`` (the share of
    pairs of an away and a present user in which the former has the higher risk), ``mean_risk``
    and ``share_away``, which a well-set model brings together."""
    labelled = scored.select("risk", F.col("away").cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return labelled.agg(F.count("*").alias("users"), F.lit(evaluator.evaluate(labelled)).alias("ranking"),
                        F.avg("risk").alias("mean_risk"), F.avg("label").alias("share_away"))
