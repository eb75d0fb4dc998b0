"""Customer segments and purchase forecasts for marketing."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeutil
from ..operators import customers
from ..workdirs import new_run_dir
from . import reports as rp

OUTCOME_DAYS = 30


def customer_value_scores_job(spark: SparkSession, tables_dir: str, as_of="2024-03-31") -> DataFrame:
    """Purchasing accounts with their recency, frequency and revenue, each scored from 1 to 5."""
    path = f"{new_run_dir(spark, 'customer-value')}/totals"
    customers.purchase_totals(rp.distinct_purchases(spark, tables_dir), timeutil.to_datetime(as_of).date()).write.parquet(path)
    return customers.with_value_scores(spark.read.parquet(path))


def with_outcome(transactions: DataFrame, day: dt.date) -> DataFrame:
    """Activity of every account before ``day``, and whether it purchases in the OUTCOME_DAYS from then on."""
    buyers = customers.purchased_within(transactions, day, OUTCOME_DAYS).withColumn("purchased", F.lit(True))
    return customers.activity_before(transactions, day).join(buyers, "user_id", "left").fillna(False, ["purchased"])


def train_propensity(transactions: DataFrame, cutoff: dt.date) -> PipelineModel:
    """Learns who purchases, from the last OUTCOME_DAYS before ``cutoff`` and the activity before them.

    Nothing from ``cutoff`` on is read. The model can be saved, and applied at any later day.
    """
    known = with_outcome(transactions, cutoff - dt.timedelta(days=OUTCOME_DAYS))
    features = [name for name in known.columns if name not in ("user_id", "purchased")]
    examples = known.withColumn("label", F.col("purchased").cast("double"))
    if examples.isEmpty():
        raise ValueError(f"no activity more than {OUTCOME_DAYS} days before {cutoff} to learn from")
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                             LogisticRegression(regParam=0.01)]).fit(examples)
    # A model fresh from training holds its session, which can't be sent to tasks once it has observed a query.
    path = new_run_dir(transactions.sparkSession, "propensity-model")
    model.write().save(path)
    return PipelineModel.load(path)


def score_accounts(model: PipelineModel, activity: DataFrame) -> DataFrame:
    """``activity`` with a score from 0 to 1: how likely the account is to purchase soon.

    Scores have six decimals, so that the order in which numbers were added up doesn't show.
    """
    return model.transform(activity).withColumn("score", F.round(vector_to_array("probability")[1], 6))


def purchase_propensity_job(spark: SparkSession, tables_dir: str, cutoff="2024-03-01") -> DataFrame:
    """Every account seen before ``cutoff``: its score, and whether it purchased in the OUTCOME_DAYS that followed.

    The run's folder keeps the model (``model``) and, in ``quality``, how often a purchasing
    account has the higher score in a pair with another one (area under the ROC curve).
    """
    run, day = new_run_dir(spark, "propensity"), timeutil.to_datetime(cutoff).date()
    events = rp.warehouse_transactions(rp.raw_transactions(spark, tables_dir))
    train_propensity(events, day).write().save(f"{run}/model")
    scored = score_accounts(PipelineModel.load(f"{run}/model"), with_outcome(events, day))
    scored.select("user_id", "score", "purchased").write.parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    measure = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    area = measure.evaluate(scores.withColumn("label", F.col("purchased").cast("double")))
    spark.createDataFrame([(day, area)], "cutoff date, area_under_roc double").write.parquet(f"{run}/quality")
    return scores
