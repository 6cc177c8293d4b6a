"""Predict the probability that a carrier rejects a tender request."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.estimation.features import clamp, repartition_deterministically
from lanemark.functions.dates import timestamp_literal
from lanemark.operators.joins import skew_join
from lanemark.sources.extracts import Extracts
from lanemark.sources.scratch import materialize
from lanemark.sources.warehouse import Warehouse

# All features are categorical; null or unseen values do not contribute to the score.
_FEATURES = (
    "carrier_internal_id",
    "step_type",
    "sent_month",
    "lead_days",
    "distance_band",
)
_NUM_HASH_FEATURES = 2**15
_MAX_LEAD_DAYS = 10
_BAND_KM, _MAX_BAND = 300, 8
_DECIMALS = 4


def build_request_features(sources: Extracts) -> DataFrame:
    """Return one row per sent request, with the features known at send time and the ``rejected`` label."""
    rejections = sources["tendering_responses"].filter(
        F.col("award_status") == "REJECTED"
    )
    requests = sources["tendering_requests"].filter(F.isnotnull("sent_at")).distinct()
    for lookup, join_key in (
        (rejections.select("request_key", "award_status").distinct(), "request_key"),
        (sources["tendering_steps"], "step_key"),
        (sources["transport_orders"], "order_key"),
    ):
        requests = skew_join(requests, lookup, join_key, "left")
    return requests.select(
        "request_key",
        "sent_at",
        F.isnotnull("award_status").alias("rejected"),
        "carrier_internal_id",
        "step_type",
        F.month("sent_at").alias("sent_month"),
        clamp(F.datediff("ship_date", "sent_at"), -1, _MAX_LEAD_DAYS).alias(
            "lead_days"
        ),
        clamp(F.floor(F.col("total_distance_km") / _BAND_KM), 0, _MAX_BAND).alias(
            "distance_band"
        ),
    )


def _label() -> Column:
    return F.col("rejected").cast("double").alias("label")


def fit(requests: DataFrame) -> PipelineModel:
    """Fit a logistic regression with a standard normal prior on each coefficient.

    Requests with identical features and label are aggregated into weighted rows first, so the cost of a solver
    iteration does not grow with the number of requests.
    """
    samples = materialize(requests.groupBy(*_FEATURES, _label()).count())
    sample_count, request_count = samples.agg(F.count("*"), F.sum("count")).first()
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        categoricalCols=list(_FEATURES),
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / request_count,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        repartition_deterministically(samples, [*_FEATURES, "label"], sample_count)
    )


def predict(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score the requests, adding a ``rejection_probability`` column."""
    probability = F.round(vector_to_array(F.col("probability"))[1], _DECIMALS)
    return model.transform(requests).select(
        *requests.columns, probability.alias("rejection_probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: request count, rejection rate, mean predicted probability and ROC AUC."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rejection_probability", numBins=0
    )
    auc = evaluator.evaluate(
        predictions.select("rejection_probability", _label()).dropna()
    )
    mean_probability = F.avg("rejection_probability")
    has_both_classes = F.min("rejected") < F.max("rejected")
    return predictions.agg(
        F.count("*").alias("held_out_requests"),
        F.avg(_label()).alias("rejected_share"),
        mean_probability.alias("mean_probability"),
        F.when(has_both_classes & mean_probability.isNotNull(), auc).alias(
            "area_under_roc"
        ),
    )


def predict_rejections(
    sources: Extracts, warehouse: Warehouse, holdout_start: date
) -> DataFrame:
    """Train on the requests sent before ``holdout_start`` and score the rest.

    Writes the saved model's folder and its evaluation metrics to the ``tender_rejection_quality`` table.
    """
    requests = materialize(build_request_features(sources))
    is_training = F.col("sent_at") < timestamp_literal(holdout_start)
    training = requests.filter(is_training)
    holdout = requests.filter(~is_training)
    if training.isEmpty():
        model_folder = None
        predictions = holdout.withColumn(
            "rejection_probability", F.lit(None).cast("double")
        )
    else:
        model_folder = warehouse.new_model_folder("tender_rejection")
        fit(training).save(model_folder)
        predictions = predict(PipelineModel.load(model_folder), holdout)
    warehouse["tender_rejection_quality"].replace(
        quality(predictions).select(
            F.lit(model_folder).cast("string").alias("model_folder"), "*"
        )
    )
    return predictions.select("request_key", "rejected", "rejection_probability")
