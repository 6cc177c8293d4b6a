"""Regression model that predicts an order's outside carrier cost from historical charges."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanemark.estimation.features import TIME_FEATURES, clamp, time_features
from lanemark.operators.joins import skew_join
from lanemark.plans.charges import ORDER_NUMBER_COLUMN
from lanemark.plans.model import FreightModel
from lanemark.plans.scope import LANE_KEYS
from lanemark.sources.scratch import materialize
from lanemark.sources.warehouse import Warehouse

_TARIFF_FEATURES = (
    "log_distance",
    "log_distance_squared",
    "log_stops",
    "is_spot",
    "is_non_spot",
    *TIME_FEATURES,
)
# Grouping keys for the markups applied to the base tariff, in fitting order.
_MARKUP_KEYS = {"service": ("market_org", "service_request"), "lane": LANE_KEYS}

# Orders with a log-scale residual beyond this are downweighted as outliers (credits, surcharges and typos).
_RESIDUAL_CLIP = 0.25
# Shrink each markup towards zero as if this many additional orders had been billed at the base tariff.
_PRIOR_ORDERS = 5
_COST_RANGE_EUR = (0.01, 1e12)


def build_order_features(model: FreightModel, origin: date) -> DataFrame:
    """Build features for fleet orders and for outside orders with a positive ``actual_cost``.

    Only orders with a ship date and a positive distance are included.
    """
    billed = skew_join(model.shipments, model.order_bills, ORDER_NUMBER_COLUMN).groupBy(
        F.col(ORDER_NUMBER_COLUMN).alias("order_id")
    )
    billed = billed.agg(F.sum("billed_eur").cast("decimal(38,4)").alias("billed_eur"))
    orders = model.orders.filter(
        F.isnotnull("ship_date") & (F.col("total_distance_km") > 0)
    )
    orders = skew_join(
        skew_join(orders, billed, "order_id", "left"),
        model.tendering_types,
        "order_id",
        "left",
    )
    is_billed = (F.col("execution") == "OUTSIDE") & (F.col("billed_eur") > 0)
    log_distance = F.log(F.col("total_distance_km") / 500)
    features = {
        "actual_cost": F.when(is_billed, F.col("billed_eur")),
        "log_distance": log_distance,
        "log_distance_squared": log_distance**2,
        "log_stops": F.log(F.greatest("unloading_stop_count", F.lit(1))),
        **{flag: F.col(flag).eqNullSafe(True) for flag in ("is_spot", "is_non_spot")},
        **time_features(F.col("ship_date"), origin),
        **{name: F.struct(*keys) for name, keys in _MARKUP_KEYS.items()},
    }
    return orders.filter(is_billed | (F.col("execution") == "FLEET")).select(
        "order_key",
        "ship_date",
        *(value.alias(name) for name, value in features.items()),
    )


@dataclass(frozen=True)
class CostModel:
    """A base tariff, log-linear in distance, stops, rate class and time, multiplied by service and lane markups.

    Markups are stored as DataFrames and joined, so the number of lanes is not limited. Unseen lanes get no markup.
    """

    tariff: LinearRegressionModel
    markups: dict[str, DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame) -> CostModel:
        """Fit the tariff by least squares, refit once with Huber weights, then fit the markups on the residuals."""
        orders = orders.withColumns(
            {"label": F.log("actual_cost"), "weight": F.lit(1.0)}
        )
        regression = LinearRegression(
            solver="normal", regParam=1e-4, weightCol="weight"
        )
        residual = F.col("label") - F.col("prediction")
        initial_predictions = regression.fit(_assemble_features(orders)).transform(
            _assemble_features(orders)
        )
        weight = _RESIDUAL_CLIP / F.greatest(F.abs(residual), F.lit(_RESIDUAL_CLIP))
        model = cls(
            regression.fit(
                initial_predictions.select("features", "label", weight.alias("weight"))
            ),
            {},
        )
        markup = F.sum(clamp(residual, -_RESIDUAL_CLIP, _RESIDUAL_CLIP)) / (
            F.count("*") + _PRIOR_ORDERS
        )
        for name in _MARKUP_KEYS:
            model.markups[name] = materialize(
                model._log_costs(orders).groupBy(name).agg(markup.alias("markup"))
            )
        return model

    def save(self, path: str) -> None:
        self.tariff.save(f"{path}/tariff")
        for name, markups in self.markups.items():
            markups.write.parquet(f"{path}/{name}_markups")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CostModel:
        markups = {
            name: spark.read.parquet(f"{path}/{name}_markups") for name in _MARKUP_KEYS
        }
        return cls(LinearRegressionModel.load(f"{path}/tariff"), markups)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_cost`` in EUR, rounded to cents."""
        cost = F.exp(clamp(F.col("prediction"), *map(math.log, _COST_RANGE_EUR)))
        return self._log_costs(orders).select(
            *orders.columns, F.round(cost, 2).alias("predicted_cost")
        )

    def _log_costs(self, orders: DataFrame) -> DataFrame:
        predictions = self.tariff.transform(_assemble_features(orders))
        for name, markups in self.markups.items():
            predictions = skew_join(predictions, markups, name, "left")
            predictions = predictions.withColumn(
                "prediction", F.col("prediction") + F.zeroifnull("markup")
            ).drop("markup")
        return predictions


def _assemble_features(orders: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(_TARIFF_FEATURES), outputCol="features"
    ).transform(orders)


def estimate_outside_costs(
    model: FreightModel, warehouse: Warehouse, holdout_start: date
) -> DataFrame:
    """Train on outside orders shipped before ``holdout_start``, then score the rest (TEST) and all fleet orders (FLEET).

    Writes the saved model's path and its error metrics on the TEST orders to the ``outside_cost_error`` table.
    """
    orders = materialize(build_order_features(model, holdout_start))
    is_training = F.isnotnull("actual_cost") & (F.col("ship_date") < holdout_start)
    training_orders = orders.filter(is_training)
    scoring_orders = orders.filter(~is_training)
    if training_orders.isEmpty():
        model_path = None
        predictions = scoring_orders.withColumn(
            "predicted_cost", F.lit(None).cast("double")
        )
    else:
        model_path = warehouse.new_model_folder("outside_cost")
        CostModel.fit(training_orders).save(model_path)
        predictions = CostModel.load(model.spark, model_path).predict(scoring_orders)

    relative_error = F.abs(F.col("predicted_cost") / F.col("actual_cost") - 1)
    warehouse["outside_cost_error"].replace(
        predictions.agg(
            F.lit(model_path).cast("string").alias("model_folder"),
            F.count("actual_cost").alias("held_out_orders"),
            F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
            F.avg(relative_error).alias("mean_relative_error"),
        )
    )
    role = F.when(F.isnull("actual_cost"), "FLEET").otherwise("TEST")
    return predictions.select(
        "order_key", role.alias("order_role"), "actual_cost", "predicted_cost"
    )
