"""Charge dispersion statistics: quantiles, outliers and means that exclude outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.operators.clipping import compute_clipped_means
from lanemark.operators.joins import skew_join
from lanemark.operators.ranking import compute_exact_percentiles
from lanemark.plans.charges import ORDER_NUMBER_COLUMN
from lanemark.sources.scratch import materialize

ROUTE_YEAR_KEYS = ("route_key", "rate_class", "ship_year")

_RATE_QUANTILES = {"p10_rate": 0.1, "p50_rate": 0.5, "p90_rate": 0.9}


def compute_rate_quantiles(
    routed_amounts: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute p10, p50 and p90 amounts per route and rate class, with relative rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("amount", list(_RATE_QUANTILES.values()), accuracy)
    return (
        routed_amounts.groupBy("route_key", "rate_class")
        .agg(F.count("*").alias("charge_count"), quantiles.alias("band"))
        .withColumns(
            {name: F.col("band")[index] for index, name in enumerate(_RATE_QUANTILES)}
        )
        .drop("band")
    )


def find_charge_outliers(
    routed_amounts: DataFrame, mad_threshold: int = 5, min_charges: int = 5
) -> DataFrame:
    """Find charges more than ``mad_threshold`` median absolute deviations from their route, class and year median."""
    charges = materialize(
        routed_amounts.select(*ROUTE_YEAR_KEYS, ORDER_NUMBER_COLUMN, "amount")
    )
    medians = compute_exact_percentiles(
        charges, ROUTE_YEAR_KEYS, "amount", {"median_amount": 0.5}
    )
    medians = materialize(
        medians.filter(F.col("value_count") >= min_charges).drop("value_count")
    )
    deviations = skew_join(charges, medians, ROUTE_YEAR_KEYS).withColumn(
        "gap", F.abs(F.col("amount") - F.col("median_amount"))
    )
    median_deviations = compute_exact_percentiles(
        deviations, ROUTE_YEAR_KEYS, "gap", {"median_deviation": 0.5}
    )
    return (
        skew_join(
            deviations,
            median_deviations.filter(F.col("median_deviation") > 0),
            ROUTE_YEAR_KEYS,
        )
        .filter(F.col("gap") > F.col("median_deviation") * mad_threshold)
        .select(
            *charges.columns,
            F.col("median_amount").cast("double"),
            F.col("median_deviation").cast("double"),
            F.when(F.col("amount") > F.col("median_amount"), "HIGH")
            .otherwise("LOW")
            .alias("side"),
        )
    )


def compute_clipped_rates(
    routed_amounts: DataFrame, max_deviations: float = 2.5
) -> DataFrame:
    """Compute the mean per route, class and year before and after removing outliers (surcharges, credits, typos)."""
    return compute_clipped_means(
        routed_amounts, ROUTE_YEAR_KEYS, "amount", max_deviations
    ).withColumnsRenamed(
        {
            "value_count": "charge_count",
            "raw_mean": "raw_rate",
            "clipped_mean": "clipped_rate",
        }
    )
