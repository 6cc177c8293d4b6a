"""Model external carrier rates as the product of a base rate per route and a monthly price index."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import month_to_index
from lanemark.operators.gram import compute_gram_matrix
from lanemark.sources.scratch import materialize


def fit_route_month_effects(
    routed_amounts: DataFrame, l2_penalty: float = 1.0
) -> DataFrame:
    """Estimate ``price_index`` and ``fitted_rate`` per route for all months of its rate class, even without charges.

    Fits ``ln(amount) = route level + month effect`` by least squares. Adding ``l2_penalty`` times the squared month
    effects to the loss makes the solution unique even when routes have no month in common.
    """
    class_month_index = month_to_index("year_month") * 2 + (
        F.col("rate_class") == "SPOT"
    ).cast("int")
    route_stats = materialize(
        routed_amounts.filter(F.col("amount") > 0)
        .groupBy("rate_class", "route_key", "year_month")
        .agg(F.count("*").alias("charges"), F.sum(F.log("amount")).alias("log_sum"))
        .groupBy("rate_class", "route_key")
        .agg(
            F.collect_list(
                F.struct(
                    "year_month", class_month_index.alias("slot"), "charges", "log_sum"
                )
            ).alias("months"),
            F.sum("charges").alias("route_charges"),
            (F.sum("log_sum") / F.sum("charges")).alias("route_mean"),
        )
    )
    effects_by_class = F.from_json(
        F.lit(json.dumps(_solve_month_effects(route_stats, l2_penalty))),
        "map<string,map<string,double>>",
    )
    month_effects = effects_by_class[F.col("rate_class")]
    weighted_effect_sum = F.aggregate(
        "months",
        F.lit(0.0),
        lambda acc, month: acc + month["charges"] * month_effects[month["year_month"]],
    )
    route_levels = route_stats.select(
        "rate_class",
        "route_key",
        F.map_from_arrays("months.year_month", "months.charges").alias("counts"),
        (F.col("route_mean") - weighted_effect_sum / F.col("route_charges")).alias(
            "level"
        ),
    )
    return route_levels.select(
        "*", F.explode(month_effects).alias("year_month", "effect")
    ).select(
        "rate_class",
        "route_key",
        "year_month",
        F.zeroifnull(F.try_element_at("counts", "year_month")).alias("charge_count"),
        F.exp("effect").alias("price_index"),
        F.exp(F.col("level") + F.col("effect")).alias("fitted_rate"),
    )


def _solve_month_effects(
    route_stats: DataFrame, l2_penalty: float
) -> dict[str, dict[str, float]]:
    """Solve the normal equations exactly and return the month effects by rate class and month.

    A route's optimal level is determined by the month effects, so the levels can be eliminated. Spark aggregates the
    reduced system, which has one equation per rate class and month regardless of the number of routes and charges.
    """
    month_stats = sorted(
        route_stats.select("rate_class", "route_mean", F.inline("months"))
        .groupBy("slot", "rate_class", "year_month")
        .agg(
            F.sum("charges").alias("charges"),
            F.sum(F.col("log_sum") - F.col("charges") * F.col("route_mean")).alias(
                "excess"
            ),
        )
        .collect()
    )
    vectors = route_stats.select(
        "months.slot", "months.charges", 1 / F.col("route_charges")
    ).toDF("ids", "values", "weight")
    gram_matrix = compute_gram_matrix(vectors).toArrow()
    row_idx, col_idx = (
        np.searchsorted(
            [month.slot for month in month_stats], gram_matrix[name].to_numpy()
        )
        for name in "ij"
    )
    normal_matrix = np.diag(
        [month.charges + float(l2_penalty) for month in month_stats]
    )
    normal_matrix[row_idx, col_idx] -= gram_matrix["value"].to_numpy()

    effects_by_class: dict[str, dict[str, float]] = {}
    for month, effect in zip(
        month_stats,
        np.linalg.solve(normal_matrix, [month.excess for month in month_stats]),
        strict=True,
    ):
        effects_by_class.setdefault(month.rate_class, {})[month.year_month] = effect
    return effects_by_class
