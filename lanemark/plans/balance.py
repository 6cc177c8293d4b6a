"""Cost balance calculation: an order's most realistic alternative cost minus its fleet cost."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanemark.functions.money import AMOUNT_TYPE
from lanemark.params import Params


class AlternativeCostRule(NamedTuple):
    """The source of an alternative cost and the orders it applies to."""

    key: int
    priority: int
    name: str
    category: str
    is_fallback: bool
    cost_column: str | None
    orders: Literal["any", "spot", "non_spot"]


# Comparison rules in priority order (most realistic first), with their report labels.
RULES = (
    AlternativeCostRule(
        1,
        1,
        "Earlier Assigned",
        "Previous assignment",
        False,
        "earlier_assigned_cost",
        "any",
    ),
    AlternativeCostRule(
        2, 2, "Lowest Bid", "Spot market", False, "lowest_spot_bid", "spot"
    ),
    AlternativeCostRule(
        3, 3, "Spot Rate", "Historical average", True, "avg_spot_rate_cost", "spot"
    ),
    AlternativeCostRule(
        4,
        4,
        "Non-Spot Rate",
        "Historical average",
        True,
        "avg_non_spot_rate_cost",
        "non_spot",
    ),
    AlternativeCostRule(
        5,
        5,
        "Rank 1 Carrier",
        "Contracted carrier ranking",
        True,
        "rank_1_carrier_cost",
        "non_spot",
    ),
)
NO_COMPARISON = AlternativeCostRule(
    6, 99, "No Comparison", "Data quality / missing benchmark", True, None, "any"
)

_EXPLANATIONS = {
    1: "Price agreed with the outside carrier from which the fleet took the order.",
    2: "Cheapest offer that the spot market made for this very order.",
    3: "Mean spot price of comparable orders; this order drew no usable offer.",
    4: "Mean contract price of comparable orders.",
    5: "Contract rate of the carrier that would have been asked first.",
    6: "Nothing realistic to compare with; the order has no balance.",
}

BALANCE_COLUMNS = (
    "order_key",
    "order_id",
    "route_key",
    "ship_date",
    "is_spot",
    "df_cost_corrected",
    "cost_balance_source_key",
    "is_fallback",
    "alternative_cost",
    "cost_balance",
    "cost_overrun",
)


def is_entered_as_spot() -> Column:
    """Return whether the planner entered the order as spot (case-insensitive). Null counts as non-spot."""
    return F.lower("tender_type").eqNullSafe("spot")


def compute_cost_balance(alternative_cost: Column, params: Params) -> Column:
    """Return the alternative cost minus the fleet cost. A positive balance means the fleet saved money."""
    fleet_cost = F.col("df_cost_corrected")
    if params.missing_fleet_cost == "zero":
        fleet_cost = F.zeroifnull(fleet_cost)
    return (alternative_cost - fleet_cost).cast(AMOUNT_TYPE)


def with_alternative_cost(fact: DataFrame) -> DataFrame:
    """Add the first non-null cost among the rules that apply to each order. Zero is a valid cost."""
    conditions = {
        "any": F.lit(True),
        "spot": F.col("is_spot"),
        "non_spot": ~F.col("is_spot"),
    }
    costs = {
        rule.key: F.when(
            conditions[rule.orders], F.col(rule.cost_column).cast(AMOUNT_TYPE)
        )
        for rule in RULES
    }
    rule_keys = [F.when(cost.isNotNull(), key) for key, cost in costs.items()]
    fallback_keys = [rule.key for rule in (*RULES, NO_COMPARISON) if rule.is_fallback]
    return (
        fact.withColumn("is_spot", is_entered_as_spot())
        .withColumns(
            {
                "cost_balance_source_key": F.coalesce(
                    *rule_keys, F.lit(NO_COMPARISON.key)
                ),
                "alternative_cost": F.coalesce(*costs.values()),
            }
        )
        .withColumn("is_fallback", F.col("cost_balance_source_key").isin(fallback_keys))
    )


def with_balance(fact: DataFrame, params: Params) -> DataFrame:
    """Add the alternative cost, ``cost_balance`` and its negation ``cost_overrun``, which shows losses as positive."""
    balance = compute_cost_balance(F.col("alternative_cost"), params)
    return with_alternative_cost(fact).withColumns(
        {"cost_balance": balance, "cost_overrun": -balance}
    )


def build_rule_dimension(spark: SparkSession) -> DataFrame:
    """Build the dimension table of the six comparison rules."""
    rows = (
        F.struct(
            F.lit(rule.key).alias("cost_balance_source_key"),
            F.lit(rule.name).alias("cost_balance_source"),
            F.lit(rule.category).alias("source_category"),
            F.lit(rule.priority).alias("rule_priority"),
            F.lit(rule.is_fallback).alias("is_fallback"),
            F.lit(_EXPLANATIONS[rule.key]).alias("business_explanation"),
        )
        for rule in (*RULES, NO_COMPARISON)
    )
    return spark.tvf.inline(F.array(*rows))
