"""Active contract rates by route and ship date.

Contracts are joined to distinct route and date pairs rather than to individual orders, so the cost of the range join
does not grow with a route's order volume and no route becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.operators.joins import skew_join
from lanemark.params import Params
from lanemark.plans.balance import compute_cost_balance

ROUTE_DAY_KEYS = ("route_key", "ship_date")


def contracts_in_force(
    df: DataFrame, contracts: DataFrame, on: Sequence[str] = ("route_key",)
) -> DataFrame:
    """Return the active contracts with a positive rate for each distinct join key (``on``) and ``ship_date``."""
    ship_date = F.col("ship_date")
    distinct_keys = df.select(*on, ship_date).distinct()
    return distinct_keys.join(contracts.filter(F.col("rate_eur") > 0), list(on)).filter(
        (F.col("valid_from") <= ship_date)
        & (F.isnull("valid_to") | (ship_date < F.col("valid_to")))
    )


def get_latest_contract() -> Column:
    """Return an aggregate that selects the contract with the latest start date, which supersedes overlapping ones."""
    return F.max(F.struct("valid_from", "contract_key", "carrier_key", "rate_eur"))


def rank_1_rates(routed_orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the rank 1 carrier's contract per route and ship date, with no fallback to other ranks."""
    return (
        contracts_in_force(routed_orders, contracts.filter(F.col("carrier_rank") == 1))
        .groupBy(*ROUTE_DAY_KEYS)
        .agg(get_latest_contract().alias("contract"))
        .select(
            *ROUTE_DAY_KEYS,
            "contract.contract_key",
            "contract.carrier_key",
            F.col("contract.rate_eur").alias("rank_1_carrier_cost"),
        )
    )


def rank_1_carrier_cost(routed_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the rank 1 carrier's contract and rate for every order that has one."""
    orders_with_rates = skew_join(routed_orders, rates, ROUTE_DAY_KEYS)
    return orders_with_rates.select(
        "order_key", "contract_key", "carrier_key", "rank_1_carrier_cost"
    )


def with_cheapest_contract(
    routed_orders: DataFrame, contracts: DataFrame, params: Params
) -> DataFrame:
    """Compare each order the traditional way: with the cheapest contract in force, whether or not it was on offer."""
    cheapest_rates = (
        contracts_in_force(routed_orders, contracts)
        .groupBy(*ROUTE_DAY_KEYS)
        .agg(
            F.count("*").alias("contracts_in_force"),
            F.min("rate_eur").alias("cheapest_rate"),
            F.min(F.struct("rate_eur", "carrier_key"))["carrier_key"].alias(
                "carrier_key"
            ),
        )
    )
    return (
        skew_join(routed_orders, cheapest_rates, ROUTE_DAY_KEYS, "left")
        .fillna({"contracts_in_force": 0})
        .withColumn(
            "baseline_balance", compute_cost_balance(F.col("cheapest_rate"), params)
        )
    )
