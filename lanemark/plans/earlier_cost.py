"""Earlier assigned cost: the price agreed with an order's last external carrier before the fleet took it over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import epoch_seconds
from lanemark.operators.joins import skew_join
from lanemark.params import Params
from lanemark.plans.changes import net_amount_changes

COST_COLUMNS = (
    "order_id",
    "earlier_assigned_cost",
    "earlier_assigned_carrier_id",
    "change_timestamp",
    "source_currency",
)


def cost_candidates(
    takeovers: DataFrame, changes: DataFrame, params: Params
) -> DataFrame:
    """Compute two cost candidates in a single pass for each taken-over order with an amount change.

    ``main`` is the latest positive price set while the external carrier was assigned, or null if there is none.
    ``fallback`` is the order's price before its first amount change.
    """
    changed_at = F.col("change_timestamp")
    in_external_period = (changed_at >= F.col("external_start")) & (
        changed_at < F.col("external_end")
    )

    def build_candidate(sort_key: Column, amount_col: str) -> Column:
        return F.struct(
            sort_key.alias("preference"),
            "change_number",
            F.col(amount_col).alias("cost"),
            "source_currency",
            changed_at,
        )

    latest_first = epoch_seconds(changed_at)
    earliest_first = -epoch_seconds(changed_at)
    return (
        net_amount_changes(skew_join(changes, takeovers, "order_id"), params)
        .groupBy("order_id")
        .agg(
            F.max("earlier_carrier_id").alias("earlier_assigned_carrier_id"),
            F.max(
                F.when(
                    in_external_period & (F.col("amount_eur") > 0),
                    build_candidate(latest_first, "amount_eur"),
                )
            ).alias("main"),
            F.max(build_candidate(earliest_first, "previous_amount_eur")).alias(
                "fallback"
            ),
        )
    )


def select_candidate_cost(candidates: DataFrame, candidate: Column) -> DataFrame:
    """Extract the cost columns from the ``candidate`` struct, dropping orders where it is null."""
    return candidates.filter(candidate.isNotNull()).withColumns(
        {
            "earlier_assigned_cost": candidate["cost"],
            "change_timestamp": candidate["change_timestamp"],
            "source_currency": candidate["source_currency"],
        }
    )


def chosen_costs(candidates: DataFrame) -> DataFrame:
    """Select the main candidate if present, else the fallback. The selection is final even if its cost is unusable."""
    selected_costs = select_candidate_cost(candidates, F.coalesce("main", "fallback"))
    return selected_costs.select(
        *COST_COLUMNS, F.isnotnull("main").alias("is_main_match")
    )


def is_usable_cost(params: Params) -> Column:
    return F.col("earlier_assigned_cost") >= params.min_earlier_cost


def earlier_assigned_cost(
    selected_costs: DataFrame, excluded_orders: DataFrame, params: Params
) -> DataFrame:
    """Return the selected costs that meet the minimum, excluding orders whose price was stale at takeover."""
    return (
        selected_costs.filter(is_usable_cost(params))
        .join(excluded_orders, "order_id", "left_anti")
        .select(*COST_COLUMNS)
    )
