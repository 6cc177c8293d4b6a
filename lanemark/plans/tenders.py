"""Derive each order's tender awards and spot bids from the tendering history.

An order has rounds (``tendering_process``), a round has steps, a step has requests, and a request has responses.
Requests and responses may contain many duplicates. Both are therefore aggregated to a bounded number of rows per
request before they are joined, which lets the join reuse the aggregations' shuffles without any risk of skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.operators.joins import skew_join
from lanemark.operators.sequences import SLICE_COLUMN, find_first_after_last
from lanemark.params import Params

_ROUNDS_PER_SLICE = 65_536


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests. Rows that share a ``request_key`` are identical, so grouping by that key is sufficient."""
    return requests.groupBy("request_key").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def get_awarded_tender_events(
    fleet_orders: DataFrame,
    process: DataFrame,
    steps: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    carrier_master: DataFrame,
) -> DataFrame:
    """Return the awarded carriers per order and tender round. ``carrier_id`` is null for unknown carriers."""
    awarded_carriers = skew_join(
        responses.filter("award_status = 'AWARDED'"),
        carrier_master,
        "carrier_key",
        "left",
    )
    awarded_carriers = awarded_carriers.select("request_key", "carrier_id").distinct()
    awarded_steps = deduplicate_requests(requests, "step_key").join(
        awarded_carriers, "request_key"
    )
    fleet_steps = skew_join(
        steps, skew_join(process, fleet_orders, "order_key"), "tendering_key"
    )
    awards = skew_join(awarded_steps, fleet_steps, "step_key")
    return awards.select("order_id", "carrier_id", "tender_sequence_number").distinct()


def award_sequences(awards: DataFrame, params: Params) -> DataFrame:
    """For each order with an external award, return the last external round and the next fleet round, if any."""
    round_number = F.col("tender_sequence_number")
    is_fleet = F.col("carrier_id").isin(
        *params.dedicated_carriers, *params.shared_carriers
    )
    rounds = awards.dropna(subset=["carrier_id", "tender_sequence_number"]).select(
        "order_id",
        F.floor(round_number / _ROUNDS_PER_SLICE).alias(SLICE_COLUMN),
        F.when(~is_fleet, round_number).alias("last_external_sequence"),
        F.when(is_fleet, round_number).alias("first_internal_fleet_sequence"),
    )
    return (
        find_first_after_last(
            rounds.distinct(),
            ["order_id"],
            "last_external_sequence",
            "first_internal_fleet_sequence",
        )
        .filter(F.isnotnull("last_external_sequence"))
        .select("order_id", "last_external_sequence", "first_internal_fleet_sequence")
    )


def find_direct_fleet_orders(
    orders: DataFrame, requests: DataFrame, params: Params
) -> DataFrame:
    """Return the IDs of orders for which a planner sent a request directly to a fleet desk."""
    direct_order_keys = (
        requests.filter(F.col("carrier_internal_id").isin(*params.fleet_desks))
        .select("order_key")
        .distinct()
    )
    return orders.join(direct_order_keys, "order_key").select("order_id").distinct()


def find_tender_handovers(
    sequences: DataFrame, direct_orders: DataFrame, params: Params
) -> DataFrame:
    """Return the orders awarded to the fleet after an award to an external carrier.

    If the awards are at least ``stale_tender_gap`` rounds apart, the external price was stale when the fleet took
    over. ``is_excluded`` then excludes the order from the earlier cost, unless the fleet was requested directly.
    """
    round_gap = F.col("first_internal_fleet_sequence").cast("bigint") - F.col(
        "last_external_sequence"
    )
    return (
        sequences.filter(F.isnotnull("first_internal_fleet_sequence"))
        .join(direct_orders.withColumn("is_direct", F.lit(True)), "order_id", "left")
        .fillna({"is_direct": False})
        .withColumn(
            "is_excluded", (round_gap >= params.stale_tender_gap) & ~F.col("is_direct")
        )
    )


def spot_bids(steps: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct positive bids in spot steps that were still valid at award time, whether they won or lost."""
    spot_requests = _filter_spot_requests(
        deduplicate_requests(requests, "step_key", "order_key"), steps
    )
    return skew_join(_get_valid_offers(responses), spot_requests, "request_key")


def _get_valid_offers(responses: DataFrame) -> DataFrame:
    offers = responses.filter(
        "bid_amount > 0 AND award_status IN ('AWARDED', 'NOT_AWARDED')"
    )
    return offers.select(
        "request_key", "carrier_key", "award_status", "bid_amount", "responded_at"
    ).distinct()


def _filter_spot_requests(requests: DataFrame, steps: DataFrame) -> DataFrame:
    return skew_join(
        requests, steps.filter("step_type = 'SPOT'").select("step_key"), "step_key"
    )


def bid_sort_key() -> Column:
    """Build a key that sorts bids by amount, then by carrier with nulls last."""
    return F.struct(
        "bid_amount", F.isnull("carrier_key").alias("is_anonymous"), "carrier_key"
    )


def get_lowest_spot_bids(
    steps: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Return the lowest spot bid, its carrier and the bid count per ``order_key``, optionally limited to ``orders``."""
    bids_per_request = (
        _get_valid_offers(responses)
        .groupBy("request_key")
        .agg(
            F.min("bid_amount").alias("lowest"),
            F.min(bid_sort_key()).alias("best"),
            F.count("*").alias("bids"),
        )
    )
    order_requests = deduplicate_requests(
        requests.filter(F.isnotnull("order_key")), "step_key", "order_key"
    )
    requests_with_bids = order_requests.join(bids_per_request, "request_key")
    if orders is not None:
        requests_with_bids = skew_join(
            requests_with_bids, orders.select("order_key"), "order_key"
        )
    return (
        _filter_spot_requests(requests_with_bids, steps)
        .groupBy("order_key")
        .agg(
            F.min("lowest").alias("lowest_spot_bid"),
            F.min("best")["carrier_key"].alias("carrier_key"),
            F.sum("bids").alias("bid_count"),
        )
    )
