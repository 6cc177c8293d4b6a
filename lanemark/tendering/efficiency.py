"""Tendering efficiency metrics: wasted effort and excess cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import seconds_between
from lanemark.functions.money import ratio
from lanemark.operators.joins import skew_join
from lanemark.operators.ranking import compute_exact_percentiles
from lanemark.plans.tenders import bid_sort_key, deduplicate_requests
from lanemark.sources.scratch import materialize

REQUEST_COLUMNS = ("request_key", "order_key", "carrier_internal_id", "sent_at")
RESPONSE_COLUMNS = ("request_key", "responded_at")


def compute_request_outcomes(
    requests: DataFrame, responses: DataFrame, *aggregations: Column
) -> DataFrame:
    """Return one row per request with its ``first_response`` and any additional aggregations over its responses.

    Responses dated before their request are ignored for ``first_response``. Responses are pre-aggregated to one row
    per request because the outer join could not split a skewed request key.
    """
    unique_requests = deduplicate_requests(
        requests, *(name for name in requests.columns if name != "request_key")
    )
    first_response = F.min(
        F.when(F.col("responded_at") >= F.col("sent_at"), F.col("responded_at"))
    )
    response_stats = (
        skew_join(
            responses.distinct(),
            unique_requests.select("request_key", "sent_at"),
            "request_key",
        )
        .groupBy("request_key")
        .agg(first_response.alias("first_response"), *aggregations)
    )
    return unique_requests.join(response_stats, "request_key", "left")


def _response_seconds() -> Column:
    return seconds_between(F.col("sent_at"), F.col("first_response"))


def unanswered_requests(
    requests: DataFrame, responses: DataFrame, deadline_seconds: int
) -> DataFrame:
    """Return sent requests with no response by the deadline, along with their first late response, if any."""
    return (
        compute_request_outcomes(
            requests.filter(F.isnotnull("sent_at")).select(*REQUEST_COLUMNS),
            responses.select(*RESPONSE_COLUMNS),
        )
        .filter(F.isnull("first_response") | (_response_seconds() > deadline_seconds))
        .withColumnRenamed("first_response", "first_late_response")
    )


def carrier_scorecard(
    steps: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute outcome counts, win rate and median response time per invited carrier and step type."""
    outcomes = compute_request_outcomes(
        requests,
        responses.select(*RESPONSE_COLUMNS, "award_status"),
        (F.count("*") > 0).alias("answered"),
        F.bool_or(F.col("award_status") == "REJECTED").alias("rejected"),
        F.bool_or(F.col("award_status") == "AWARDED").alias("awarded"),
    )
    invitee = F.struct("carrier_internal_id", "step_type").alias("invitee")
    outcomes = materialize(
        skew_join(outcomes, steps, "step_key", "left").select(
            invitee,
            "answered",
            "rejected",
            "awarded",
            _response_seconds().alias("response_seconds"),
        )
    )
    counts = outcomes.groupBy("invitee").agg(
        F.count("*").alias("requests"),
        *(F.count_if(name).alias(name) for name in ("answered", "rejected", "awarded")),
        ratio(F.count_if("awarded"), F.count("*")).alias("win_rate"),
    )
    # Joining on the struct keeps the groups whose carrier or step type is null.
    medians = compute_exact_percentiles(
        outcomes, ["invitee"], "response_seconds", {"median": 0.5}
    )
    return counts.join(medians, "invitee", "left").select(
        "invitee.*",
        *counts.columns[1:],
        F.col("median").cast("double").alias("median_response_seconds"),
    )


def tender_effort_by_route(
    routed_orders: DataFrame,
    process: DataFrame,
    steps: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Aggregate, per route, the tender rounds and requests needed to find a carrier for its orders."""
    awards = responses.filter(F.col("award_status") == "AWARDED").select(
        "request_key", F.lit(True).alias("is_awarded")
    )
    total_requests = F.sum("requests").alias("requests")
    aggregations = (total_requests, F.bool_or("is_awarded").alias("is_awarded"))
    per_request = deduplicate_requests(requests, "step_key").withColumn(
        "requests", F.lit(1)
    )
    per_step = (
        per_request.join(awards.distinct(), "request_key", "left")
        .groupBy("step_key")
        .agg(*aggregations)
    )
    per_round = (
        per_step.join(steps, "step_key").groupBy("tendering_key").agg(*aggregations)
    )
    per_order = (
        process.join(per_round, "tendering_key", "left")
        .groupBy("order_key")
        .agg(
            F.count("*").alias("rounds"),
            F.count_if("is_awarded").alias("awards"),
            total_requests,
        )
    )
    return (
        routed_orders.join(per_order, "order_key")
        .groupBy("route_key")
        .agg(
            F.count("*").alias("orders"),
            F.sum("rounds").alias("rounds"),
            F.sum(F.col("rounds") - F.col("awards")).alias("failed_rounds"),
            F.zeroifnull(F.sum("requests")).alias("requests"),
            F.count_if(F.col("rounds") >= 2).alias("retendered_orders"),
            F.count_if(F.col("awards") == 0).alias("unawarded_orders"),
            F.max("rounds").alias("max_rounds"),
            ratio(F.sum("requests"), F.sum("awards")).alias("requests_per_award"),
        )
    )


def award_premium(spot_bids: DataFrame, orders: DataFrame) -> DataFrame:
    """Return spot tenders awarded above the lowest bid, with the premium paid and the number of cheaper bids."""
    tender_keys = ("order_key", "step_key")
    bids = skew_join(spot_bids, orders, "order_key", "left_semi")
    bids = materialize(
        bids.select(*tender_keys, "carrier_key", "award_status", "bid_amount")
    )
    is_awarded = F.col("award_status") == "AWARDED"
    overpaid_tenders = (
        bids.groupBy(*tender_keys)
        .agg(
            F.min(F.when(is_awarded, bid_sort_key())).alias("won"),
            F.min(bid_sort_key()).alias("best"),
        )
        .select(
            *tender_keys,
            F.col("won.carrier_key").alias("awarded_carrier_key"),
            F.col("won.bid_amount").alias("awarded_amount"),
            F.col("best.carrier_key").alias("lowest_carrier_key"),
            F.col("best.bid_amount").alias("lowest_amount"),
            (F.col("won.bid_amount") - F.col("best.bid_amount"))
            .cast("decimal(18,2)")
            .alias("premium"),
        )
        .filter(F.col("premium") > 0)
    )
    return (
        skew_join(bids, overpaid_tenders, tender_keys)
        .filter(F.col("bid_amount") < F.col("awarded_amount"))
        .groupBy(*overpaid_tenders.columns)
        .agg(F.count("*").alias("cheaper_bids"))
    )
