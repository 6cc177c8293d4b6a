"""Query entry points for the tendering analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanemark.params import Params
from lanemark.plans.model import FreightModel, Source
from lanemark.tendering import efficiency, switches


def carrier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return response, refusal and award metrics for each invited carrier, including response times."""
    sources = FreightModel.open(spark, source).sources
    return efficiency.carrier_scorecard(
        sources["tendering_steps"],
        sources["tendering_requests"],
        sources["tendering_responses"],
    )


def unanswered_requests(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the tender requests that were not answered within ``params.answer_deadline_seconds``."""
    model = FreightModel.open(spark, source, params)
    return efficiency.unanswered_requests(
        model.sources["tendering_requests"],
        model.sources["tendering_responses"],
        model.params.answer_deadline_seconds,
    )


def tender_effort_by_route(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Aggregate the number of tender rounds and requests that orders need, by route."""
    model = FreightModel.open(spark, source, params)
    return efficiency.tender_effort_by_route(
        model.routed_orders,
        model.sources["tendering_process"],
        model.sources["tendering_steps"],
        model.sources["tendering_requests"],
        model.sources["tendering_responses"],
    )


def award_premium(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the spot tenders not awarded to the lowest valid bid, with the premium over that bid."""
    model = FreightModel.open(spark, source, params)
    return efficiency.award_premium(model.spot_bids, model.orders)


def tendering_type_switches(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Count how often orders switch between contract and spot tendering, per month."""
    model = FreightModel.open(spark, source, params)
    return switches.tendering_type_switches(
        model.orders, model.sources["transport_order_change_log"]
    )
