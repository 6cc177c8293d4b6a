"""Query entry points for the data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanemark.params import Params
from lanemark.plans.model import FreightModel, Source
from lanemark.quality import effects, inconsistencies, validation
from lanemark.sources.warehouse import Warehouse


def source_validation(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Validate keys, references and timestamps in the raw tables; write the failing rows and the counts per check."""
    return validation.validate_sources(
        FreightModel.open(spark, source).sources, Warehouse(spark, target_dir)
    )


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find charges that were ingested or posted more than once."""
    return inconsistencies.duplicate_charges(
        FreightModel.open(spark, source).sources["freight_order_charges"]
    )


def change_chain_breaks(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Find gaps in the change history of fleet orders."""
    return inconsistencies.change_chain_breaks(
        FreightModel.open(spark, source, params).timed_changes
    )


def location_name_conflicts(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Find locations with inconsistent names across orders."""
    return inconsistencies.location_name_conflicts(
        FreightModel.open(spark, source, params).orders
    )


def tender_type_mismatches(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Find fleet orders whose entered tender type contradicts their change log."""
    model = FreightModel.open(spark, source, params)
    return inconsistencies.tender_type_mismatches(
        model.fleet_orders, model.tendering_types
    )


def currency_exposure(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Summarize amounts by currency, including unknown currencies."""
    model = FreightModel.open(spark, source, params)
    return effects.currency_exposure(
        model.base_charges, model.amount_changes, model.params
    )


def earlier_cost_attrition(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Report why each fleet order does or does not have an earlier assigned cost."""
    return effects.earlier_cost_attrition(FreightModel.open(spark, source, params))


def cost_balance_restatement(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    close: date | None = None,
) -> DataFrame:
    """Report balances restated by data arriving since ``close``, which defaults to a month before the as-of month."""
    model = FreightModel.open(spark, source, params)
    return effects.cost_balance_restatement(model, close or model.params.month_start(1))
