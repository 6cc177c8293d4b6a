"""Measure the impact of unknown currencies, unusable change histories and late-arriving data on published metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import timestamp_literal
from lanemark.functions.money import AMOUNT_TYPE, TOTAL_TYPE, to_cents
from lanemark.params import Params
from lanemark.plans.charges import ORDER_NUMBER_COLUMN
from lanemark.plans.earlier_cost import is_usable_cost
from lanemark.plans.model import FreightModel
from lanemark.plans.timeline import is_flag_set
from lanemark.sources.scratch import materialize


def currency_exposure(
    base_charges: DataFrame, amount_changes: DataFrame, params: Params
) -> DataFrame:
    """Summarize charges and amount changes by currency, including how each source handles unknown currencies."""

    def summarize_by_currency(
        df: DataFrame, source: str, fallback_treatment: str
    ) -> DataFrame:
        df = df.toDF("order_id", "currency", "amount")
        is_known = F.col("currency").isin(*dict(params.eur_rates))
        return df.groupBy(F.lit(source).alias("amount_source"), "currency").agg(
            F.when(is_known, "CONVERTED")
            .otherwise(fallback_treatment)
            .alias("treatment"),
            F.count("*").alias("row_count"),
            F.count("amount").alias("valued_rows"),
            F.count_distinct("order_id").alias("order_count"),
            to_cents(F.sum("amount"), TOTAL_TYPE).alias("total_eur"),
        )

    charges = base_charges.select(
        ORDER_NUMBER_COLUMN, "document_currency", "target_amount_eur"
    )
    changes = amount_changes.select("order_id", "source_currency", "amount_eur")
    return summarize_by_currency(charges, "CHARGE", "DROPPED").unionByName(
        summarize_by_currency(changes, "CHANGE", "TAKEN_AS_EUR")
    )


def earlier_cost_attrition(model: FreightModel) -> DataFrame:
    """For each fleet order ID, report how its earlier cost was matched or which rule excluded it."""
    model = model.using(custody=materialize(model.custody))
    outcome = (
        F.when(F.isnull("final"), "NO_CARRIER_HISTORY")
        .when(~is_flag_set("final.is_internal_fleet"), "NOT_ENDED_WITH_FLEET")
        .when(F.isnull("external"), "NO_EXTERNAL_CARRIER")
        .when(F.isnull("is_main_match"), "NO_AMOUNT_CHANGE")
        .when(~is_usable_cost(model.params).eqNullSafe(True), "COST_UNUSABLE")
        .when(F.col("is_excluded"), "TENDER_GAP")
        .when(F.col("is_main_match"), "MAIN_MATCH")
        .otherwise("FALLBACK_MATCH")
    )
    return (
        model.fleet_orders.select("order_id")
        .distinct()
        .join(model.custody, "order_id", "left")
        .join(model.chosen_costs, "order_id", "left")
        .join(model.handovers, "order_id", "left")
        .select(
            "order_id",
            outcome.alias("outcome"),
            F.col("earlier_assigned_cost").alias("chosen_cost"),
        )
    )


def get_model_as_of(model: FreightModel, close: date) -> FreightModel:
    """Return the model excluding charges, change documents and log lines that arrived on or after ``close``."""
    sources = model.sources
    cutoff = timestamp_literal(close)
    loaded_before_cutoff = F.col("loaded_at") < cutoff
    posted_before_cutoff = F.isnull("created_timestamp") | (
        F.col("created_timestamp") < cutoff
    )
    return model.reading(
        freight_order_charges=sources["freight_order_charges"].filter(
            posted_before_cutoff
        ),
        change_header=sources["change_header"].filter(loaded_before_cutoff),
        transport_order_change_log=sources["transport_order_change_log"].filter(
            loaded_before_cutoff
        ),
    )


def cost_balance_restatement(model: FreightModel, close: date) -> DataFrame:
    """Return the orders shipped before ``close`` whose balance or balance source changed due to late-arriving data."""
    # Late-arriving data does not affect these steps, so compute them once and reuse them in both versions.
    shared_steps = {
        "excluded_orders": materialize(model.excluded_orders),
        "fleet_bids": materialize(
            model.fleet_bids.select("order_key", "lowest_spot_bid")
        ),
        "rank_1_rates": model.rank_1_rates,
    }

    def select_closed_balances(
        balances: DataFrame, prefix: str, *columns: str
    ) -> DataFrame:
        return balances.filter(F.col("ship_date") < close).select(
            "order_key",
            *columns,
            F.col("cost_balance_source_key").alias(f"{prefix}_source_key"),
            F.col("cost_balance").alias(f"{prefix}_balance"),
        )

    old_balance = F.col("old_balance")
    new_balance = F.col("new_balance")
    return (
        select_closed_balances(
            model.using(**shared_steps).balances, "new", "order_id", "ship_date"
        )
        .join(
            select_closed_balances(
                get_model_as_of(model, close).using(**shared_steps).balances, "old"
            ),
            "order_key",
        )
        .filter(
            (F.col("old_source_key") != F.col("new_source_key"))
            | ~old_balance.eqNullSafe(new_balance)
        )
        .select(
            "order_key",
            "order_id",
            "ship_date",
            "old_source_key",
            "new_source_key",
            old_balance,
            new_balance,
        )
        .withColumn(
            "balance_change",
            (F.zeroifnull(new_balance) - F.zeroifnull(old_balance)).cast(AMOUNT_TYPE),
        )
    )
