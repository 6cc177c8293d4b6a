"""Carrier report: savings missed by taking over orders from external carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import total_or_zero
from lanemark.operators.ranking import rank_descending
from lanemark.reports import measures as m


def deduplicate_carriers(carrier_master: DataFrame) -> DataFrame:
    """Return one name and type per ``carrier_id``, treating the row with the smallest key as the original."""
    return carrier_master.groupBy("carrier_id").agg(
        *(
            F.min_by(name, "carrier_key").alias(name)
            for name in ("carrier_name", "carrier_type")
        )
    )


def carrier_opportunity(balances: DataFrame, carrier_master: DataFrame) -> DataFrame:
    """Aggregate the cost balances of fleet takeovers per external carrier, ranked by missed savings."""
    carrier_totals = (
        balances.filter(F.isnotnull("earlier_assigned_cost"))
        .groupBy(F.col("earlier_assigned_carrier_id").alias("carrier_id"))
        .agg(
            m.orders(),
            F.count_if(m.is_loss()).alias("cheaper_orders"),
            m.total_alternative_cost(),
            m.total_balance(),
            total_or_zero(F.when(m.is_loss(), F.col("cost_overrun"))).alias(
                "missed_saving"
            ),
        )
    )
    return (
        rank_descending(carrier_totals, "missed_saving", "carrier_id", "rank")
        .join(deduplicate_carriers(carrier_master), "carrier_id", "left")
        .select(
            "carrier_id",
            "carrier_name",
            "carrier_type",
            *carrier_totals.columns[1:],
            F.col("rank").cast("int").alias("opportunity_rank"),
        )
    )
