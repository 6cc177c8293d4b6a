"""Methodology reports: comparison with the traditional baseline, agreement between cost sources, and coverage gaps."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import AMOUNT_TYPE, ratio
from lanemark.functions.predicates import any_null
from lanemark.operators.joins import skew_join
from lanemark.params import Params
from lanemark.plans.balance import NO_COMPARISON, RULES
from lanemark.plans.contracts import with_cheapest_contract
from lanemark.plans.rates import CELL_KEYS, unpivot_rates
from lanemark.plans.scope import LANE_KEYS
from lanemark.reports import measures as m


def cheapest_contract_baseline(
    routed_fleet_orders: DataFrame, contracts: DataFrame, params: Params
) -> DataFrame:
    """Each fleet order against the cheapest contract on its route."""
    return with_cheapest_contract(routed_fleet_orders, contracts, params).select(
        "order_key",
        "contracts_in_force",
        "cheapest_rate",
        "carrier_key",
        "baseline_balance",
    )


def baseline_overstatement(balances: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute per route how much the cheapest-contract baseline overstates losses, and count misclassified orders."""
    baseline_balance = F.col("baseline_balance")
    return (
        m.compared(balances)
        .join(baseline.filter(baseline_balance.isNotNull()), "order_key")
        .groupBy("route_key")
        .agg(
            m.orders(),
            m.total_balance(),
            F.sum(baseline_balance).alias("total_baseline_balance"),
            F.sum(F.col("cost_balance") - baseline_balance).alias("overstatement"),
            F.count_if((baseline_balance < 0) & ~m.is_loss()).alias(
                "false_loss_orders"
            ),
            F.count_if((baseline_balance >= 0) & m.is_loss()).alias(
                "hidden_loss_orders"
            ),
        )
    )


def alternative_cost_agreement(fact: DataFrame) -> DataFrame:
    """Compute pairwise agreement metrics for the five alternative costs, over orders where both are non-null."""
    rule_pairs = list(combinations(RULES, 2))
    pair_keys = ("first_source", "second_source")
    pair_labels = [
        (F.lit(a.key).alias("first_source"), F.lit(b.key).alias("second_source"))
        for a, b in rule_pairs
    ]
    cost_by_rule = {rule: F.col(rule.cost_column).cast(AMOUNT_TYPE) for rule in RULES}
    cost_pairs = [
        F.struct(
            *labels, cost_by_rule[a].alias("first"), cost_by_rule[b].alias("second")
        )
        for labels, (a, b) in zip(pair_labels, rule_pairs, strict=True)
    ]
    first, second = F.col("first"), F.col("second")
    can_correlate = (
        (F.count("*") >= 3)
        & (F.min(first) < F.max(first))
        & (F.min(second) < F.max(second))
    )
    correlation = F.try_divide(
        F.covar_pop(first, second), F.stddev_pop(first) * F.stddev_pop(second)
    )
    pair_metrics = (
        fact.select(F.inline(F.array(*cost_pairs)))
        .dropna()
        .groupBy(*pair_keys)
        .agg(
            m.orders(),
            F.sum(first - second).alias("total_difference"),
            ratio(F.sum(F.abs(first - second)), F.count("*")).alias(
                "mean_absolute_difference"
            ),
            F.count_if(first > second).alias("first_higher_orders"),
            F.when(can_correlate, correlation).alias("correlation"),
        )
    )
    all_pairs = fact.sparkSession.tvf.inline(
        F.array(*(F.struct(*labels) for labels in pair_labels))
    )
    return all_pairs.join(pair_metrics, list(pair_keys), "left").fillna(
        0, ["orders", "first_higher_orders"]
    )


def benchmark_coverage_gaps(
    balances: DataFrame, fleet_orders: DataFrame, benchmark_rates: DataFrame
) -> DataFrame:
    """Classify each order without a comparison by the closest partial benchmark match in its lane and rate class."""
    gaps = (
        balances.filter(F.col("cost_balance_source_key") == NO_COMPARISON.key)
        .select("order_key", "route_key", "is_spot")
        .join(fleet_orders.select("order_key", *CELL_KEYS), "order_key")
        .withColumn(
            "rate_class", F.when(F.col("is_spot"), "SPOT").otherwise("NON_SPOT")
        )
    )
    lane_class_keys = (*LANE_KEYS, "rate_class")
    stop_coverage = (
        unpivot_rates(
            benchmark_rates, (*LANE_KEYS, "ship_month", "unloading_stop_count")
        )
        .drop("rate")
        .distinct()
    )
    month_coverage = stop_coverage.select(*lane_class_keys, "ship_month").distinct()
    gaps = skew_join(
        gaps,
        stop_coverage.withColumn("has_stops", F.lit(True)),
        stop_coverage.columns,
        "left",
    )
    gaps = skew_join(
        gaps,
        month_coverage.withColumn("has_month", F.lit(True)),
        month_coverage.columns,
        "left",
    )
    gaps = skew_join(
        gaps,
        month_coverage.groupBy(*lane_class_keys).agg(F.count("*").alias("months")),
        lane_class_keys,
        "left",
    )
    reason = (
        F.when(any_null(CELL_KEYS), "INCOMPLETE_KEY")
        .when(F.col("has_stops"), "NAME_DIFFERS")
        .when(F.col("has_month"), "OTHER_STOPS")
        .when(F.col("months") > 0, "OTHER_MONTH")
        .otherwise("NO_HISTORY")
    )
    return gaps.select(
        "order_key",
        "route_key",
        "is_spot",
        reason.alias("reason"),
        F.when(~any_null(CELL_KEYS), F.zeroifnull("months")).alias("months_with_rate"),
    )
