"""Tests for invariants that must hold across the results of different queries."""

from collections import Counter
from itertools import pairwise

from lanemark.history.queries import amounts_per_carrier_window
from lanemark.quality.queries import earlier_cost_attrition
from lanemark.reports import queries as reports
from tests.builders import by


def test_order_windows_are_contiguous_and_carry_amounts_forward(spark, model):
    join_keys = ["order_id", "start_timestamp"]
    windows = (
        model.timeline.join(amounts_per_carrier_window(spark, model), join_keys)
        .orderBy(join_keys)
        .collect()
    )
    assert len(windows) == model.timeline.count()
    for window, next_window in pairwise(windows):
        assert (
            window.is_blank_carrier
            + window.is_internal_fleet
            + window.is_valid_external_carrier
            <= 1
        )
        if window.order_id == next_window.order_id:
            assert window.end_timestamp == next_window.start_timestamp
            assert window.closing_amount == next_window.opening_amount
        else:
            assert window.end_timestamp is None


def test_takeovers_occur_after_external_period(model):
    assert all(
        row.external_start < row.external_end <= row.takeover_timestamp
        for row in model.takeovers.collect()
    )


def test_matched_attrition_orders_reconcile_with_earlier_costs(spark, model):
    matched = (
        earlier_cost_attrition(spark, model)
        .filter("outcome IN ('MAIN_MATCH', 'FALLBACK_MATCH')")
        .collect()
    )
    costs = dict(
        model.earlier_costs.select("order_id", "earlier_assigned_cost").collect()
    )
    assert {order.order_id: order.chosen_cost for order in matched} == costs
    assert costs.keys().isdisjoint(by(model.excluded_orders, "order_id"))


def test_report_totals_reconcile_with_kpi_overview(spark, model):
    overview = reports.kpi_overview(spark, model).first()
    assert overview.orders == model.fleet_orders.count()
    assert (
        overview.total_balance
        == overview.total_alternative_cost - overview.compared_fleet_cost
    )
    order_counts, balances = Counter(), Counter()
    for report in (
        reports.regional_performance,
        reports.tender_mix,
        reports.balance_subtotals,
    ):
        for row in report(spark, model).collect():
            breakdown = (report.__name__, getattr(row, "filter_mask", None))
            order_counts[breakdown] += row.orders
            balances[breakdown] += row.total_balance or 0
    assert len(order_counts) == 18
    assert set(order_counts.values()) == {overview.orders}
    assert set(balances.values()) == {overview.total_balance}


def test_drillthrough_orders_reconcile_with_summary_row(spark, model):
    summary = (
        reports.regional_performance(spark, model)
        .filter("region_rank = 1")
        .dropna()
        .first()
    )
    predicate = f"operating_region = '{summary.operating_region}' AND year(ship_date) = {summary.ship_year}"
    orders = reports.drillthrough(spark, model, selection=predicate).collect()
    assert (len(orders), sum(order.cost_balance or 0 for order in orders)) == (
        summary.orders,
        summary.total_balance,
    )
