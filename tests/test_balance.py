"""Test alternative costs and their precedence against hand-calculated cases."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from lanemark.plans.queries import rank_1_carrier_cost
from lanemark.reports.queries import cheapest_contract_baseline
from tests.builders import CONTRACT, SHIP_DATE, SPOT, Freight, at, by


@pytest.fixture(scope="module")
def priced(model_of):
    freight = Freight()
    freight.contract(freight.route(), 800)
    freight.outside_order("S", SPOT, 1300)
    freight.outside_order("C", CONTRACT, 1100)

    def add_bid(order, amount):
        freight.respond(
            freight.request(freight.tender_step(order)), "NOT_AWARDED", bid=amount
        )

    takeover_order = freight.taken_over("taken over", tender_type="Spot")
    freight.price(takeover_order, at("10:30:00"), "0", "0.0900005")
    add_bid(takeover_order, 700)
    add_bid(freight.fleet_order("spot with bid", tender_type="Spot"), 700)
    add_bid(freight.fleet_order("contract with bid", tender_type="Contract"), 700)
    add_bid(freight.fleet_order("spot with zero bid", tender_type="sPOT"), 0)
    freight.fleet_order("untyped", tender_type=None)
    freight.fleet_order("padded spot", tender_type="Spot ")
    freight.fleet_order("no fleet cost", cost=None)
    freight.fleet_order("contract without peers", unloading_stop_count=3)
    freight.fleet_order(
        "spot without peers", tender_type="Spot", unloading_stop_count=3
    )
    return model_of(freight)


def get_balance_outcomes(model):
    orders = by(model.balances, "order_id")
    return {
        order_id: (order.cost_balance_source_key, order.cost_balance)
        for order_id, order in orders.items()
    }


def test_balance_uses_first_rule_with_a_value(priced):
    assert get_balance_outcomes(priced) == {
        "taken over": (1, Decimal("-99.99")),
        "spot with bid": (2, -300),
        "spot with zero bid": (3, 300),
        "contract with bid": (4, 100),
        "untyped": (4, 100),
        "padded spot": (4, 100),
        "no fleet cost": (4, 1100),
        "contract without peers": (5, -200),
        "spot without peers": (6, None),
    }


def test_coarser_grain_matches_more_orders_and_missing_cost_can_yield_null_balance(
    priced,
):
    actual = get_balance_outcomes(
        priced.with_params(benchmark_grain="route_month", missing_fleet_cost="null")
    )
    assert actual["contract without peers"] == (4, 100)
    assert actual["spot without peers"] == (3, 300)
    assert actual["no fleet cost"] == (4, None)


def test_lowest_bid_counts_distinct_valid_bids_across_spot_rounds(model_of):
    freight = Freight()
    order = freight.order("O")
    first_request, second_request = (
        freight.request(freight.tender_step(order, sequence)) for sequence in (1, 2)
    )
    freight.add("tendering_requests", **first_request)
    for request, status, carrier, bid in (
        (first_request, "AWARDED", 9, 600),
        (first_request, "AWARDED", 9, 600),
        (first_request, "NOT_AWARDED", None, 600),
        (second_request, "NOT_AWARDED", 7, 600),
        (second_request, "NOT_AWARDED", 1, 650),
        (second_request, "WITHDRAWN", 2, 100),
        (freight.request(freight.tender_step(order, 3, "CONTRACT")), "AWARDED", 3, 100),
    ):
        freight.respond(request, status, carrier, bid)
    assert model_of(freight).lowest_bids.collect() == [(order["order_key"], 600, 7, 4)]


def test_latest_active_rank_1_contract_can_differ_from_cheapest(spark, model_of):
    freight = Freight()
    route = freight.route()
    order_key = freight.fleet_order("O")["order_key"]
    freight.contract(route, 900)
    amendment = freight.contract(
        route, 950, valid_from=SHIP_DATE, valid_to=SHIP_DATE + timedelta(days=1)
    )
    freight.contract(route, 100, valid_from=date(2025, 2, 1), valid_to=SHIP_DATE)
    freight.contract(route, 100, valid_from=None)
    freight.contract(route, 0, valid_from=SHIP_DATE)
    freight.contract(route, 700, carrier_rank=None, carrier_key=5)
    model = model_of(freight)
    assert rank_1_carrier_cost(spark, model).collect() == [
        (order_key, amendment["contract_key"], 1, 950)
    ]
    assert cheapest_contract_baseline(spark, model).collect() == [
        (order_key, 3, 700, 5, -300)
    ]
