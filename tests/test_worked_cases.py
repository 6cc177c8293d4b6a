"""Tests for reports and analyses against hand-calculated results, covering ties, nulls and boundary values.

Each case populates its input tables and returns the expected rows for the query of the same name.
Expected decimal amounts are written as strings.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DoubleType, StructType

from lanemark import FreightModel
from lanemark.catalog import QUERIES
from tests.builders import CONTRACT, LOADED_AT, SHIP_DATE, SPOT, Freight, at, create_df
from tests.compare import assert_same_rows
from tests.parallel import run_concurrently, get_selected_cases

FACT = """
    order_key bigint, order_id string, route_key bigint, ship_date date, market_org string, tender_type string,
    service_request string, total_distance_km int, df_cost_corrected decimal(18,2), earlier_assigned_cost decimal(28,2),
    earlier_assigned_carrier_id string, lowest_spot_bid decimal(18,2), avg_spot_rate_cost decimal(28,2),
    avg_non_spot_rate_cost decimal(28,2), rank_1_carrier_cost decimal(18,2)
"""
CASES = {}

day = date.fromisoformat


def case(build):
    CASES[build.__name__] = build
    return build


class Tables(Freight):
    """Builder for source tables, with optional stub rows that replace the derived fact table in report tests."""

    def __init__(self):
        super().__init__()
        self.facts = []

    def fact(self, balance, route=None, shipped=None, **overrides):
        """Add a fact row with the next order key (from 1), a fleet cost of 100 and an earlier cost of 100 + balance."""
        earlier_cost = None if balance is None else 100 + balance
        row = {
            "order_key": len(self.facts) + 1,
            "route_key": route,
            "ship_date": shipped and day(shipped),
        }
        self.facts.append(
            row
            | {"df_cost_corrected": 100, "earlier_assigned_cost": earlier_cost}
            | overrides
        )

    def shipment(self, description, shipped, *amounts, **overrides):
        order_id = overrides.pop("number", f"O{len(self.rows['transport_orders']) + 1}")
        return self.outside_order(
            order_id, description, *amounts, ship_date=day(shipped), **overrides
        )


@case
def route_profitability(tables):
    tables.route(lane_city="A to B", operating_region="East")
    tables.fact(-50, 1, df_cost_corrected=None)
    for route in range(2, 13):
        tables.fact(-5, route)
    tables.fact(None, 1)
    tables.fact(999, None)
    tied_values = (None, None, 1, "100", "95", "-5")
    return [
        ("BEST", 1, 1, "A to B", "East", 1, "0", "50", "50"),
        *(("BEST", rank, rank, *tied_values) for rank in range(2, 11)),
        *(("WORST", rank, rank + 1, *tied_values) for rank in range(1, 11)),
    ]


@case
def trend_monthly(tables):
    for balance, ship_date in [
        (10, "2024-12-31"),
        (None, "2025-01-01"),
        (7, "2025-02-01"),
        (-4, "2025-12-01"),
    ]:
        tables.fact(balance, shipped=ship_date)
    tables.fact(9, shipped=None)
    return [
        ("2024-12", 1, 1, "10", None, None, "10"),
        ("2025-01", 1, 0, "0", "-10", None, "0"),
        ("2025-02", 1, 1, "7", "7", None, "7"),
        ("2025-03", 0, 0, "0", "-7", None, "7"),
        *((f"2025-{month:02d}", 0, 0, "0", "0", None, "7") for month in range(4, 12)),
        ("2025-12", 1, 1, "-4", "-4", "-14", "3"),
    ]


@case
def trend_weekly(tables):
    for balance, ship_date in [
        (10, "2024-12-30"),
        (5, "2025-01-05"),
        (None, "2025-01-26"),
        (None, "2025-01-27"),
    ]:
        tables.fact(balance, shipped=ship_date, market_org="A")
    tables.fact(1, shipped="2025-01-06", market_org="B")
    return [
        ("A", day("2024-12-30"), 2025, 1, 2, 2, "15", "15", 7.5),
        ("A", day("2025-01-20"), 2025, 4, 1, 0, None, "15", 7.5),
        ("A", day("2025-01-27"), 2025, 5, 1, 0, None, None, None),
        ("B", day("2025-01-06"), 2025, 2, 1, 1, "1", "1", 1),
    ]


@case
def carrier_opportunity(tables):
    tables.carrier("X", carrier_type="BROKER")
    tables.carrier("X", carrier_name="Under a later key")
    for balance, carrier in [(-10, "X"), (30, "X"), (-10, "x"), (0, "Y")]:
        tables.fact(balance, earlier_assigned_carrier_id=carrier)
    tables.fact(None, rank_1_carrier_cost=1)
    return [
        ("X", None, "BROKER", 2, 1, "220", "20", "10", 1),
        ("x", None, None, 1, 1, "90", "-10", "10", 1),
        ("Y", None, None, 1, 0, "100", "0", "0", 3),
    ]


@case
def dim_calendar(tables):
    leap_day = day("2024-02-29")
    for ship_date in (leap_day, leap_day, None):
        tables.fleet_order("one number", ship_date=ship_date)
    tables.order("outside", ship_date=day("2025-01-01"))
    days = (day("2024-01-01") + timedelta(offset) for offset in range(364))
    return [
        *(
            (
                d,
                2024,
                (d.month + 2) // 3,
                d.month,
                f"{d:%Y-%m}",
                *d.isocalendar(),
                d - timedelta(d.weekday()),
                orders,
            )
            for d in days
            for orders in [2 if d == leap_day else 0]
        ),
        (day("2024-12-30"), 2024, 4, 12, "2024-12", 2025, 1, 1, day("2024-12-30"), 0),
        (day("2024-12-31"), 2024, 4, 12, "2024-12", 2025, 1, 2, day("2024-12-30"), 0),
    ]


@case
def order_drillthrough(tables):
    for destination, region in [("B", "East"), ("C", "East"), ("D", None)]:
        tables.route("A", destination, operating_region=region, lane_city=destination)
    tables.carrier("X", carrier_name="Ex")
    tables.fact(-5, 1, earlier_assigned_carrier_id="X")
    for balance, route in [(None, 1), (-5, 2), (8, 3), (-99, None)]:
        tables.fact(balance, route)
    return [
        (
            1,
            None,
            1,
            "East",
            "B",
            None,
            None,
            None,
            None,
            "Ex",
            1,
            "100",
            "95",
            "-5",
            "-5",
        ),
        (
            2,
            None,
            1,
            "East",
            "B",
            None,
            None,
            None,
            None,
            None,
            6,
            "100",
            None,
            None,
            "-5",
        ),
        (
            4,
            None,
            3,
            None,
            "D",
            None,
            None,
            None,
            None,
            None,
            1,
            "100",
            "108",
            "8",
            "8",
        ),
    ]


@case
def route_tooltips(tables):
    for balance, ship_date in [
        (9, "2025-12-31"),
        (-3, "2026-01-01"),
        (-3, "2026-06-30"),
        (4, "2026-07-01"),
    ]:
        tables.fact(balance, 1, ship_date)
    for route in (1, 1, 1, 1, 2, None):
        tables.fact(None, route)
    return [
        (1, 8, day("2026-07-01"), 0.5, 2, 1, ["-3", "0", "0", "0", "0", "-3"]),
        (2, 1, None, None, None, 6, ["0"] * 6),
    ]


@case
def route_loss_streaks(tables):
    balances_by_month = {
        "2024-11": [-1],
        "2024-12": [-7, 2],
        "2025-01": [-5],
        "2025-02": [3, -3],
    }
    balances_by_month |= {"2025-03": [-1], "2025-05": [-1]}
    for month, balances in balances_by_month.items():
        for balance in balances:
            tables.fact(balance, 1, f"{month}-15")
    tables.fact(None, 1, "2025-04-15")
    tables.fact(-1, 2, "2025-04-15")
    return [(1, "2024-11", "2025-01", 3, 4, "-11", "2024-12")]


@case
def loss_concentration(tables):
    for balance in (-5, -80, 0, -5, -10, 3, None):
        tables.fact(balance)
    return [
        (2, "80", 1, "80", 0.8, "A"),
        (5, "10", 2, "90", 0.9, "B"),
        (1, "5", 3, "95", 0.95, "B"),
        (4, "5", 4, "100", 1, "C"),
    ]


@case
def baseline_overstatement(tables):
    route = tables.route()
    tables.contract(route, 1000)
    tables.contract(route, 900, carrier_rank=2)
    tables.fleet_order("even, but a loss by the cheapest contract", 1000)
    tables.price(
        tables.taken_over("a loss, but even by the cheapest contract", 900),
        at("10:10:00"),
        "0",
        "0.085",
    )
    tables.fleet_order("no contract", destination_location_id="C")
    return [(1, 2, "-50", "-100", "50", 1, 1)]


@case
def alternative_cost_agreement(tables):
    for balance, bid in [(0, 120), (10, 110), (20, 100)]:
        tables.fact(
            balance,
            lowest_spot_bid=bid,
            rank_1_carrier_cost=110,
            avg_spot_rate_cost=bid if balance else None,
        )
    return [
        (1, 2, 3, "0", 40 / 3, 1, -1),
        (1, 3, 2, "20", 10, 1, None),
        (1, 5, 3, "0", 20 / 3, 1, None),
        (2, 3, 2, "0", 0, 0, None),
        (2, 5, 3, "0", 20 / 3, 1, None),
        (3, 5, 2, "-10", 5, 0, None),
        *((*pair, 0, None, None, 0, None) for pair in [(1, 4), (2, 4), (3, 4), (4, 5)]),
    ]


@case
def benchmark_coverage_gaps(tables):
    tables.fleet_order("1", unloading_stop_count=None)
    tables.fleet_order("2", source_location_name="ATON")
    tables.fleet_order("3", unloading_stop_count=2)
    tables.fleet_order("4", ship_date=day("2025-05-01"))
    tables.fleet_order("5", tender_type="SPOT")
    tables.fleet_order("compared")
    tables.shipment(CONTRACT, "2025-03-01", 900)
    tables.shipment(CONTRACT, "2025-04-01", 900, unloading_stop_count=None)
    return [
        (1, None, False, "INCOMPLETE_KEY", None),
        (2, None, False, "NAME_DIFFERS", 2),
        (3, None, False, "OTHER_STOPS", 2),
        (4, None, False, "OTHER_MONTH", 2),
        (5, None, True, "NO_HISTORY", 0),
    ]


@case
def benchmark_backtest(tables):
    for amounts in ([100, 200], [100], [-30, None]):
        tables.shipment(SPOT, "2025-03-01", *amounts)
    tables.shipment(SPOT, "2025-04-01", 100)
    for month, order_count in [(1, 2), (2, 5), (3, 6), (4, 20), (5, 21)]:
        for _ in range(order_count):
            tables.shipment(CONTRACT, f"2025-0{month}-01", 100)
    zero_error = [
        ("NON_SPOT", band, count, 0, 0)
        for band, count in [("1", 2), ("2-4", 5), ("5-19", 26), ("20+", 21)]
    ]
    return [("SPOT", "2-4", 2, (265 + 10) / 2, (265 / 300 + 10 / 100) / 2), *zero_error]


@case
def benchmark_carry_forward(tables):
    tables.route()
    tables.shipment(SPOT, "2024-11-01", 100)
    tables.shipment(SPOT, "2025-01-01", -5)
    tables.shipment(CONTRACT, "2026-06-30", 70)
    return [
        (1, "SPOT", "2024-11", "100", "2024-11", 0),
        (1, "SPOT", "2024-12", "100", "2024-11", 1),
        *((1, "SPOT", f"2025-0{age + 1}", "-5", "2025-01", age) for age in range(4)),
        (1, "NON_SPOT", "2026-06", "70", "2026-06", 0),
    ]


@case
def rolling_route_benchmarks(tables):
    tables.route()
    tables.shipment(SPOT, "2024-11-30", "100.01", 0)
    tables.shipment(SPOT, "2025-01-01", 50, number="shipped twice")
    tables.shipment(SPOT, "2025-02-01", number="shipped twice")
    tables.shipment(SPOT, "2025-03-01", None)
    return [
        (1, "SPOT", "2024-11", 2, 1, 1, "50.01"),
        (1, "SPOT", "2025-01", 3, 2, 2, "50"),
        (1, "SPOT", "2025-02", 2, 1, 2, "50"),
    ]


@case
def charge_outliers(tables):
    tables.route()
    amounts_by_year = {2023: [100, 101, 102, 9000], 2024: [100] * 4 + [9000]}
    amounts_by_year[2025] = [49, 50, 90, 90, 95, 105, 110, 110, 150, 151]
    for year, amounts in amounts_by_year.items():
        for amount in amounts:
            tables.shipment(SPOT, f"{year}-06-01", amount)
    return [
        (1, "SPOT", 2025, "O10", "49", 100, 10, "LOW"),
        (1, "SPOT", 2025, "O19", "151", 100, 10, "HIGH"),
    ]


@case
def clipped_benchmark_rates(tables):
    tables.route()
    at_limit = ["1000.00"] * 25 + ["1000.10"] * 4
    over_limit = ["1000.00"] * 25 + ["1000.10"] * 3 + ["1000.11"]
    for year, amounts in {2024: at_limit, 2025: over_limit}.items():
        for amount in amounts:
            tables.shipment(SPOT, f"{year}-06-01", amount)
    return [
        (1, "SPOT", 2024, 29, 29, 0, 29000.4 / 29, 29000.4 / 29),
        (1, "SPOT", 2025, 29, 25, 2, 29000.41 / 29, 1000),
    ]


@case
def spot_premium(tables):
    tables.route()
    monthly_amounts = [
        ([120, 140], 100),
        ([230], 200),
        ([90], 100),
        ([100], 100),
        ([900], 0),
    ]
    for month, (spot_amounts, contract_amount) in enumerate(monthly_amounts, 1):
        tables.shipment(CONTRACT, f"2025-0{month}-01", contract_amount)
        for amount in spot_amounts:
            tables.shipment(SPOT, f"2025-0{month}-01", amount)
    return [(1, 4, 1, 5, "80", 80 / 600, "2025-01")]


@case
def fleet_route_candidates(tables):
    tables.route()
    tables.shipment("never tendered", "2025-01-01", 1200, -100)
    tables.shipment(SPOT, "2025-12-31", "1000.01")
    tables.shipment(SPOT, "2024-12-31", 1000)
    for cost, ship_date in [
        (1000, "2025-06-01"),
        (0, "2025-06-01"),
        (None, "2025-06-01"),
        (1000, "2024-06-01"),
    ]:
        tables.fleet_order("own", cost, ship_date=day(ship_date))
    return [(1, 2025, 2, 1, "1050.01", "1000", "100.02")]


@case
def contract_rate_compliance(tables):
    route = tables.route()
    first_key = tables.carrier("EXT_1")
    second_key = tables.carrier("EXT_1")
    tables.contract(route, 5, carrier_key=first_key, valid_to=day("2025-04-01"))
    amendment = tables.contract(
        route, 1000, carrier_key=second_key, carrier_rank=3, valid_to=day("2025-04-01")
    )
    status_by_amount = {
        "1020": "WITHIN",
        "1020.01": "OVER",
        "980": "WITHIN",
        "979.99": "UNDER",
    }
    for amount in status_by_amount:
        tables.shipment(CONTRACT, "2025-03-10", amount, number=amount)
    tables.shipment(CONTRACT, "2025-04-01", 1, 2, number="expired")
    tables.shipment(SPOT, "2025-03-10", 1)
    contract = amendment["contract_key"], "1000"
    return [
        *(
            (
                amount,
                1,
                SHIP_DATE,
                "EXT_1",
                amount,
                *contract,
                str(Decimal(amount) - 1000),
                status,
            )
            for amount, status in status_by_amount.items()
        ),
        (
            "expired",
            1,
            day("2025-04-01"),
            "EXT_1",
            "3",
            None,
            None,
            None,
            "NO_CONTRACT",
        ),
    ]


@case
def carrier_scorecard(tables):
    step = tables.tender_step(tables.order("O"))
    multi_response, zero_latency, negative_latency, _ = (
        tables.request(step) for _ in range(4)
    )
    tables.add("tendering_requests", **multi_response)
    tables.respond(multi_response, "REJECTED", when=at("08:00:05"))
    tables.respond(multi_response, "AWARDED", when=at("09:00:00"))
    tables.respond(zero_latency, None, when=at("08:00:00"))
    tables.respond(negative_latency, "awarded", when=at("07:59:59"))
    tables.request({}, None)
    return [("EXT_1", "SPOT", 4, 3, 1, 1, 0.25, 2.5), (None, None, 1, 0, 0, 0, 0, None)]


@case
def tender_effort_by_route(tables):
    tables.route()
    order = tables.order("three rounds")
    tables.tender_step(order, None)
    tables.add("tendering_requests", **tables.request(tables.tender_step(order, 1)))
    tables.add("tendering_responses", **tables.award(order, 1, "EXT_1"))
    tables.respond(
        tables.request(
            tables.tender_step(tables.order("no route", source_location_id="Z"))
        ),
        "awarded",
    )
    tables.order("never tendered")
    return [(1, 1, 3, 2, 2, 1, 0, 3, 2), (None, 1, 1, 1, 1, 0, 1, 1, None)]


@case
def award_premium(tables):
    order = tables.order("O")
    request = tables.request(tables.tender_step(order))
    losing_bids = [
        ("NOT_AWARDED", carrier, bid)
        for carrier, bid in [(None, 80), (5, 80), (5, 80), (6, 100), (1, 0)]
    ]
    for response in [
        ("AWARDED", 8, 100),
        ("AWARDED", 7, 120),
        ("WITHDRAWN", 2, 10),
        *losing_bids,
    ]:
        tables.respond(request, *response)
    tied_request = tables.request(tables.tender_step(order))
    tables.respond(tied_request, "AWARDED", 2, 50)
    tables.respond(tied_request, "NOT_AWARDED", 1, 50)
    return [(1, request["step_key"], 8, "100", 5, "80", "20", 2)]


@case
def tendering_type_switches(tables):
    order = tables.order("O")
    descriptions = [
        CONTRACT,
        SPOT,
        SPOT,
        CONTRACT,
        SPOT,
        f"{SPOT} {CONTRACT}",
        "TENDERING TYPE : MANUAL",
    ]
    for offset, description in enumerate(descriptions):
        tables.log(
            order, description, change_date=day("2024-12-31") + timedelta(offset)
        )
    tables.log(order, SPOT, change_time=None)
    return [
        ("2025-01", "NON_SPOT", "SPOT", 2, 1),
        ("2025-01", "SPOT", "NON_SPOT", 1, 1),
        ("2025-01", "SPOT", "BOTH", 1, 1),
        ("2025-01", "BOTH", "OTHER", 1, 1),
    ]


@case
def carrier_switch_matrix(tables):
    order = tables.fleet_order("O")
    for hour, carrier in enumerate(
        ["EXT_1", "", "EXT_1", "DF_CARRIER_04", "EXT_1", "DF_CARRIER_04"], 10
    ):
        tables.assign(order, at(f"{hour}:00:00"), carrier)
    tables.fleet_truck(order, at("15:01:00"))
    return [
        ("EXT_1", "DF_CARRIER_04", 2, 1, 1, 7200),
        ("DF_CARRIER_04", "EXT_1", 1, 1, 0, 3600),
    ]


@case
def daily_carrier_holdings(tables):
    order = tables.fleet_order("O", ship_date=day("2025-03-06"))
    tables.fleet_order("O", ship_date=day("2025-03-09"))
    for assigned_at, carrier in [
        ("05 00:00:00", "EXT_1"),
        ("06 00:00:01", ""),
        ("08 00:00:00", "DF_CARRIER_04"),
    ]:
        tables.assign(order, datetime.fromisoformat(f"2025-03-{assigned_at}"), carrier)
    tables.taken_over("shipped next day", ship_date=day("2025-03-06"))
    tables.taken_over("never shipped", ship_date=None)
    holdings = [
        (5, "EXTERNAL", 1),
        (6, "EXTERNAL", 1),
        (6, "FLEET", 1),
        (7, "BLANK", 0),
    ]
    holdings += [(8, "UNPROVEN", 1), (9, "UNPROVEN", 1)]
    return [
        (date(2025, 3, day_num), holder_type, 1, carrier_count)
        for day_num, holder_type, carrier_count in holdings
    ]


@case
def takeover_notice(tables):
    for ship_date in (day("2025-03-04"), day("2025-03-06"), day("2025-03-10"), None):
        order = tables.fleet_order(str(ship_date), ship_date=ship_date)
        tables.assign(order, at("10:00:00", "2025-03-01"), "EXT_1")
        tables.assign(order, at("00:00:00", "2025-03-05"), "DF_CARRIER_01")
    return [("EXT_1", 3, 1, -24 + 0.2 * 48, 24, 24 + 0.8 * 96)]


@case
def order_state_as_of(tables):
    order = tables.fleet_order("O")
    as_of = datetime(2026, 1, 1)
    tables.price(order, at("10:00:00"), "0", "0.1")
    tables.price(order, at("11:00:00"), "0.1", "n/a")
    tables.assign(order, as_of, "EXT_9")
    tables.assign(order, as_of, "")
    tables.fleet_truck(order, as_of + timedelta(seconds=1))
    tables.price(tables.fleet_order("priced"), at("10:00:00"), "0", "0.1", "PLN")
    tables.assign(tables.fleet_order("too new"), as_of + timedelta(seconds=1), "EXT_1")
    return [
        ("O", "", None, None, 4, as_of),
        ("priced", None, None, "220", 1, at("10:00:00")),
    ]


@case
def duplicate_charges(tables):
    unknown_order = {"order_id": "O"}
    for amount, currency in [
        (100, None),
        (100, None),
        (100, "EUR"),
        (100, "eur"),
        (0, "EUR"),
        (0, "EUR"),
        (-5, "EUR"),
    ]:
        tables.charge(unknown_order, amount, currency)
    tables.charge(unknown_order, -5, created_timestamp=None)
    tables.charge(unknown_order, -5, created_timestamp=None)
    return [
        ("O", "EXT_1", None, "0.01", 2, 1, LOADED_AT, LOADED_AT, "0"),
        ("O", "EXT_1", "EUR", "-0.0005", 3, 2, LOADED_AT, LOADED_AT, "-5"),
    ]


@case
def change_chain_breaks(tables):
    order = tables.fleet_order("O")
    first_change = tables.price(order, at("10:00:00"), "9", "1 ")
    tables.add(
        "change_position",
        **(tables.rows["change_position"][0] | {"old_currency": "PLN"}),
    )
    tables.price(order, at("10:00:00"), " 1", " 2")
    tables.assign(order, at("10:30:00"), "EXT_1")
    tables.price(order, at("11:00:00"), "2.0", "3")
    return [
        (
            "O",
            "NET_AMOUNT",
            first_change["change_number"] + 3,
            at("11:00:00"),
            "2.0",
            at("10:00:00"),
            " 2",
        )
    ]


@case
def location_name_conflicts(tables):
    location_names = {
        "source_location_name": "aton",
        "destination_location_name": "aton",
    }
    tables.order("round trip", destination_location_id="A", **location_names)
    for name in ("Aton", "Aton", "Aton ", None):
        tables.order("O", source_location_name=name)
    return [
        ("A", "Aton", 2, 3, "Aton", True),
        ("A", "aton", 2, 3, "Aton", False),
        ("A", "Aton ", 1, 3, "Aton", False),
    ]


@case
def tender_type_mismatches(tables):
    spot_order, _, _ = (
        tables.fleet_order("logged as spot", tender_type=value)
        for value in ("sPOT", "Spot ", None)
    )
    tables.log(spot_order, SPOT)
    tables.log(tables.fleet_order("logged as contract", tender_type="spot"), CONTRACT)
    tables.log(tables.fleet_order("logged as both"), f"{SPOT} {CONTRACT}")
    return [
        (2, "logged as spot", "Spot ", "NON_SPOT", "SPOT", SPOT),
        (3, "logged as spot", None, "NON_SPOT", "SPOT", SPOT),
        (4, "logged as contract", "spot", "SPOT", "NON_SPOT", CONTRACT),
    ]


@case
def currency_exposure(tables):
    outside_order = tables.order("outside")
    fleet_order = tables.fleet_order("own")
    for amount, currency in [("0.25", "PLN"), (None, "PLN"), (5, "eur")]:
        tables.charge(outside_order, amount, currency)
    for amount, currency in [("0.1", None), ("0.2", None), ("n/a", "GBP")]:
        tables.price(fleet_order, at("10:00:00"), "0", amount, currency)
    return [
        ("CHARGE", "PLN", "CONVERTED", 2, 1, 1, "0.06"),
        ("CHARGE", "eur", "DROPPED", 1, 0, 1, None),
        ("CHANGE", None, "TAKEN_AS_EUR", 2, 2, 1, "3000"),
        ("CHANGE", "GBP", "CONVERTED", 1, 0, 1, None),
    ]


@case
def cost_balance_restatement(tables):
    cutoff = datetime(2026, 6, 1)
    for month in (3, 4, 5, 6):
        tables.fleet_order(str(month), ship_date=date(2026, month, 1))
    for month, amounts, late_amount in [
        (3, [900], 900),
        (4, [900], 1300),
        (5, [], 1000),
        (6, [], 1200),
    ]:
        tables.charge(
            tables.shipment(CONTRACT, f"2026-0{month}-01", *amounts),
            late_amount,
            created_timestamp=cutoff,
        )
    return [
        (2, "4", day("2026-04-01"), 4, 4, "-100", "100", "200"),
        (3, "5", day("2026-05-01"), 6, 4, None, "0", "0"),
    ]


@case
def fleet_cost_curves(tables):
    tables.route(operating_region="East")
    groups = {
        ("B", 2025): [(100, 300), (200, 600), (300, 600), (0, 50), (400, 0)],
        ("C", 2025): [(100, 500), (100, 500), (200, 500)],
        ("B", 2024): [(100, 300), (100, 400), (100, 500)],
        ("B", 2023): [(100, 300), (200, 400)],
    }
    for (destination, year), points in groups.items():
        for distance, cost in points:
            shipment = {
                "ship_date": date(year, 1, 1),
                "destination_location_id": destination,
            }
            tables.fleet_order("O", cost, total_distance_km=distance, **shipment)
    return [("East", 2025, 3, 200, 1.5, 0.75), (None, 2025, 3, 500, 0, None)]


def as_written(value):
    if isinstance(value, list):
        return list(map(as_written, value))
    return f"{value.normalize():f}" if isinstance(value, Decimal) else value


def cast_to_field_type(value, field):
    return (
        float(value) if field.dataType == DoubleType() and value is not None else value
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        expected = CASES[name](tables := Tables())
        model = FreightModel.open(spark, tables.write(cases_dir / name))
        if tables.facts:
            columns = StructType.fromDDL(FACT).names
            model = model.using(
                fact=create_df(
                    spark, FACT, [tuple(map(row.get, columns)) for row in tables.facts]
                )
            )
        result = QUERIES[name](spark, model)
        assert_same_rows(
            [as_written(list(row)) for row in result.collect()],
            [
                [
                    cast_to_field_type(*pair)
                    for pair in zip(row, result.schema, strict=True)
                ]
                for row in expected
            ],
        )

    return run_concurrently(run_case, get_selected_cases(request, "name"))


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[(name,)].result()
