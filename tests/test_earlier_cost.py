"""Tests for tender handovers, the carrier timeline and the earlier assigned cost, using hand-computed cases."""

from tests.builders import Freight, at, by


def test_tender_round_gap_excludes_order_without_direct_fleet_request(model_of):
    freight, orders = Freight(), {}
    for order_id, awards in {
        "next round": {1: "EXT_1", 2: "DF_CARRIER_01", 5: "DF_CARRIER_02"},
        "gap": {1: "EXT_1", 2: None, 3: "DF_CARRIER_05"},
        "gap but direct": {1: "INTERNAL_01", 3: "DF_CARRIER_01"},
        "ended outside": {2: "DF_CARRIER_01", 4: "EXT_1"},
        "never outside": {None: "EXT_1", 3: "DF_CARRIER_01"},
    }.items():
        orders[order_id] = freight.taken_over(order_id)
        freight.price(orders[order_id], at("10:30:00"), "0", "0.05")
        for sequence, carrier in awards.items():
            freight.award(orders[order_id], sequence, carrier)
    freight.request(freight.tender_step(orders["gap but direct"]), "INTERNAL_FLEET_02")
    freight.request(freight.tender_step(orders["gap"]), "INTERNAL_FLEET_03")
    model = model_of(freight)
    assert sorted(model.handovers.collect()) == [
        ("gap", 1, 3, False, True),
        ("gap but direct", 1, 3, True, False),
        ("next round", 1, 2, False, False),
    ]
    assert by(model.earlier_costs, "order_id").keys() == orders.keys() - {"gap"}


def test_events_exclude_hyphenated_values_nulls_and_other_object_classes(model_of):
    freight = Freight()
    order = freight.fleet_order("O")
    for old_value, new_value in (
        ("", "kept"),
        (None, "X"),
        ("X", None),
        ("12-", "X"),
        ("X", "EXT-1"),
    ):
        freight.change(order, at("10:00:00"), "CARRIER_ID", old_value, new_value)
    freight.change(order, at("10:00:00"), "GROSS_WEIGHT", "1", "2")
    freight.assign(order, at("10:00:00"), "X", object_class="INVOICE")
    freight.assign(order, at("10:00:00"), "set aside", change_time="24:00:00")
    model = model_of(freight)
    assert [event.new_value for event in model.events.collect()] == ["kept"]
    assert model.unreadable_changes.select("new_value", "change_time").collect() == [
        ("set aside", "24:00:00")
    ]


def test_fleet_truck_events_split_windows_and_confirm_shared_carriers_as_fleet(
    model_of,
):
    # The carrier is assigned ten seconds before a boundary between the weekly slices of an order's history.
    assigned_at, freight = at("23:59:50"), Freight()
    truck_times = {
        "an hour before": at("22:59:50"),
        "after 60 seconds": at("00:00:50", "2025-03-06"),
        "after 61 seconds": at("00:00:51", "2025-03-06"),
        "after 300 seconds": at("00:04:50", "2025-03-06"),
        "after 301 seconds": at("00:04:51", "2025-03-06"),
        "after months": at("00:00:00", "2025-09-01"),
    }
    for order_id, truck_time in truck_times.items():
        order = freight.fleet_order(order_id)
        freight.assign(order, assigned_at, "DF_CARRIER_04")
        freight.fleet_truck(order, truck_time)
    windows = model_of(freight).timeline.orderBy("start_timestamp").collect()

    def get_history(order_id):
        order_windows = (window for window in windows if window.order_id == order_id)
        return [
            (window.start_timestamp, window.carrier_id, window.is_internal_fleet)
            for window in order_windows
        ]

    assert get_history("an hour before") == [
        (truck_times["an hour before"], None, 0),
        (assigned_at, "DF_CARRIER_04", 0),
    ]
    assert get_history("after 60 seconds") == [(assigned_at, "DF_CARRIER_04", 1)]
    initial_fleet_flags = {
        "after 61 seconds": 1,
        "after 300 seconds": 1,
        "after 301 seconds": 0,
        "after months": 0,
    }
    for name, is_fleet in initial_fleet_flags.items():
        assert get_history(name) == [
            (assigned_at, "DF_CARRIER_04", is_fleet),
            (truck_times[name], "DF_CARRIER_04", 1),
        ]
    assert not any(row.is_valid_external_carrier for row in windows)


def test_takeover_requires_external_period_and_final_fleet_carrier(model_of):
    freight = Freight()
    for order_id, carriers in {
        "taken": [
            "INTERNAL_01",
            "EXT_1",
            "EXT_2",
            "EXT_2",
            "DF_CARRIER_04",
            "DF_CARRIER_01",
            "INTERNAL_02",
            "",
        ],
        "handed back": ["EXT_1", "DF_CARRIER_01", "EXT_1"],
        "unproven ending": ["EXT_1", "DF_CARRIER_01", "DF_CARRIER_05"],
        "always fleet": ["", "DF_CARRIER_01"],
    }.items():
        order = freight.fleet_order(order_id)
        for hour, carrier in enumerate(carriers, start=10):
            freight.assign(order, at(f"{hour}:00:00"), carrier)
    assert model_of(freight).takeovers.collect() == [
        (
            "taken",
            "EXT_2",
            at("13:00:00"),
            at("14:00:00"),
            at("15:00:00"),
            "INTERNAL_02",
        )
    ]


def test_selects_latest_external_price_and_drops_order_if_selected_price_is_invalid(
    model_of,
):
    freight = Freight()
    for order_id, prices in {
        "last inside": [
            ("10:00:00", "0", "0.05"),
            ("10:59:59", "0", "0.06"),
            ("11:00:00", "0", "0.09"),
        ],
        "at the start": [("10:00:00", "0", "0.05"), ("10:30:00", "0.05", "0")],
        "same second": [("10:30:00", "0", "0.08"), ("10:30:00", "0", "0.07")],
        "just enough": [("10:30:00", "0", "0.01", "USD")],
        "too small": [("10:30:00", "0.09", "0.005")],
        "fallback": [("12:00:00", "0.05", "0.09", "PLN"), ("13:00:00", "0.09", "0.2")],
        "small fallback": [("12:00:00", "0.04", "0.09", "PLN")],
        "unreadable fallback": [
            ("09:00:00", "n/a", "0.09"),
            ("12:00:00", "0.09", "0.1"),
        ],
        "no price": [],
    }.items():
        order = freight.taken_over(order_id)
        for time, *amounts in prices:
            freight.price(order, at(time), *amounts)
    costs = by(model_of(freight).earlier_costs, "order_id")
    assert {order_id: row.earlier_assigned_cost for order_id, row in costs.items()} == {
        "last inside": 600,
        "at the start": 500,
        "same second": 700,
        "just enough": 100,
        "fallback": 110,
    }
