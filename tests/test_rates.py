"""Tests for order scope, tendering types and benchmark rates against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from lanemark.plans import rates
from lanemark.plans.rates import format_rates_for_display
from tests.builders import CONTRACT, SPOT, Freight, at, by


def test_scope_filter_excludes_drafts_cancellations_and_nulls(model_of):
    builder = Freight()
    builder.order("first moment", created_timestamp=datetime(2023, 1, 1))
    builder.order(
        "last moment",
        created_timestamp=datetime(2026, 12, 31, 23, 59, 59),
        market_org="MARKET_02",
    )
    builder.order(
        "other spelling",
        lifecycle_status="Cancelled",
        document_category="BOOKING_ORDER",
    )
    builder.order(None)
    builder.order("too late", created_timestamp=datetime(2027, 1, 1))
    builder.order("cancelled", lifecycle_status="CANCELLED")
    builder.order("no status", lifecycle_status=None)
    builder.order("excluded type", document_type="EXCLUDED_TYPE")
    builder.order("no type", document_type=None)
    builder.order("other market", market_org="MARKET_04")
    builder.order("service", document_category="SERVICE_ORDER")
    model = model_of(builder)

    def get_in_scope_ids(**overrides):
        return set(by(model.with_params(**overrides).orders, "order_id"))

    assert get_in_scope_ids() == {"first moment", "last moment", "other spelling"}
    assert get_in_scope_ids(years=(2023, 2027)) == {"first moment", "too late"}
    assert get_in_scope_ids(markets=("MARKET_04",)) == {"other market"}
    assert get_in_scope_ids(excluded_document_types=()) == get_in_scope_ids() | {
        "excluded type"
    }


def test_execution_is_classified_as_fleet_outside_or_unknown(model_of):
    expected = {
        ("DFX9", "EXT_1"): "FLEET",
        ("DEDICATED ", None): "FLEET",
        (None, "INTERNAL_01"): "FLEET",
        ("DF", "INTERNAL"): "OUTSIDE",
        ("df_road", "EXT_1"): "OUTSIDE",
        (None, "EXT_1"): "UNKNOWN",
        ("ROAD", None): "UNKNOWN",
    }
    builder = Freight()
    for mode, carrier in expected:
        builder.order("O", transport_mode=mode, carrier_code=carrier)
    orders = model_of(builder).orders.collect()
    assert {
        (order.transport_mode, order.carrier_code): order.execution for order in orders
    } == expected


def test_tendering_type_uses_latest_tendering_log_entry(model_of):
    builder = Freight()
    for order_id, description, overrides in (
        ("later", CONTRACT, {"change_time": "08:00:01"}),
        (
            "earlier",
            CONTRACT,
            {"change_date": date(2025, 3, 1), "change_time": "23:00:00"},
        ),
        ("undated", CONTRACT, {"change_date": None}),
        ("tied", CONTRACT, {}),
        ("manual", "TENDERING TYPE : MANUAL", {"change_time": "09:00:00"}),
        (
            "no tendering line",
            "tendering type : contract_primary",
            {"change_time": "09:00:00"},
        ),
        (
            "both",
            f"{CONTRACT}\nTENDERING TYPE : SPOT-FORWARD",
            {"change_time": "09:00:00"},
        ),
    ):
        builder.log(builder.outside_order(order_id, SPOT), description, **overrides)
    types = by(model_of(builder).tendering_types, "order_id")
    assert {name for name, row in types.items() if row.is_spot} == {
        "earlier",
        "tied",
        "no tendering line",
        "both",
    }
    assert {name for name, row in types.items() if row.is_non_spot} == {
        "later",
        "undated",
        "both",
    }


def test_benchmark_rates_average_distinct_charges_and_count_orders(model_of):
    builder = Freight()
    multi_charge_order = builder.outside_order("O2", SPOT, 1000, 1000, 3000)
    builder.charge(multi_charge_order, 1000, created_timestamp=at("12:00:00"))
    builder.charge(multi_charge_order, 9999, delivery_mode="LTL")
    builder.charge(builder.outside_order("O10", SPOT), 10_000, "PLN")
    builder.charge(builder.outside_order("O3", SPOT), 9999, "USD")
    builder.outside_order("C1", CONTRACT, 700)
    builder.outside_order("not shipped yet", SPOT, 9999, ship_date=date(2026, 7, 1))
    builder.outside_order("by the fleet", SPOT, 9999, transport_mode="DF_ROAD")
    [cell] = format_rates_for_display(model_of(builder).benchmark_rates).collect()
    assert cell[6:] == (
        (1000 + 3000 + 1000 + 2200) / 4,
        3,
        "O10, O2, O3",
        700,
        1,
        "C1",
        "A|B|2025-03|1",
    )


def test_cells_with_null_keys_are_not_merged_and_empty_cells_are_dropped(model_of):
    builder = Freight()
    builder.outside_order("both", f"{SPOT} {CONTRACT}", 800, unloading_stop_count=None)
    builder.outside_order("credited", SPOT, 500, -500, unloading_stop_count=2)
    builder.charge(
        builder.outside_order("unknown currency", SPOT, unloading_stop_count=3),
        500,
        "USD",
    )
    cells = format_rates_for_display(model_of(builder).benchmark_rates).collect()
    assert len(cells) == 2
    assert {cell[6:] for cell in cells} == {
        (800, 1, "both", None, None, None, None),
        (None, None, None, 800, 1, "both", None),
    }


def test_route_rates_average_individual_charges_not_cell_means(model_of):
    builder = Freight()
    route = builder.route()
    builder.outside_order("O1", SPOT, 100, 200, "300.02")
    builder.outside_order(
        "O2", SPOT, 1000, unloading_stop_count=None, source_location_name="ATON"
    )
    builder.outside_order("no route", SPOT, 9999, destination_location_id="Z")
    assert model_of(builder).route_month_benchmarks.collect() == [
        (route, "2025-03", Decimal("400.01"), None, 2, 0)
    ]


def test_order_lists_can_be_disabled(odd):
    assert (
        "spot_order_list"
        not in odd.with_params(with_order_lists=False).benchmark_rates.columns
    )


def test_skewed_cell_order_list_is_built_from_sorted_chunks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    bills = spark.range(30_000).selectExpr(
        *(
            f"if(id % 3 = 0, 'hot', string(id % 100)) AS {name}"
            for name in rates.CELL_KEYS
        ),
        "'SPOT' AS rate_class",
        "string(id) AS freight_order_number",
        "1BD AS billed_eur",
        "1L AS charge_count",
    )
    chunks = (
        rates._aggregate_by_order_range(bills.selectExpr("*", "1 AS orders"))
        .filter("ship_month = 'hot'")
        .collect()
    )
    assert max(chunk.orders for chunk in chunks) < 2500
    [cell] = rates.benchmark_rates(bills).filter("ship_month = 'hot'").collect()
    assert cell.spot_order_list == ", ".join(sorted(map(str, range(0, 30_000, 3))))
    assert (
        cell.spot_order_count,
        cell.non_spot_order_count,
        cell.non_spot_order_list,
    ) == (10_000, None, None)
