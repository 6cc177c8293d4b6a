"""Generate random source tables with frequent nulls, duplicates, ties and near matches.

All data is synthetic, and malformed values are intentional. Values are sampled from low-cardinality lists
so that they collide often.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations

from tests.builders import CONTRACT, SPOT, Freight

_LOCATIONS = "ABCD"
_FLEET_CARRIERS = ("DF_CARRIER_01", "DF_CARRIER_04")
_CARRIERS = (
    "EXT_1",
    "EXT_2",
    "EXT_3",
    "EXT_3",
    "EXT-4",
    *_FLEET_CARRIERS,
    "INTERNAL_01",
    "",
    None,
)
_CARRIER_CHANGE_VALUES = (
    "EXT_1",
    "EXT_2",
    "EXT_9",
    *_FLEET_CARRIERS,
    "DF_CARRIER_05",
    "INTERNALX",
    "INTERNAL",
    "",
    " ",
)
_TRUCKS = (
    "x INTERNAL_FLEET_PATTERN_01",
    "internal fleet\npattern.03 y",
    "internal_fleet_pattern_04",
    "",
)
_AMOUNTS = (
    "0.05",
    "0.1234565",
    " 0.09 ",
    "+.2",
    "1e0",
    "0.011",
    "0.005",
    "0",
    "",
    "n/a",
    "1,5",
    "3-",
    "0.07000000005",
)
_CURRENCIES = ("EUR", "EUR", "EUR", "EUR", "PLN", "CHF", "GBP", "USD", "eur")
_EDGE_CASE_LOG_LINES = (
    f"é\n{CONTRACT} / {SPOT}",
    "TENDERING TYPE : SPOT-FORWARD 😀",
    SPOT[:-3],
    "note",
)
_LOG_LINES = (SPOT, SPOT, CONTRACT, CONTRACT, *_EDGE_CASE_LOG_LINES)
_FIELDS = [("CARRIER_ID", _CARRIER_CHANGE_VALUES), ("NET_AMOUNT", _AMOUNTS)] * 2 + [
    ("RESOURCE_ID", _TRUCKS)
]
_LABELS = ("East", "West", "West ", 'A, "B" → C', "", None)
_GAP_SECONDS = (0, 1, 59, 60, 61, 299, 300, 301, 1799, 1800, 86_400, 604_800, 3_000_000)
_INVALID_TIMESTAMPS = (
    {"change_date": "2025-02-30"},
    {"change_time": "24:00:00"},
    {"change_time": "8:00:00"},
    {"change_date": ""},
)

# Non-nullable columns, and tables whose first column is a unique key.
_NON_NULL_COLUMNS = {
    "transport_orders": {"order_key"},
    "transport_order_change_log": {"parent_key", "loaded_at"},
    "tendering_process": {"tendering_key"},
    "tendering_steps": {"step_key"},
    "tendering_requests": {"request_key"},
    "change_header": {"change_number", "loaded_at", "object_class", "object_id"},
    "change_position": {"change_number", "field_name"},
    "carrier_master": {"carrier_key"},
    "dim_route": {"route_key", "source_location_id", "destination_location_id"},
    "contract_rates": {"contract_key", "route_key", "carrier_key"},
}
_UNIQUE_KEY_TABLES = {
    "transport_orders",
    "tendering_process",
    "tendering_steps",
    "carrier_master",
    "dim_route",
    "contract_rates",
}


def generate_edge_case_freight(seed: int, num_orders: int = 700) -> Freight:
    freight, rng = Freight(), random.Random(seed)
    carrier_keys = [
        freight.carrier(name, carrier_name=rng.choice(_LABELS)) for name in _CARRIERS
    ]
    _add_routes(freight, rng, carrier_keys)
    for order_index in range(num_orders):
        order = _add_order(freight, rng, order_index)
        _add_log_and_charges(freight, rng, order)
        _add_changes(
            freight, rng, order, 400 if order_index == 0 else rng.randrange(14)
        )
        _add_tenders(freight, rng, order, [*carrier_keys, *carrier_keys[5:7] * 2, 9999])
    for table_name, rows in freight.rows.items():
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in _NON_NULL_COLUMNS.get(table_name, ())
                    and rng.random() < 0.02
                }
            )
        if table_name not in _UNIQUE_KEY_TABLES:
            rows.extend(rng.choices(rows, k=len(rows) // 8))
        rng.shuffle(rows)
    return freight


def _add_routes(freight: Freight, rng: random.Random, carrier_keys: list[int]) -> None:
    validity_dates = (
        date(2024, 1, 1),
        date(2025, 12, 1),
        date(2026, 1, 1),
        date(2026, 5, 31),
    )
    for source, destination in [*permutations(_LOCATIONS, 2), ("A", "A"), ("B", "C")][
        1:
    ]:
        labels = {
            column: rng.choice(_LABELS)
            for column in ("operating_region", "lane_city", "lane_country", "lane_key")
        }
        route = freight.route(source, destination, **labels)
        for _ in range(rng.randrange(9)):
            terms = {
                "valid_from": rng.choice(validity_dates),
                "valid_to": rng.choice((*validity_dates, None, None, None)),
            }
            rate = rng.choice((0, 900, 1000, 1000, 1200))
            terms |= {
                "carrier_key": rng.choice(carrier_keys[:4]),
                "carrier_rank": rng.randint(1, 2),
            }
            freight.contract(route, rate, **terms)


def _add_order(freight: Freight, rng: random.Random, order_index: int) -> dict:
    source, destination = (
        ("B", "C") if rng.random() < 0.33 else rng.choices(_LOCATIONS, k=2)
    )
    month = rng.choice(
        (
            "2024-02",
            "2025-01",
            "2025-11",
            "2026-01",
            "2026-02",
            "2026-04",
            "2026-06",
            "2026-07",
        )
    )
    return freight.order(
        f"O{rng.randrange(20) if rng.random() < 0.06 else order_index}",
        market_org=rng.choice(["MARKET_01"] * 9 + ["MARKET_03"] * 9 + ["MARKET_04"]),
        created_timestamp=rng.choice(
            [datetime(2023, 1, 1)] * 20 + [datetime(2027, 1, 1)]
        ),
        transport_mode=(
            rng.choice(("ROAD", "DF", "df_road", "DFX", "DEDICATED_ROAD"))
            if order_index
            else "DF_ROAD"
        ),
        carrier_code=rng.choice(["EXT_1"] * 8 + ["INTERNAL", "INTERNAL_01"]),
        ship_date=date.fromisoformat(f"{month}-01") - timedelta(days=rng.randrange(2)),
        source_location_id=source,
        source_location_name=source + rng.choice([""] * 12 + [" ", "ｚ", "😀"]),
        destination_location_id=destination,
        destination_location_name=destination,
        unloading_stop_count=rng.choice((1, 1, 1, 2)),
        total_distance_km=rng.choice((0, 120, 500, 500, 1400)),
        tender_type=rng.choice(("Spot", "SPOT", "spot ", "Contract", "")),
        service_request=rng.choice(("Express", "Standard", "")),
        df_cost_corrected=rng.choice(
            (0, -50, 500, 1000, 1500, 2500, Decimal("1499.99"))
        ),
    )


def _random_arrival_time(rng: random.Random) -> datetime:
    return datetime(2026, rng.choice((1, 4, 5, 6)), 1) - timedelta(
        seconds=rng.randrange(2)
    )


def _add_log_and_charges(freight: Freight, rng: random.Random, order: dict) -> None:
    for _ in range(rng.randint(1, 4)):
        change_date = order["ship_date"] - timedelta(days=rng.randrange(2))
        change_time = rng.choice(("08:00:00", "9:00", "10:00:00"))
        freight.log(
            order,
            rng.choice(_LOG_LINES),
            change_date=change_date,
            change_time=change_time,
            loaded_at=_random_arrival_time(rng),
        )
    for _ in range(rng.choice((0, 1, 1, 1, 2, 4))):
        amount = rng.choice(
            (0, -1000, 980, 1000, 1000, "1000.01", 1020, "1020.01", 1100, 1250, 11000)
        )
        overrides = {
            "carrier_id": rng.choice(_CARRIERS[:3]),
            "delivery_mode": rng.choice(["FTL"] * 8 + ["LTL", "ftl"]),
        }
        freight.charge(
            order,
            amount,
            rng.choice(_CURRENCIES),
            created_timestamp=_random_arrival_time(rng),
            **overrides,
        )


def _add_changes(
    freight: Freight, rng: random.Random, order: dict, num_changes: int
) -> None:
    # 2026-01-01 is a Thursday, the boundary of the weekly buckets used to partition change histories.
    changed_at = datetime(2026, 1, 1) - timedelta(seconds=rng.choice(_GAP_SECONDS))
    for _ in range(num_changes):
        field, values = rng.choice(_FIELDS)
        header = {"loaded_at": _random_arrival_time(rng)}
        if rng.random() < 0.08:
            header |= rng.choice(
                (
                    *_INVALID_TIMESTAMPS,
                    {"object_class": "INVOICE"},
                    {"change_number": rng.randrange(30)},
                )
            )
        freight.change(
            order,
            changed_at,
            field,
            *rng.choices(values, k=2),
            rng.choice(_CURRENCIES),
            **header,
        )
        changed_at += timedelta(seconds=rng.choice(_GAP_SECONDS))


def _add_tenders(
    freight: Freight, rng: random.Random, order: dict, carrier_keys: list[int]
) -> None:
    for _ in range(rng.randrange(6)):
        step = freight.tender_step(
            order,
            rng.randint(1, 5),
            rng.choice(("SPOT", "CONTRACT", "CONTRACT", "spot")),
        )
        for _ in range(rng.randrange(4)):
            invited_carrier = rng.choice(
                (*_CARRIERS, "INTERNAL_FLEET_01", "INTERNAL_FLEET_03")
            )
            request = freight.request(
                step, invited_carrier, sent_at=_random_arrival_time(rng)
            )
            for _ in range(rng.randrange(4)):
                status = rng.choice(
                    ("AWARDED", "NOT_AWARDED", "NOT_AWARDED", "REJECTED", "awarded")
                )
                responded_at = request["sent_at"] + timedelta(
                    seconds=rng.choice((-1, 0, 90.5, 7200, 7200.001, 90_000))
                )
                freight.respond(
                    request,
                    status,
                    rng.choice(carrier_keys),
                    rng.choice((0, 500, 1000, 1000, 2000)),
                    responded_at,
                )
