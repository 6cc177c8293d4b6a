"""Build small source tables row by row. All orders, carriers and prices are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanemark.sources.schemas import SCHEMAS

SPOT = "TENDERING TYPE : SPOT_BID"
CONTRACT = "TENDERING TYPE : CONTRACT_PRIMARY"
SHIP_DATE = date(2025, 3, 10)
LOADED_AT = datetime(2025, 3, 11)

_ORDER_DEFAULTS = {
    "market_org": "MARKET_01",
    "document_category": "TRANSPORT_ORDER",
    "document_type": "STANDARD",
    "created_timestamp": datetime(2025, 3, 1),
    "lifecycle_status": "COMPLETED",
    "transport_mode": "ROAD",
    "carrier_code": "EXT_1",
    "ship_date": SHIP_DATE,
    "source_location_id": "A",
    "source_location_name": "Aton",
    "destination_location_id": "B",
    "destination_location_name": "Beeton",
    "unloading_stop_count": 1,
    "total_distance_km": 500,
}


def at(time: str, day: str = "2025-03-05") -> datetime:
    return datetime.fromisoformat(f"{day} {time}")


def _create_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _create_arrow_table(
            schema, [dict(zip(names, row, strict=True)) for row in rows]
        ),
        schema,
    )


def by(df: DataFrame, key: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the ``key`` column, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


class Freight:
    """Test data builder for the source tables. Unspecified columns get neutral defaults."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._keys = count(1)

    def add(self, table: str, **row) -> dict:
        self.rows[table].append(row)
        return row

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(exist_ok=True)
        for name, rows in self.rows.items():
            pq.write_table(
                _create_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def order(self, order_id: str | None, **columns) -> dict:
        key = next(self._keys)
        keys = {"order_key": key, "order_node_key": -key, "order_id": order_id}
        return self.add("transport_orders", **(_ORDER_DEFAULTS | keys | columns))

    def fleet_order(self, order_id: str, cost: int | None = 1000, **columns) -> dict:
        return self.order(
            order_id, transport_mode="DF_ROAD", df_cost_corrected=cost, **columns
        )

    def outside_order(
        self, order_id: str, log_line: str, *amounts: int | str, **columns
    ) -> dict:
        """Add a shipped order with one log line and one EUR charge per amount."""
        order = self.order(order_id, **columns)
        self.log(order, log_line)
        for amount in amounts:
            self.charge(order, amount)
        return order

    def log(self, order: dict, text: str | None, **columns) -> dict:
        line = {
            "change_date": date(2025, 3, 2),
            "change_time": "08:00:00",
            "loaded_at": LOADED_AT,
        } | columns
        line |= {"parent_key": order["order_node_key"], "change_description": text}
        return self.add("transport_order_change_log", **line)

    def charge(
        self,
        order: dict,
        amount: int | str | None,
        currency: str | None = "EUR",
        **columns,
    ) -> dict:
        """Add a charge, converting ``amount`` from currency units to the source table's scale."""
        return self.add(
            "freight_order_charges",
            freight_order_number=order["order_id"],
            document_currency=currency,
            charge_amount=None if amount is None else Decimal(amount) / 10_000,
            **(
                {
                    "created_timestamp": LOADED_AT,
                    "delivery_mode": "FTL",
                    "carrier_id": "EXT_1",
                }
                | columns
            ),
        )

    def change(
        self,
        order: dict,
        when: datetime,
        field: str,
        old,
        new,
        currency=None,
        **header_columns,
    ) -> dict:
        """Add a change header with one change position and return the header."""
        header = {
            "change_number": next(self._keys),
            "object_class": "TRANSPORT_ORDER",
            "object_id": order["order_key"],
            "change_date": f"{when:%Y-%m-%d}",
            "change_time": f"{when:%H:%M:%S}",
            "loaded_at": LOADED_AT,
        } | header_columns
        position = {
            "field_name": field,
            "old_value": old,
            "new_value": new,
            "old_currency": currency,
        }
        self.add("change_position", change_number=header["change_number"], **position)
        return self.add("change_header", **header)

    def assign(
        self, order: dict, when: datetime, carrier_id: str, **header_columns
    ) -> dict:
        return self.change(order, when, "CARRIER_ID", "", carrier_id, **header_columns)

    def fleet_truck(self, order: dict, when: datetime, **header_columns) -> dict:
        return self.change(
            order,
            when,
            "RESOURCE_ID",
            "",
            "T7 Internal_Fleet_Pattern_02",
            **header_columns,
        )

    def price(
        self,
        order: dict,
        when: datetime,
        old: str,
        new: str,
        currency="EUR",
        **header_columns,
    ) -> dict:
        return self.change(
            order, when, "NET_AMOUNT", old, new, currency, **header_columns
        )

    def taken_over(self, order_id: str, cost: int | None = 1000, **columns) -> dict:
        """Add a fleet order assigned to EXT_1 at 10:00 and reassigned to the fleet at 11:00."""
        order = self.fleet_order(order_id, cost, **columns)
        self.assign(order, at("10:00:00"), "EXT_1")
        self.assign(order, at("11:00:00"), "DF_CARRIER_01")
        return order

    def carrier(self, carrier_id: str | None, **columns) -> int:
        return self.add(
            "carrier_master",
            carrier_key=next(self._keys),
            carrier_id=carrier_id,
            **columns,
        )["carrier_key"]

    def route(self, source: str = "A", destination: str = "B", **columns) -> int:
        lane = {"source_location_id": source, "destination_location_id": destination}
        return self.add("dim_route", route_key=next(self._keys), **lane, **columns)[
            "route_key"
        ]

    def contract(self, route_key: int, rate: int | None, **columns) -> dict:
        terms = {
            "carrier_key": 1,
            "carrier_rank": 1,
            "valid_from": date(2025, 1, 1),
        } | columns
        return self.add(
            "contract_rates",
            contract_key=next(self._keys),
            route_key=route_key,
            rate_eur=rate,
            **terms,
        )

    def tender_step(
        self, order: dict, sequence: int | None = 1, step_type: str | None = "SPOT"
    ) -> dict:
        """Add a tender round with one step and return the foreign keys for that step's requests."""
        key = next(self._keys)
        self.add(
            "tendering_process",
            tendering_key=key,
            order_key=order["order_key"],
            tender_sequence_number=sequence,
        )
        self.add(
            "tendering_steps", step_key=-key, tendering_key=key, step_type=step_type
        )
        return {"step_key": -key, "order_key": order["order_key"]}

    def request(
        self, step: dict, invited_carrier: str | None = "EXT_1", **columns
    ) -> dict:
        request = {
            "request_key": next(self._keys),
            "carrier_internal_id": invited_carrier,
            "sent_at": at("08:00:00"),
        }
        return self.add("tendering_requests", **(request | step | columns))

    def respond(
        self, request: dict, status: str | None, carrier_key=None, bid=None, when=None
    ) -> dict:
        response = {
            "award_status": status,
            "carrier_key": carrier_key,
            "bid_amount": bid,
            "responded_at": when,
        }
        return self.add(
            "tendering_responses", request_key=request["request_key"], **response
        )

    def award(self, order: dict, sequence: int | None, carrier_id: str | None) -> dict:
        request = self.request(self.tender_step(order, sequence, "CONTRACT"))
        return self.respond(request, "AWARDED", self.carrier(carrier_id))
