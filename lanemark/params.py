"""Business parameters shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import Literal


@dataclass(frozen=True)
class Params:
    """Scope, fleet identifiers and thresholds. ``*_patterns`` use SQL LIKE syntax: ``_`` matches any one character."""

    # Orders in scope for the analysis. Years refer to the creation date; only orders shipped before the as-of date
    # feed the benchmarks.
    markets: tuple[str, ...] = ("MARKET_01", "MARKET_02", "MARKET_03")
    years: tuple[int, ...] = (2023, 2024, 2025, 2026)
    document_categories: tuple[str, ...] = ("TRANSPORT_ORDER", "BOOKING_ORDER")
    excluded_document_types: tuple[str, ...] = ("EXCLUDED_TYPE",)
    as_of_date: date = date(2026, 7, 1)

    # Values that identify the in-house fleet. Dedicated carriers drive for the fleet only. Shared carriers also sell
    # their own capacity, so in an order's history they count as fleet only when a fleet truck was assigned.
    fleet_mode_patterns: tuple[str, ...] = ("DF_%", "DEDICATED_%")
    fleet_carrier_patterns: tuple[str, ...] = ("INTERNAL_%",)
    dedicated_carriers: tuple[str, ...] = (
        "DF_CARRIER_01",
        "DF_CARRIER_02",
        "DF_CARRIER_03",
    )
    shared_carriers: tuple[str, ...] = ("DF_CARRIER_04", "DF_CARRIER_05")
    fleet_desks: tuple[str, ...] = ("INTERNAL_FLEET_01", "INTERNAL_FLEET_02")
    fleet_resource_patterns: tuple[str, ...] = (
        "%internal_fleet_pattern_01%",
        "%internal_fleet_pattern_02%",
        "%internal_fleet_pattern_03%",
    )

    # Exchange rates in EUR per unit of each known currency, with at most eight decimal places.
    eur_rates: tuple[tuple[str, Decimal], ...] = (
        ("EUR", Decimal("1")),
        ("PLN", Decimal("0.22")),
        ("CHF", Decimal("0.95")),
        ("GBP", Decimal("1.15")),
    )

    # A truck assigned within this many seconds of a carrier change belongs to the same planning step.
    same_step_seconds: int = 60
    # A shared carrier counts as fleet if a fleet truck was assigned within this many seconds of the period start.
    resource_proof_seconds: int = 300
    # Earlier costs below this threshold are treated as placeholders rather than real prices.
    min_earlier_cost: Decimal = Decimal(100)
    # An award to an external carrier this many tender rounds before the fleet's is too stale to compare with.
    stale_tender_gap: int = 2
    # Absolute balance at which a deviation counts as significant.
    deviation_threshold: Decimal = Decimal(500)
    # Time limit for a carrier to respond to a tender request.
    answer_deadline_seconds: int = 7200
    # A burst is at least this many edits to one order, each less than burst_gap_seconds after the previous one.
    burst_min_edits: int = 3
    burst_gap_seconds: int = 1800

    # Whether a missing fleet cost is treated as zero or makes the order's balance null.
    missing_fleet_cost: Literal["zero", "null"] = "zero"
    # Whether orders are joined to benchmarks on lane, month and stop count, or on route and month.
    benchmark_grain: Literal["lane_month_stops", "route_month"] = "lane_month_stops"
    # Whether the benchmark table lists the order numbers that contribute to each average.
    with_order_lists: bool = True
    # Keys that differ only in this many trailing characters form a block that merges store, read and rewrite as a unit.
    key_block_digits: int = 6

    def __post_init__(self) -> None:
        if not self.markets or not self.years:
            raise ValueError("markets and years must not be empty")
        if (
            min(
                self.same_step_seconds,
                self.resource_proof_seconds,
                self.answer_deadline_seconds,
            )
            < 0
        ):
            raise ValueError("time tolerances must not be negative")
        if self.deviation_threshold <= 0 or self.burst_gap_seconds <= 0:
            raise ValueError(
                "deviation_threshold and burst_gap_seconds must be positive"
            )
        if self.key_block_digits < 0:
            raise ValueError("key_block_digits must not be negative")
        if self.missing_fleet_cost not in ("zero", "null"):
            raise ValueError(f"unknown missing_fleet_cost: {self.missing_fleet_cost!r}")
        if self.benchmark_grain not in ("lane_month_stops", "route_month"):
            raise ValueError(f"unknown benchmark_grain: {self.benchmark_grain!r}")

    @property
    def year_start(self) -> date:
        """The first day of the year of the as-of date."""
        return date(self.as_of_date.year, 1, 1)

    def month_start(self, months_back: int) -> date:
        """Return the first day of the month ``months_back`` months before the as-of date."""
        year, month = divmod(
            self.as_of_date.year * 12 + self.as_of_date.month - 1 - months_back, 12
        )
        return date(year, month + 1, 1)


DEFAULT_PARAMS = Params()
