"""Jobs that read the source tables and publish result tables to ``target_dir``.

Each job returns what it published. Without ``target_dir``, tables are written to a new folder in shared scratch space.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanemark.jobs import publish
from lanemark.jobs.merges import EarlierCostMerge, LateChargeMerge, Merge
from lanemark.jobs.refresh import compute_control_totals, refresh
from lanemark.jobs.star_files import balance_star, export_star
from lanemark.params import Params
from lanemark.plans.model import FreightModel, Source
from lanemark.plans.rates import format_rates_for_display
from lanemark.sources.deliveries import split_at_cutoffs
from lanemark.sources.schemas import SCHEMAS
from lanemark.sources.scratch import materialize
from lanemark.sources.tables import BatchId
from lanemark.sources.warehouse import Warehouse

_RATE_SOURCES = (
    "transport_orders",
    "transport_order_change_log",
    "freight_order_charges",
)
_CHANGE_SOURCES = ("transport_orders", "change_header", "change_position")
_TENDER_SOURCES = (
    "tendering_process",
    "tendering_steps",
    "tendering_requests",
    "tendering_responses",
)


def _build_validated_model(
    spark: SparkSession, source: Source, params: Params | None, tables: Iterable[str]
) -> FreightModel:
    model = FreightModel.open(spark, source, params)
    model.sources.check(tables)
    return model


def _batch_series_name(merge: Merge, cutoffs: Iterable[date]) -> str:
    """Name a batch series by source version and cutoff dates, so a rerun merges new data instead of skipping it."""
    return " ".join([merge.model.sources.version(merge.delivered), *map(str, cutoffs)])


def benchmark_rates(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish the average spot and non-spot rates per lane, ship month and stop count, partitioned by month."""
    model = _build_validated_model(spark, source, params, _RATE_SOURCES)
    return format_rates_for_display(
        publish.benchmark_rates(model, Warehouse(spark, target_dir))
    )


def route_month_benchmarks(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish the rates per route and month as CSV files for reporting tools."""
    model = _build_validated_model(spark, source, params, (*_RATE_SOURCES, "dim_route"))
    return publish.route_month_benchmarks(model, Warehouse(spark, target_dir))


def order_change_events(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish timestamped carrier, amount and resource changes of fleet orders, and quarantine unparseable ones."""
    model = _build_validated_model(spark, source, params, _CHANGE_SOURCES)
    return publish.order_change_events(model, Warehouse(spark, target_dir))


def earlier_assigned_cost(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish the cost of the last external carrier for each order that was reassigned to the fleet."""
    model = _build_validated_model(
        spark, source, params, (*_CHANGE_SOURCES, *_TENDER_SOURCES, "carrier_master")
    )
    return publish.earlier_assigned_cost(model, Warehouse(spark, target_dir))


def fleet_order_fact(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish one row per fleet order with its own cost and its five alternative costs."""
    return publish.fleet_order_fact(
        _build_validated_model(spark, source, params, SCHEMAS),
        Warehouse(spark, target_dir),
    )


def cost_balance(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish each fleet order's saving or loss against its most realistic alternative, and the rule dimension."""
    return publish.cost_balance(
        _build_validated_model(spark, source, params, SCHEMAS),
        Warehouse(spark, target_dir),
    )


def dim_calendar(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish the calendar dimension for all years with fleet shipments."""
    model = _build_validated_model(spark, source, params, ["transport_orders"])
    return publish.dim_calendar(model, Warehouse(spark, target_dir))


def reporting_model_refresh(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Refresh the reporting model in two phases and return its control totals.

    The first phase stops after the benchmark rates and the earlier costs, which scan the large history tables. The
    second resumes using only the state in the target folder, as after any interruption, and builds the rest.
    """
    warehouse = Warehouse(spark, target_dir)
    refresh(
        FreightModel.open(spark, source, params),
        warehouse,
        stop_after="earlier_assigned_cost",
    )
    refresh(FreightModel.open(spark, source, params), warehouse)
    return compute_control_totals(warehouse)


def star_file_balance(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Export the reporting model as CSV and compute each order's balance and dimension attributes from those files."""
    model = _build_validated_model(spark, source, params, SCHEMAS).with_params(
        benchmark_grain="route_month"
    )
    model = model.using(
        route_month_benchmarks=materialize(model.route_month_benchmarks)
    )
    balances = balance_star(
        spark,
        export_star(model, Warehouse(spark, target_dir).path("star")),
        model.params,
    )
    dim_cols = (
        "year_month",
        "iso_week",
        "lane_city",
        "operating_region",
        "carrier_name",
        "cost_balance_source",
    )
    return balances.select(
        "order_key",
        *dim_cols,
        "is_fallback",
        "df_cost_corrected",
        "alternative_cost",
        "cost_balance",
    )


def benchmark_rates_late_charge_merge(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Load the benchmark rates as of three months ago, then merge later charges one posting month at a time.

    The last batch is applied twice to simulate a loader retrying after a lost acknowledgement.
    """
    merge = LateChargeMerge.open(spark, source, params, target_dir)
    cutoffs = [merge.model.params.month_start(months_back) for months_back in (3, 2, 1)]
    batches = list(
        enumerate(
            split_at_cutoffs(merge.model.sources, "freight_order_charges", cutoffs)
        )
    )
    series_name = _batch_series_name(merge, cutoffs)
    for batch_number, charges in (*batches, batches[-1]):
        merge.apply(BatchId(series_name, batch_number), freight_order_charges=charges)
    return format_rates_for_display(merge.read())


def earlier_cost_incremental_merge(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Load the earlier assigned costs as of six months ago, then merge later change headers in two incremental loads.

    The last load is first staged in a dry run, which leaves the table unchanged, and then applied.
    """
    merge = EarlierCostMerge.open(spark, source, params, target_dir)
    cutoffs = [merge.model.params.month_start(months_back) for months_back in (6, 2)]
    initial_load, first_increment, last_increment = split_at_cutoffs(
        merge.model.sources, "change_header", cutoffs
    )
    series_name = _batch_series_name(merge, cutoffs)
    merge.apply(BatchId(series_name, 0), change_header=initial_load)
    merge.apply(BatchId(series_name, 1), change_header=first_increment)
    merge.dry_run(change_header=last_increment)
    merge.apply(BatchId(series_name, 2), change_header=last_increment)
    return merge.read()
