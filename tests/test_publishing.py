"""Tests for published tables, the jobs that write them, and the restartable refresh."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lanemark import FreightModel, Warehouse
from lanemark.jobs import publish, queries
from lanemark.jobs.refresh import (
    STEPS,
    compute_control_totals,
    load_published_model,
    refresh,
)
from lanemark.operators.checks import DataError
from lanemark.quality.queries import source_validation
from lanemark.reports.queries import kpi_overview
from lanemark.sources.scratch import materialize, new_scratch_path
from lanemark.sources.tables import Table
from tests.builders import SPOT, Freight, by, create_df
from tests.compare import assert_same_frames, assert_same_rows, run_sql_spec


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "published"))


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    table = warehouse["numbers"]
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 90, id, raise_error('task failed')) AS id"
            )
        )
    assert table.read().count() == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse["numbers"]
    with pytest.raises(FileNotFoundError):
        table.read()
    versions = [table.replace(spark.range(size)) for size in range(6)]
    assert [version.count() for version in versions] == list(range(6))
    assert (
        table.current().number,
        table.read().count(),
        len(table.unused_paths()),
    ) == (6, 5, 5)


def test_partition_values_round_trip(spark, tmp_path):
    df = create_df(
        spark,
        "month string, value int",
        [("2026-01", 1), ("007", 2), ("a/b=c", 3), (None, 4)],
    )
    assert_same_frames(
        Table(spark, str(tmp_path), partition_by="month").replace(df), df
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="on a cluster", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_rates_are_partitioned_by_month_sorted_and_overwritten_on_rerun(
    spark, odd, warehouse
):
    first_run = queries.benchmark_rates(
        spark, odd, target_dir=warehouse.folder
    ).collect()
    keys = [
        (
            row.source_location_id or "~",
            row.destination_location_id or "~",
            row.ship_month,
        )
        for row in first_run
    ]
    assert keys == sorted(keys)
    queries.benchmark_rates(
        spark, odd.with_params(as_of_date=date(2026, 1, 1)), target_dir=warehouse.folder
    )
    expected_rows = [row for row in first_run if row.ship_month < "2026-01"]
    table = warehouse["benchmark_rates"]
    assert table.read().count() == len(expected_rows)
    assert set(table.current().partitions) == {
        f"ship_month={row.ship_month}" for row in expected_rows
    }


def test_route_benchmarks_are_written_as_csv_with_header(spark, odd, warehouse):
    benchmarks = queries.route_month_benchmarks(spark, odd, target_dir=warehouse.folder)
    headers = {
        file.read_text("utf-8").splitlines()[0]
        for file in Path(warehouse.folder).rglob("*.csv")
    }
    assert headers == {",".join(benchmarks.columns)}


def test_unparseable_changes_are_quarantined_and_counted(spark, odd, warehouse):
    queries.earlier_assigned_cost(spark, odd, target_dir=warehouse.folder)
    expected_count = len(run_sql_spec("unreadable_changes", odd))
    assert warehouse["unreadable_changes"].read().count() == expected_count > 0
    assert warehouse["unreadable_change_count"].read().collect() == [(expected_count,)]


def test_validation_quarantines_failed_rows_by_check(spark, odd, warehouse):
    failed = (
        source_validation(spark, odd, warehouse.folder)
        .filter("failed_rows > 0")
        .drop("checked_rows")
    )
    assert_same_rows(
        warehouse["source_quarantine"].read().groupBy("check_name").count().collect(),
        failed.collect(),
    )


@pytest.mark.parametrize(
    "lookup", ["earlier_costs", "lowest_bids", "benchmark_lookup", "rank_1_rates"]
)
def test_fact_publish_fails_on_duplicate_lookup_keys(odd, warehouse, lookup):
    lookup_df = materialize(getattr(odd, lookup))
    with pytest.raises(DataError, match="more than one row"):
        publish.fleet_order_fact(
            odd.deriving("fact").using(**{lookup: lookup_df.union(lookup_df)}),
            warehouse,
        )
    assert warehouse["fleet_order_fact"].current() is None


def test_source_schema_mismatch_fails_refresh_before_any_write(odd, warehouse):
    contracts = (
        odd.sources["contract_rates"]
        .drop("valid_to")
        .withColumn("rate_eur", F.lit(1.5))
    )
    with pytest.raises(
        DataError,
        match="valid_to should be date but is absent.*rate_eur should be decimal",
    ):
        refresh(odd.reading(contract_rates=contracts), warehouse)
    assert not Path(warehouse.folder).exists()


def test_restarted_refresh_builds_only_missing_tables(spark, odd, warehouse):
    tables = [step.table for step in STEPS]
    assert refresh(odd, warehouse, stop_after="earlier_assigned_cost") == tables[:3]
    assert refresh(odd, warehouse) == tables[3:]
    assert refresh(odd, warehouse) == []
    assert {warehouse[table].current().number for table in tables} == {1}

    rules = warehouse["dim_cost_balance_source"].read()
    priorities = rules.select(
        "cost_balance_source_key", "rule_priority", "is_fallback"
    ).collect()
    assert sorted(priorities) == [
        (key, 99 if key == 6 else key, key >= 3) for key in range(1, 7)
    ]
    report = kpi_overview(spark, load_published_model(odd, warehouse))
    assert all("/published/fleet_order_fact/" in file for file in report.inputFiles())
    assert_same_frames(report, kpi_overview(spark, odd))


def test_changed_source_files_or_params_start_new_run(spark, tmp_path, warehouse):
    builder = Freight()
    builder.outside_order("O1", SPOT, 1000)
    refresh(
        FreightModel.open(spark, builder.write(tmp_path)),
        warehouse,
        stop_after="benchmark_rates",
    )
    builder.outside_order("O2", SPOT, 2000)
    model = FreightModel.open(spark, builder.write(tmp_path))
    refresh(model, warehouse)
    assert (
        by(compute_control_totals(warehouse), "table_name")[
            "benchmark_rates"
        ].control_total
        == 2
    )
    rebuilt_tables = refresh(
        model.with_params(years=(2025,)), warehouse, stop_after="benchmark_rates"
    )
    assert rebuilt_tables == ["shipment_bills", "benchmark_rates"]


def test_refresh_with_source_overrides_requires_run_id(odd, warehouse):
    model = odd.reading(dim_route=odd.sources["dim_route"])
    with pytest.raises(ValueError, match="name the run"):
        refresh(model, warehouse)
    assert refresh(model, warehouse, "june close", stop_after="shipment_bills") == [
        "shipment_bills"
    ]
