import shutil
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from lanemark import Warehouse
from lanemark.catalog import MERGES, QUERIES
from lanemark.cli import main
from lanemark.jobs.star_files import STAR_SCHEMAS
from tests.builders import CONTRACT, Freight, at


@pytest.fixture
def source(spark, tmp_path):
    freight = Freight()
    freight.outside_order("outside", CONTRACT, 1100, market_org="MARKET_09")
    freight.fleet_order("own", market_org="MARKET_09")
    freight.fleet_order("other market")
    return freight.write(tmp_path / "source")


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_refresh_then_report_from_published_tables(spark, source, tmp_path, capsys):
    target_dir = str(tmp_path / "published")
    scope_args = ["--source", source, "--markets", "MARKET_09", "--years", "2025"]
    main(["refresh", *scope_args, "--target", target_dir])
    assert "cost_balance|1|100.00" in capsys.readouterr().out.replace(" ", "")
    path_args = ["--published", target_dir, "--target", target_dir]
    main(
        [
            "query",
            "deviation_orders",
            *scope_args,
            *path_args,
            "--deviation-threshold",
            "100",
        ]
    )
    [order] = Warehouse(spark, target_dir)["deviation_orders"].read().collect()
    assert (order.order_id, order.cost_balance, order.direction) == (
        "own",
        Decimal(100),
        "SAVING",
    )


def test_follow_processes_pending_inbox_files(spark, source, tmp_path):
    (inbox := tmp_path / "inbox" / "transport_order_change_log").mkdir(parents=True)
    shutil.copy(f"{source}/transport_order_change_log.parquet", inbox)
    path_args = [
        "--source",
        source,
        "--inbox",
        str(inbox.parent),
        "--target",
        target_dir := str(tmp_path / "published"),
    ]
    main(["follow", "latest_tendering_type", *path_args, "--markets", "MARKET_09"])
    [order] = (
        MERGES["latest_tendering_type"]
        .open(spark, source, target_dir=target_dir)
        .read()
        .collect()
    )
    assert (order.order_id, order.is_non_spot) == ("outside", True)


def published(spark, tmp_path, *args):
    """Run a query through the CLI and return the published rows."""
    main(["query", *args, "--target", str(tmp_path / "published")])
    return Warehouse(spark, str(tmp_path / "published"))[args[0]].read().collect()


def test_as_of_date_accepts_today_and_exchange_rates_are_configurable(spark, tmp_path):
    freight = Freight()
    for days in (-2, 2):
        freight.charge(
            freight.order(f"in {days} days", ship_date=date.today() + timedelta(days)),
            100_000,
            "HUF",
        )
    cli_args = [
        "--source",
        freight.write(tmp_path / "source"),
        "--as-of-date",
        "today",
        "--eur-rates",
        "HUF=0.00254",
    ]
    [charge] = published(spark, tmp_path, "base_freight_charges", *cli_args)
    assert (charge.freight_order_number, charge.target_amount_eur) == (
        "in -2 days",
        254,
    )


def test_fleet_modes_and_carriers_are_configurable(spark, tmp_path):
    freight = Freight()
    order = freight.order("O", transport_mode="OWN ROAD")
    freight.assign(order, at("10:00:00"), "EXT_1")
    freight.assign(order, at("11:00:00"), "OUR_TRUCKS")
    fleet_args = [
        "--fleet-mode-patterns",
        "OWN %",
        "--dedicated-carriers",
        "OUR_TRUCKS",
    ]
    [takeover] = published(
        spark,
        tmp_path,
        "fleet_takeovers",
        "--source",
        freight.write(tmp_path / "source"),
        *fleet_args,
    )
    assert takeover.final_carrier_id == "OUR_TRUCKS"


def test_where_option_filters_reports_and_rejects_other_queries(spark, tmp_path):
    freight = Freight()
    for destination, region in (("B", "East"), ("C", "West")):
        freight.contract(freight.route("A", destination, operating_region=region), 1200)
        for month in (3, 4):
            freight.fleet_order(
                region,
                destination_location_id=destination,
                ship_date=date(2025, month, 1),
            )
    condition = "operating_region = 'East' AND ship_month > '2025-03'"
    filter_args = ["--source", freight.write(tmp_path / "source"), "--where", condition]
    assert [
        row[:4] for row in published(spark, tmp_path, "trend_monthly", *filter_args)
    ] == [("2025-04", 1, 1, 200)]
    assert (
        len(published(spark, tmp_path, "cheapest_contract_baseline", *filter_args)) == 1
    )
    with pytest.raises(SystemExit, match="filters reports"):
        main(["query", "order_scope", *filter_args])


def test_balance_files_computes_balance_from_external_csv_files(spark, tmp_path):
    records = {
        "orders": "1,O1,7,3,2026-01-01,MARKET_01,Spot,,500,1000.00,,,",
        "benchmarks": "7,2026-01,1250.50,1100.00,4,9",
        "carriers": "3,Made-up Haulage,External Carrier",
    }
    for name, record in records.items():
        (tmp_path / name).write_text(
            f"{','.join(StructType.fromDDL(STAR_SCHEMAS[name]).names)}\n{record}"
        )
    file_args = [f"--{name}={tmp_path / name}" for name in records]
    main(
        [
            "balance-files",
            *file_args,
            "--single-line",
            "orders",
            "--target",
            str(tmp_path),
        ]
    )
    [order] = Warehouse(spark, str(tmp_path))["star_file_balance"].read().collect()
    assert (order.cost_balance, order.carrier_name) == (
        Decimal("250.50"),
        "Made-up Haulage",
    )
