"""Tests for computing cost balances from externally produced star schema CSV files. All test data is synthetic."""

import pytest
from pyspark.sql.types import StructType

from lanemark import Params
from lanemark.jobs.star_files import STAR_SCHEMAS, balance_star, read_star_table
from lanemark.operators.checks import DataError

RECORDS = {
    "orders": [
        "1,O1,7,3,2026-01-01,MARKET_01,Spot,,500,1000.00,900.00,,",
        "2,O2,7,,2026-01-01,MARKET_01,Spot,,500,1000.00,,,800.00",
        "3,O3,,,,MARKET_01,,,500,1000.00,,,",
    ],
    "benchmarks": ["7,2026-01,1250.50,1100.00,4,9"],
    "routes": [
        "7,A-B,Aland,Beeland,Aton,Beeton,Aland → Beeland,500,East,Aton → Beeton"
    ],
    "carriers": ['3,"Haul, Inc.",External Carrier'],
    "rules": [
        '1,Earlier,Assignment,1,No,"Agreed, then taken over."',
        "3,Average,History,3,Yes,",
        "6,None,,99,Yes,",
    ],
    "calendar": ["2026-01-01,2026,1,2026,1"],
}


@pytest.fixture
def balance(spark, tmp_path):
    def run(**overrides):
        for name, records in (RECORDS | overrides).items():
            header = ",".join(StructType.fromDDL(STAR_SCHEMAS[name]).names)
            (tmp_path / f"{name}.csv").write_text(
                "\n".join([header, *records]), encoding="utf-8-sig"
            )
        return balance_star(
            spark, {name: str(tmp_path / f"{name}.csv") for name in RECORDS}, Params()
        )

    return run


def test_computes_cost_balances_and_joins_dimensions(balance):
    columns = (
        "order_key",
        "cost_balance",
        "cost_balance_source",
        "lane_city",
        "carrier_name",
        "iso_week",
    )
    assert sorted(balance().select(*columns).collect()) == [
        (1, -100, "Earlier", "Aton → Beeton", "Haul, Inc.", 1),
        (2, 250.5, "Average", "Aton → Beeton", None, 1),
        (3, None, "None", None, None, None),
    ]


def test_job_fails_on_duplicate_route_month_benchmarks(balance):
    with pytest.raises(DataError, match="benchmarks"):
        balance(benchmarks=RECORDS["benchmarks"] * 2)


def test_large_csv_is_split_across_partitions_in_single_line_mode(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    header = ",".join(StructType.fromDDL(STAR_SCHEMAS["orders"]).names)
    (path := tmp_path / "orders.csv").write_text(
        "\n".join([header, *RECORDS["orders"] * 500])
    )
    orders = read_star_table(spark, "orders", str(path), single_line=True)
    assert (
        orders.count() == 1500
        and orders.selectExpr("spark_partition_id()").distinct().count() > 5
    )
