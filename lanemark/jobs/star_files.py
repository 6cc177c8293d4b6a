"""The reporting model as a star schema of CSV files, for tools that cannot read the published tables.

The files hold the inputs to the cost comparison rather than its results, so the same balance rules can be applied to a
fact or benchmark file that was edited by hand or produced elsewhere.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanemark.functions.dates import month_of
from lanemark.operators.checks import require_key
from lanemark.operators.joins import skew_join
from lanemark.params import Params
from lanemark.plans.balance import build_rule_dimension, with_balance
from lanemark.plans.model import FreightModel
from lanemark.plans.rates import ROUTE_MONTH_KEYS
from lanemark.sources.csv import READ_OPTIONS
from lanemark.sources.tables import Table

STAR_SCHEMAS = {
    "orders": """
        order_key bigint, order_id string, route_key bigint, carrier_key bigint, ship_date date, market_org string,
        tender_type string, service_request string, total_distance_km int, df_cost_corrected decimal(18,2),
        earlier_assigned_cost decimal(28,2), lowest_spot_bid decimal(18,2), rank_1_carrier_cost decimal(18,2)
    """,
    "benchmarks": """
        route_key bigint, year_month string, avg_spot_rate_cost decimal(28,2), avg_non_spot_rate_cost decimal(28,2),
        sample_orders_spot bigint, sample_orders_non_spot bigint
    """,
    "routes": """
        route_key bigint, lane_key string, source_country string, destination_country string, source_city string,
        destination_city string, lane_country string, standard_distance_km int, operating_region string,
        lane_city string
    """,
    "carriers": "carrier_key bigint, carrier_name string, carrier_type string",
    "rules": """
        cost_balance_source_key int, cost_balance_source string, source_category string, rule_priority int,
        is_fallback string, business_explanation string
    """,
    "calendar": "calendar_date date, calendar_year int, calendar_quarter int, iso_year int, iso_week int",
}

_PRIMARY_KEYS = {
    "benchmarks": ROUTE_MONTH_KEYS,
    "routes": ("route_key",),
    "carriers": ("carrier_key",),
    "rules": ("cost_balance_source_key",),
    "calendar": ("calendar_date",),
}


def export_star(model: FreightModel, output_dir: str) -> dict[str, list[str]]:
    """Publish the six tables as CSV and return their paths. An order's carrier is its earlier external carrier."""
    carriers = model.sources["carrier_master"]
    carrier_keys = carriers.groupBy(
        F.col("carrier_id").alias("earlier_assigned_carrier_id")
    ).agg(F.min("carrier_key").alias("carrier_key"))
    fallback_label = F.when(F.col("is_fallback"), "Yes").otherwise("No")
    star_tables = {
        "orders": skew_join(
            model.fact, carrier_keys, "earlier_assigned_carrier_id", "left"
        ),
        "benchmarks": model.route_month_benchmarks,
        "routes": model.sources["dim_route"],
        "carriers": carriers,
        "rules": build_rule_dimension(model.spark).withColumn(
            "is_fallback", fallback_label
        ),
        "calendar": model.calendar,
    }
    paths = {}
    for name, df in star_tables.items():
        table = Table(model.spark, f"{output_dir}/{name}", file_format="csv")
        table.replace(df.select(*StructType.fromDDL(STAR_SCHEMAS[name]).names))
        paths[name] = table.paths(table.current())
    return paths


def read_star_table(
    spark: SparkSession, name: str, path: str | list[str], single_line: bool = False
) -> DataFrame:
    """Read one table of the star schema. A malformed record or a null or duplicate primary key fails the job."""
    df = (
        spark.read.schema(STAR_SCHEMAS[name])
        .options(**READ_OPTIONS)
        .csv(path, multiLine=not single_line)
    )
    if name in _PRIMARY_KEYS:
        require_key(df, _PRIMARY_KEYS[name], name)
    return df


def balance_star(
    spark: SparkSession,
    paths: Mapping[str, str | list[str]],
    params: Params,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Compute cost balances from ``orders`` and ``benchmarks``, and join any dimension tables given in ``paths``.

    A multiline CSV file is not splittable and must be read by one task. List the tables without embedded newlines in
    ``single_line`` so that their files can be split across tasks.
    """
    if unknown := {*paths, *single_line} - STAR_SCHEMAS.keys():
        raise ValueError(f"the star has no parts named {sorted(unknown)}")
    star_tables = {
        name: read_star_table(spark, name, path, name in single_line)
        for name, path in paths.items()
    }

    def join_table(df: DataFrame, name: str) -> DataFrame:
        return skew_join(
            df, star_tables[name].drop("is_fallback"), _PRIMARY_KEYS[name], "left"
        )

    orders = star_tables["orders"].withColumns(
        {"calendar_date": F.col("ship_date"), "year_month": month_of("ship_date")}
    )
    balances = with_balance(join_table(orders, "benchmarks"), params)
    for dimension in ("routes", "carriers", "rules", "calendar"):
        if dimension in star_tables:
            balances = join_table(balances, dimension)
    return balances.drop("calendar_date")
