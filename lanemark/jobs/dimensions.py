"""Load the dimensions that are maintained as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.operators.checks import require_key
from lanemark.plans.scope import LANE_KEYS
from lanemark.sources.csv import read_csv
from lanemark.sources.schemas import SCHEMAS
from lanemark.sources.warehouse import Warehouse


def load_dimensions(
    warehouse: Warehouse, route_files: str, carrier_files: str
) -> DataFrame:
    """Publish ``dim_route`` and ``dim_carrier`` and return the members of both.

    Records that do not match the schema are quarantined in ``malformed_dimension_records``. If either dimension has a
    null or duplicate key, neither is published. Files maintained for a reporting tool may omit the source system IDs.
    """
    routes = read_csv(
        warehouse.spark, route_files, SCHEMAS["dim_route"], optional=LANE_KEYS
    )
    carriers = read_csv(
        warehouse.spark,
        carrier_files,
        SCHEMAS["carrier_master"],
        optional=["carrier_id"],
    )
    warehouse["malformed_dimension_records"].replace(
        routes.malformed.unionByName(carriers.malformed)
    )
    require_key(routes.rows, ["route_key"], "dim_route")
    require_key(carriers.rows, ["carrier_key"], "dim_carrier")
    return union_dimension_members(
        warehouse["dim_route"].replace(routes.rows),
        warehouse["dim_carrier"].replace(carriers.rows),
    )


def union_dimension_members(routes: DataFrame, carriers: DataFrame) -> DataFrame:
    """Union routes and carriers into a common schema for use in report filters."""
    route_members = routes.select(
        F.lit("ROUTE").alias("dimension_name"),
        F.col("route_key").alias("dimension_key"),
        F.col("lane_key").alias("code"),
        F.col("lane_city").alias("label"),
        F.col("operating_region").alias("category"),
        F.col("standard_distance_km").alias("distance_km"),
    )
    carrier_members = carriers.select(
        F.lit("CARRIER").alias("dimension_name"),
        F.col("carrier_key").alias("dimension_key"),
        F.col("carrier_id").alias("code"),
        F.col("carrier_name").alias("label"),
        F.col("carrier_type").alias("category"),
    )
    return route_members.unionByName(carrier_members, allowMissingColumns=True)
