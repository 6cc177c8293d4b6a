"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lanemark import FreightModel, Params
from lanemark.catalog import QUERIES
from lanemark.operators.joins import skew_join
from lanemark.operators.sequences import add_window_columns, assign_range_slices
from lanemark.plans import timeline
from lanemark.quality.validation import KEY_CHECKS
from lanemark.sources.extracts import Extracts
from lanemark.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def raw(spark, data_dir):
    return FreightModel.open(spark, data_dir / "sf0.001")


def largest_task_share(df):
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash("*") % 2))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_full_model_avoids_broadcasts_cross_joins_single_partitions_and_python_udfs(
    raw, plan_of, settings
):
    settings(NO_BROADCAST_CONF)
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|collect_list|collect_set",
        plan_of(raw.balances),
    )


def test_full_model_stays_within_scan_and_shuffle_limits(
    raw, plan_of, settings, monkeypatch
):
    settings(NO_BROADCAST_CONF)
    materialized_dfs = []
    monkeypatch.setattr(
        "lanemark.plans.model.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    final_plans = ""
    for df in (raw.balances, *materialized_dfs):
        df.collect()
        final_plans += plan_of(df).split("== Initial Plan ==")[0]
    scans = Counter(re.findall(r"/(\w+)\.parquet", final_plans))
    assert (
        scans["change_header"],
        scans["change_position"],
        scans["transport_order_change_log"],
    ) == (1, 1, 1)
    assert scans["transport_orders"] <= 4 and final_plans.count("- Exchange ") <= 62


def test_scans_use_predicate_pushdown_and_column_pruning(raw, plan_of):
    orders_scan, log_scan = (
        next(
            line
            for line in plan_of(raw.tendering_types).splitlines()
            if f"{table}.parquet" in line
        )
        for table in ("transport_orders", "transport_order_change_log")
    )
    assert (
        "In(market_org" in orders_scan
        and "GreaterThanOrEqual(created_timestamp" in orders_scan
    )
    assert "source_location_name" not in orders_scan
    assert (
        "StringContains(change_description" in log_scan and "loaded_at" not in log_scan
    )


def test_request_response_join_reuses_deduplication_shuffle(raw, plan_of, settings):
    settings(NO_BROADCAST_CONF)
    assert (
        plan_of(raw.lowest_bids.select("order_key", "lowest_spot_bid")).count(
            "hashpartitioning(request_key"
        )
        == 2
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, plan_of, settings
):
    settings(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    key_counts = skewed_df.groupBy("key").count()

    def has_skew_split(joined_df):
        totals = (
            joined_df.groupBy("key")
            .agg(F.sum(F.col("id") * F.col("count")).alias("total"))
            .agg(F.max("total"))
        )
        totals.collect()
        return "skew=true" in plan_of(totals)

    assert has_skew_split(skew_join(skewed_df, key_counts, "key"))
    assert not has_skew_split(skewed_df.join(key_counts, "key"))


def test_single_order_timeline_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    events = spark.range(50_000).selectExpr(
        "'standing order' AS order_id",
        "id AS change_number",
        "timestampadd(MINUTE, id * 20, TIMESTAMP_NTZ '2024-01-01') AS change_timestamp",
        "'CARRIER_ID' AS field_name",
        "'' AS old_value",
        "'EXT_' || id % 7 AS new_value",
    )
    boundaries = timeline.find_carrier_boundaries(
        timeline.aggregate_carrier_events(events, Params()), Params()
    )
    assert largest_task_share(boundaries) < 0.3
    assert largest_task_share(timeline.build_carrier_windows(boundaries)) < 0.3


def test_global_window_over_range_slices_is_distributed_across_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    sliced_df = assign_range_slices(
        spark.range(50_000).selectExpr("xxhash64(id) AS place"), [], ["place"]
    )
    assert (
        largest_task_share(
            add_window_columns(sliced_df, [], ["place"], previous={"before": "place"})
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "name",
    [
        "alternative_cost",
        "net_amount_changes",
        "tendering_changes",
        "unanswered_requests",
    ],
)
def test_tables_with_duplicates_are_aggregated_before_first_shuffle(
    spark, raw, plan_of, settings, name
):
    # Only the carrier table is small enough to broadcast, since it does not grow with data volume.
    settings(NO_BROADCAST_CONF)
    model = raw.reading(carrier_master=F.broadcast(raw.sources["carrier_master"]))
    stages = plan_of(QUERIES[name](spark, model)).split("Exchange hashpartitioning")
    scan_pattern = re.compile(
        r"(change_log|charges|requests|responses|change_header|change_position)\.parquet"
    )
    scan_stages = [
        stage[: match.start()]
        for stage in stages
        if (match := scan_pattern.search(stage))
    ]
    assert scan_stages and all("Aggregate" in stage for stage in scan_stages)


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_key_check_limits_keys_per_task_as_tables_grow(spark, size):
    keys = spark.range(size).toDF("change_number")
    positions = keys.union(keys.select(F.lit(size - 1)))
    sources = Extracts(
        spark,
        change_position=positions,
        change_header=keys.filter("change_number < 10"),
    )
    bad_keys = KEY_CHECKS["position_header"].bad_keys(sources, keys_per_task=1_000)
    partition_sizes = Counter(
        partition_id
        for partition_id, in bad_keys.select(F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == size - 10 and max(partition_sizes.values()) <= 1_000
    )
