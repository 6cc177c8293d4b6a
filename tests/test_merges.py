"""Tests for incremental merges of late-arriving, replayed and interrupted batches."""

from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from lanemark import Params
from lanemark.jobs import queries as jobs
from lanemark.jobs.merges import EarlierCostMerge, LateChargeMerge
from lanemark.sources import tables
from lanemark.sources.deliveries import split_into_even_batches
from lanemark.sources.keyed import IncrementalTable, AppendOnlyTable
from lanemark.sources.tables import BatchId, Table
from lanemark.streaming.changes import ChangeBurstMerge, TakeoverMerge
from lanemark.streaming.pricing import DeviationAlerts, RouteBenchmarkMerge
from lanemark.streaming.tenders import UnansweredRequestMerge
from tests.builders import SPOT, Freight, at, create_df
from tests.compare import assert_same_frames, assert_same_rows

LATE_TIMESTAMP = at("00:00:00", "2025-09-01")


def split_early_and_late(model, table, column):
    df = model.sources[table]
    is_late = F.col(column) >= F.lit("2025-09-01").cast("timestamp_ntz")
    return {table: df.filter(~is_late)}, {table: df.filter(is_late)}


def inject_publish_failure(monkeypatch, fail_on_call):
    """Make the nth subsequent call to `Table.publish` fail, simulating a crash just before it publishes."""
    original_publish = Table.publish
    call_counter = count(1)

    def publish_or_fail(*args, **kwargs):
        if next(call_counter) == fail_on_call:
            raise OSError("stopped")
        original_publish(*args, **kwargs)

    monkeypatch.setattr(Table, "publish", publish_or_fail)


def test_late_charges_insert_update_and_delete_rows_only_in_affected_months(
    model_of, tmp_path
):
    freight = Freight()
    for month, early_amounts, late_amounts in (
        (1, [100], []),
        (2, [100], [300]),
        (3, [100], [-100]),
        (4, [], [400]),
    ):
        order = freight.outside_order(
            f"O{month}", SPOT, *early_amounts, ship_date=date(2025, month, 1)
        )
        for amount in late_amounts:
            freight.charge(order, amount, created_timestamp=LATE_TIMESTAMP)
    merge = LateChargeMerge(model_of(freight), str(tmp_path))
    early, late = split_early_and_late(
        merge.model, "freight_order_charges", "created_timestamp"
    )

    merge.apply(BatchId("early"), **early)
    files_before = set(merge.read().inputFiles())
    merge.apply(BatchId("late"), **late)
    files_after = set(merge.read().inputFiles())
    assert [file.split("/")[-2] for file in files_before & files_after] == [
        "ship_month=2025-01"
    ]

    merge.apply(BatchId("late"), **late)
    assert set(merge.read().inputFiles()) == files_after
    merge.apply(BatchId("late, under another name"), **late)
    rates = merge.read().select("ship_month", "avg_spot_rate_cost").collect()
    assert sorted(rates) == [("2025-01", 100), ("2025-02", 200), ("2025-04", 400)]


def test_late_changes_insert_update_and_delete_earlier_costs(model_of, tmp_path):
    freight = Freight()
    orders = {
        name: freight.taken_over(name)
        for name in ("untouched", "repriced", "handed back", "priced late")
    }
    for name in ("untouched", "repriced", "handed back"):
        freight.price(orders[name], at("10:10:00"), "0", "0.05")
    for name in ("repriced", "priced late"):
        freight.price(
            orders[name], at("10:20:00"), "0", "0.07", loaded_at=LATE_TIMESTAMP
        )
    freight.assign(
        orders["handed back"], at("12:00:00"), "EXT_2", loaded_at=LATE_TIMESTAMP
    )
    merge = EarlierCostMerge(model_of(freight), str(tmp_path))
    early, late = split_early_and_late(merge.model, "change_header", "loaded_at")

    def read_costs():
        return sorted(row[:2] for row in merge.read().collect())

    merge.apply(BatchId("loads", 1), **early)
    merge.dry_run(**late)
    assert read_costs() == [("handed back", 500), ("repriced", 500), ("untouched", 500)]
    merge.apply(BatchId("loads", 2), **late)
    assert read_costs() == [("priced late", 700), ("repriced", 700), ("untouched", 500)]


def test_late_change_merges_two_bursts(model_of, tmp_path):
    freight = Freight()
    order = freight.order("O")
    for time in (
        "10:00:00",
        "10:29:59",
        "10:40:00",
        "11:10:00",
        "11:10:00",
        "11:20:00",
    ):
        freight.assign(order, at(time), "EXT_1")
    freight.assign(order, at("10:55:00"), "EXT_1", loaded_at=LATE_TIMESTAMP)
    merge = ChangeBurstMerge(model_of(freight), str(tmp_path))
    early, late = split_early_and_late(merge.model, "change_header", "loaded_at")

    def read_bursts():
        return sorted(row[1:] for row in merge.read().collect())

    merge.apply(BatchId("early"), **early)
    assert read_bursts() == [
        (at("10:00:00"), at("10:40:00"), 3),
        (at("11:10:00"), at("11:20:00"), 3),
    ]
    merge.apply(BatchId("late"), **late)
    assert read_bursts() == [(at("10:00:00"), at("11:20:00"), 7)]


def test_late_arriving_response_within_deadline_removes_unanswered_request(
    model_of, tmp_path
):
    freight = Freight()
    for carrier, time in {
        "in time": "10:00:00",
        "too late": "10:00:01",
        "before the request": "07:59:59",
    }.items():
        freight.respond(freight.request({}, carrier), None, when=at(time))
    merge = UnansweredRequestMerge(model_of(freight), str(tmp_path))

    merge.apply(
        BatchId("requests"),
        tendering_requests=merge.model.sources["tendering_requests"],
    )
    assert merge.read().count() == 3
    merge.apply(
        BatchId("responses"),
        tendering_responses=merge.model.sources["tendering_responses"],
    )
    unanswered = (
        merge.read().select("carrier_internal_id", "first_late_response").collect()
    )
    assert sorted(unanswered) == [
        ("before the request", None),
        ("too late", at("10:00:01")),
    ]
    with pytest.raises(ValueError, match="change_header"):
        merge.apply(
            BatchId("other"), change_header=merge.model.sources["change_header"]
        )


def test_append_only_table_reads_only_affected_blocks_and_compacts(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path), F.col("id"))
    append_table.append(
        append_table.stage(spark.range(5_000_000, 5_000_003)), BatchId("old")
    )
    for batch_number in range(18):
        batch = append_table.receive(
            spark.range(9_000_000 + batch_number, 9_000_001 + batch_number)
        )
        append_table.append(batch.staged, BatchId("new", batch_number))
    append_table.append(batch.staged, BatchId("new", 3))
    assert (
        batch.earlier.count(),
        append_table.read().count(),
        len(append_table.table.current().folders),
    ) == (17, 21, 3)


def test_split_batches_contain_every_row_exactly_once(odd):
    first, second, third = split_into_even_batches(
        odd.sources, "tendering_responses", 3
    )
    assert not any(batch.isEmpty() for batch in (first, second, third))
    assert_same_frames(
        first.union(second).union(third), odd.sources["tendering_responses"]
    )


@pytest.fixture
def run_twice(spark, tmp_path):
    """Return a function that runs a job on the builder's current tables, reusing the same source and target paths."""

    def run_job(job, freight, **overrides):
        return job(
            spark,
            freight.write(tmp_path / "source"),
            Params(**overrides),
            str(tmp_path / "target"),
        )

    return run_job


def test_rerun_merges_new_charges_and_applies_changed_market_filter(run_twice):
    def merge_rates(**overrides):
        merged_df = run_twice(
            jobs.benchmark_rates_late_charge_merge, freight, **overrides
        )
        return merged_df.select("avg_spot_rate_cost", "spot_order_list").collect()

    freight = Freight()
    order = freight.outside_order("O1", SPOT, 100)
    freight.outside_order("O2", SPOT, 300, market_org="MARKET_02")
    assert merge_rates() == [(200, "O1, O2")]
    freight.charge(order, 800)
    assert merge_rates() == [(400, "O1, O2")]
    assert merge_rates(markets=("MARKET_01",)) == [(450, "O1")]


def test_rerun_merges_new_changes(run_twice):
    freight = Freight()
    order = freight.taken_over("O1")
    freight.price(order, at("10:10:00"), "0", "0.05")
    assert (
        run_twice(jobs.earlier_cost_incremental_merge, freight)
        .first()
        .earlier_assigned_cost
        == 500
    )
    freight.price(order, at("10:20:00"), "0", "0.07")
    assert (
        run_twice(jobs.earlier_cost_incremental_merge, freight)
        .first()
        .earlier_assigned_cost
        == 700
    )


def test_unmatched_rows_are_merged_when_as_of_date_advances_or_order_arrives(
    model_of, tmp_path, monkeypatch
):
    def create_merge(as_of_month):
        return RouteBenchmarkMerge(
            model.with_params(as_of_date=date(2025, as_of_month, 1)), str(tmp_path)
        )

    def read_months(merge):
        return sorted(row.year_month for row in merge.read().collect())

    freight = Freight()
    freight.route()
    for month in (1, 2):
        freight.outside_order(f"O{month}", SPOT, 100, ship_date=date(2025, month, 1))
    freight.charge({"order_id": "O3"}, 100)
    model = model_of(freight)
    create_merge(2).apply(
        BatchId("all"), freight_order_charges=model.sources["freight_order_charges"]
    )

    inject_publish_failure(monkeypatch, 3)
    with pytest.raises(OSError, match="stopped"):
        create_merge(6).prepare()
    assert read_months(create_merge(6)) == ["2025-01"]
    create_merge(6).prepare()
    assert read_months(create_merge(6)) == ["2025-01", "2025-02"]

    freight.outside_order("O3", SPOT, ship_date=date(2025, 3, 1))
    model = model_of(freight)
    create_merge(6).prepare()
    assert read_months(create_merge(6)) == ["2025-01", "2025-02", "2025-03"]


def test_new_order_with_unseen_ship_date_uses_contract_rate(model_of, tmp_path):
    freight = Freight()
    freight.contract(freight.route(), 2000)
    alerts = DeviationAlerts(model_of(freight), str(tmp_path))
    alerts.apply(BatchId("orders", 0))
    freight.fleet_order("new", ship_date=date(2026, 8, 1))
    alerts.apply(
        BatchId("orders", 1),
        transport_orders=model_of(freight).sources["transport_orders"],
    )
    assert alerts.read().select("order_id", "cost_balance").collect() == [("new", 1000)]


def test_small_batch_reads_and_rewrites_only_affected_blocks(model_of, tmp_path):
    freight = Freight()
    for order_number in range(100, 160):
        freight.taken_over(f"O{order_number}")
    merge = TakeoverMerge(
        model_of(freight).with_params(key_block_digits=1), str(tmp_path)
    )
    headers_df = merge.model.sources["change_header"]
    # Use the latest header and a very late-arriving one, so the change numbers span all 19 position blocks.
    batch_df = headers_df.filter("change_number IN (2, 180)")
    merge.apply(BatchId("all others"), change_header=headers_df.exceptAll(batch_df))
    files_before = set(merge.read().inputFiles())
    assert merge.read().count() == 58

    input_files = merge.with_changes(
        merge.model.reading(change_header=batch_df)
    ).changes.inputFiles()
    assert [
        sum(f"/{name}/" in file for file in input_files)
        for name in ("positions", "fleet_orders")
    ] == [2, 2]
    assert len(input_files) == 5
    merge.apply(BatchId("two"), change_header=batch_df)
    assert (
        len(files_before),
        len(files_before & set(merge.read().inputFiles())),
        merge.read().count(),
    ) == (6, 4, 60)


def test_affected_partition_is_rewritten_only_if_rows_change(spark, tmp_path):
    def repeat_rows_by_max_value(history_df):
        max_df = history_df.groupBy("group", "id").agg(F.max("value").alias("value"))
        return max_df.select(
            "group", "id", F.explode(F.array_repeat(F.lit("copy"), F.col("value") % 4))
        )

    def merge_and_get_rewritten(*rows):
        files_before = set(table.read().inputFiles())
        table.merge(
            create_df(spark, schema, list(rows)), BatchId("later", next(batch_numbers))
        )
        return {
            file.split("/")[-2]
            for file in files_before - set(table.read().inputFiles())
        }

    schema = "group string, id int, value int"
    batch_numbers = count()
    table = IncrementalTable(
        spark, str(tmp_path), F.struct("group", "id"), repeat_rows_by_max_value, "group"
    )
    initial_rows = [
        ("same", 1, 2),
        ("more", 1, 1),
        ("more", 2, 1),
        ("gone", 1, 1),
        (None, None, 3),
    ]
    table.merge(create_df(spark, schema, initial_rows), BatchId("first"))
    assert merge_and_get_rewritten(*initial_rows) == set()
    assert merge_and_get_rewritten(
        ("same", 1, 6), ("more", 1, 2), ("gone", 1, 4), ("new", 1, 1)
    ) == {"group=more", "group=gone"}
    assert len(merge_and_get_rewritten((None, None, 5))) == 1
    expected = [
        ("same", 1, 2),
        ("more", 1, 2),
        ("more", 2, 1),
        ("new", 1, 1),
        (None, None, 1),
    ]
    assert_same_rows(table.read().groupBy("group", "id").count().collect(), expected)


def test_retention_deletes_only_unreferenced_paths_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    def overwrite_partitions(*months):
        df = create_df(spark, "month int, value int", [(month, 0) for month in months])
        table.publish(staged := table.stage(df), replacing=set(staged.partitions))
        return table.paths(staged)

    table = Table(spark, str(tmp_path / "table"), partition_by="month")
    [prior_run_path] = overwrite_partitions(1)
    monkeypatch.setattr(tables, "_own_writes", {})
    superseded, still_current = overwrite_partitions(1, 2)
    [previous], [current] = overwrite_partitions(1), overwrite_partitions(1)
    assert set(table.unused_paths(keep_versions=2)) == {
        prior_run_path.removesuffix("/month=1"),
        superseded,
    }
    tables.expire_own_writes(spark, str(tmp_path), keep_versions=2)
    assert {str(path) for path in tmp_path.rglob("month=*")} == {
        prior_run_path,
        still_current,
        previous,
        current,
    }


def test_merge_with_keep_versions_expires_old_versions(model_of, tmp_path):
    freight = Freight()
    freight.request({})
    merge = UnansweredRequestMerge(model_of(freight), str(tmp_path), keep_versions=1)
    for batch_number in range(3):
        merge.apply(
            BatchId("requests", batch_number),
            tendering_requests=merge.model.sources["tendering_requests"],
        )
    assert (merge.read().count(), merge.table().result.table.unused_paths()) == (1, [])
