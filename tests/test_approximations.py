"""Test that sketches stay within their error bounds and the audit sample is unbiased and reproducible."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lanemark.benchmarks.spread import compute_rate_quantiles
from lanemark.history import queries as history
from lanemark.reports.orders import audit_sample
from lanemark.sources.warehouse import Warehouse
from tests.builders import by, create_df
from tests.compare import assert_same_frames


@pytest.fixture(scope="module")
def log_lines():
    """Build log rows that exceed sketch capacity, with keys around the heavy-hitter thresholds and a sparse month."""
    rng = random.Random(6)
    keys = [*range(100, 120_100), *[1] * 60_000, *[2] * 2100, *[3] * 800]
    rows = [
        (key, date(2025, 12, 1) + timedelta(days=rng.randrange(62))) for key in keys
    ]
    rng.shuffle(rows)
    return [
        *rows,
        (5, date(2024, 2, 29)),
        (5, date(2024, 2, 29)),
        (-6, date(2024, 2, 1)),
        (7, None),
    ]


@pytest.fixture(scope="module")
def busy(spark, empty, log_lines):
    return empty.reading(
        transport_order_change_log=create_df(
            spark, "parent_key bigint, change_date date", log_lines
        )
    )


def test_approx_busiest_orders_finds_heavy_hitters_and_excludes_infrequent_orders(
    spark, busy, log_lines
):
    exact_counts = Counter((f"{day:%Y-%m}", key) for key, day in log_lines if day)
    monthly_totals = Counter(f"{day:%Y-%m}" for _, day in log_lines if day)
    actual = history.approx_busiest_orders(spark, busy).collect()
    assert {row[:2] for row in actual} >= {
        pair
        for pair, count in exact_counts.items()
        if count >= monthly_totals[pair[0]] / 100
    }
    for month, key, row_count, estimate in actual:
        assert row_count == monthly_totals[month]
        assert (
            abs(estimate - exact_counts[month, key])
            <= 0.005 * row_count
            <= exact_counts[month, key]
        )


def test_approx_distinct_orders_rolls_up_daily_sketches(
    spark, busy, log_lines, tmp_path
):
    keys_by_period = defaultdict(list)
    for key, day in log_lines:
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "ALL") if day else ():
            keys_by_period[period].append(key)
    actual = by(history.approx_distinct_orders(spark, busy, str(tmp_path)), "period")
    assert actual.keys() == keys_by_period.keys()
    for period, row in actual.items():
        assert row.log_rows == len(keys_by_period[period])
        assert row.active_orders == pytest.approx(
            len(set(keys_by_period[period])), rel=0.05
        )
    assert Warehouse(spark, str(tmp_path))["daily_log_activity"].read().count() == 64


def test_duplicate_rows_do_not_change_distinct_estimate(spark, busy):
    log_df = busy.sources["transport_order_change_log"]
    duplicated_model = busy.reading(
        transport_order_change_log=log_df.union(log_df).repartition(5)
    )
    assert_same_frames(
        *(
            history.approx_distinct_orders(spark, model).drop("log_rows")
            for model in (busy, duplicated_model)
        )
    )


def test_rate_quantiles_are_within_one_percent_rank_error(spark, model):
    rng = random.Random(7)
    schema = "route_key bigint, rate_class string, amount decimal(22,4)"
    hot_key_df = create_df(
        spark,
        schema,
        [(-1, "SPOT", Decimal(rng.randint(-50, 10**6)) / 100) for _ in range(60_000)],
    )
    charges_df = model.routed_amounts.select(*hot_key_df.columns).union(hot_key_df)
    amounts_by_group = defaultdict(list)
    for *group_key, amount in charges_df.collect():
        amounts_by_group[tuple(group_key)].append(amount)
    quantile_rows = compute_rate_quantiles(charges_df).collect()
    assert len(quantile_rows) == len(amounts_by_group)
    for route_key, rate_class, count, *quantiles in quantile_rows:
        values = amounts_by_group[route_key, rate_class]
        assert (
            count == len(values)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(values)
        )
        for probability, rate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert sum(value < rate for value in values) <= (probability + 0.01) * count
            assert (
                sum(value <= rate for value in values) >= (probability - 0.01) * count
            )


def test_audit_sample_has_exact_stratum_sizes_and_weights(model):
    orders = by(
        model.balances.withColumn("ship_year", F.year("ship_date")), "order_key"
    )
    stratum_sizes = Counter(
        (order.cost_balance_source_key, order.ship_year) for order in orders.values()
    )
    sample = by(audit_sample(model.balances, sample_size=7), "order_key")
    assert Counter(row[2:4] for row in sample.values()) == {
        stratum: min(size, 7) for stratum, size in stratum_sizes.items()
    }
    for key, row in sample.items():
        assert all(row[column] == orders[key][column] for column in row.__fields__[:5])
        assert row.stratum_orders == stratum_sizes[row[2:4]]
        assert row.sample_weight == pytest.approx(max(row.stratum_orders / 7, 1))


def test_audit_sample_depends_on_seed_not_row_order(model):
    def get_sampled_keys(balances_df, seed):
        return set(by(audit_sample(balances_df, 7, seed), "order_key"))

    assert (
        get_sampled_keys(model.balances, 1)
        == get_sampled_keys(model.balances.repartition(5), 1)
        != get_sampled_keys(model.balances, 2)
    )


def test_audit_sample_is_uniform_within_stratum(spark):
    stratum_exprs = ("1 AS cost_balance_source_key", "DATE '2025-01-01' AS ship_date")
    orders_df = spark.range(100_000).selectExpr(
        "id AS order_key", "'O' AS order_id", "0 AS cost_balance", *stratum_exprs
    )
    decile_counts = Counter(
        row.order_key // 10_000
        for row in audit_sample(orders_df, sample_size=5000).collect()
    )
    assert len(decile_counts) == 10 and all(
        420 < count < 580 for count in decile_counts.values()
    )
