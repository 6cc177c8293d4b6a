"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lanemark.operators import paths, ratings
from lanemark.operators.checks import DataError, require_key
from lanemark.operators.clipping import compute_clipped_means
from lanemark.operators.gram import compute_gram_matrix
from lanemark.operators.joins import skew_join
from lanemark.operators.paths import find_shortest_paths
from lanemark.operators.ranking import (
    compute_exact_percentiles,
    get_top_n_per_key,
    rank_descending,
)
from lanemark.operators.ratings import fit_bradley_terry
from lanemark.operators.sequences import (
    SLICE_COLUMN,
    find_first_after_last,
    add_window_columns,
    assign_range_slices,
)
from lanemark.sources.scratch import materialize
from tests.builders import by, create_df
from tests.compare import assert_same_frames, assert_same_rows


@pytest.fixture(autouse=True)
def several_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="module")
def sequence(spark):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [None] * 12 + list(range(-3, 9))
    rows = [(rng.choice(keys), position, rng.choice(values)) for position in range(400)]
    return create_df(
        spark,
        "key string, place int, value int",
        [*rows, ("single", 400, 5), ("blank", 401, None)],
    )


def group_values_by_key(df):
    grouped = defaultdict(list)
    for key, _, value in df.dropna(subset="value").collect():
        grouped[key].append(value)
    return grouped


@pytest.mark.parametrize("slice_length", [1, 2, 7, 1000, None])
def test_add_window_columns_matches_unsliced_window(sequence, slice_length):
    if slice_length:
        sliced_df = sequence.withColumn(
            SLICE_COLUMN, F.floor(F.col("place") / slice_length)
        )
    else:
        sliced_df = assign_range_slices(sequence, ["key"], ["place"])
    value_or_zero = F.zeroifnull("value")
    operations = {
        "previous": "value",
        "following": "value",
        "latest": "value",
        "running": value_or_zero,
        "total": value_or_zero,
    }
    key_window = Window.partitionBy("key").orderBy("place")
    expected_columns = {
        "previous": F.lag("value").over(key_window),
        "following": F.lead("value").over(key_window),
        "latest": F.last("value", ignorenulls=True).over(key_window),
        "running": F.sum(value_or_zero).over(key_window),
        "total": F.sum(value_or_zero).over(Window.partitionBy("key")),
    }
    actual_df = add_window_columns(
        sliced_df,
        ["key"],
        ["place"],
        **{op: {op: col} for op, col in operations.items()},
    )
    assert_same_frames(
        actual_df.drop(SLICE_COLUMN), sequence.withColumns(expected_columns)
    )


@pytest.mark.parametrize("slice_length", [1, 9, 1000])
def test_find_first_after_last_matches_brute_force(sequence, slice_length):
    marked_df = sequence.selectExpr(
        "key",
        f"place div {slice_length} AS {SLICE_COLUMN}",
        "if(value = 0, place, NULL) AS zero",
        "if(value > 3, place, NULL) AS high",
    )
    rows, expected = marked_df.collect(), []
    for key in {row.key for row in rows}:
        last_zero = max(
            (row.zero for row in rows if row.key == key and row.zero is not None),
            default=None,
        )
        highs = [row.high for row in rows if row.key == key and row.high is not None]
        expected.append(
            (
                key,
                last_zero,
                min(
                    (high for high in highs if last_zero is None or high > last_zero),
                    default=None,
                ),
            )
        )
    assert_same_rows(
        find_first_after_last(marked_df, ["key"], "zero", "high")
        .select("key", "zero", "high")
        .collect(),
        expected,
    )


def test_exact_percentiles_match_numpy(sequence):
    quantiles = {"least": 0, "low": 0.1, "median": 0.5, "high": 0.93, "greatest": 1}
    actual = compute_exact_percentiles(sequence, ["key"], "value", quantiles).collect()
    assert_same_rows(
        [(key, count, *map(float, percentiles)) for key, count, *percentiles in actual],
        [
            (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in group_values_by_key(sequence).items()
        ],
    )


def test_ties_share_a_rank(sequence):
    non_null_df = sequence.dropna(subset="value")
    ranked = rank_descending(non_null_df, "value", "place", "rank").collect()
    assert len(ranked) == non_null_df.count()
    assert all(
        row.rank == 1 + sum(other.value > row.value for other in ranked)
        for row in ranked
    )


@pytest.mark.parametrize("limit_within_tasks", [2, 1000])
def test_top_n_per_key_matches_window_rank(sequence, settings, limit_within_tasks):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": limit_within_tasks})
    df = sequence.withColumnRenamed("place", "number")
    ranked_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy("key").orderBy("value", "number"))
    )
    assert_same_frames(
        get_top_n_per_key(df, ["key"], ["value", "number"], 3),
        ranked_df.filter("place <= 3"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, sequence, how):
    labels_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", None), (None, 4), ("absent", 5)],
    )
    assert_same_frames(
        skew_join(sequence, labels_df, "key", how), sequence.join(labels_df, "key", how)
    )


def test_require_key(sequence):
    assert require_key(sequence, ["place"], "places") == 402
    with pytest.raises(DataError, match="keys: 4 keys"):
        require_key(sequence, ["key"], "keys")


def test_clipped_means_match_exact_arithmetic_at_any_magnitude(spark):
    rng = random.Random(3)
    groups = {
        "tailed": [rng.randint(90, 110) for _ in range(80)] + [-400, 150, 300, 5000],
        "constant": [Fraction(1, 10)] * 7,
        "single": [4],
        "on the limit": [0] * 25 + [29] * 4,
    }
    for base, offset in product(
        [1000, -123_456_789, 10**18 - 2, 2 - 10**18],
        [Fraction(1, 10), Fraction(-7, 10_000)],
    ):
        groups[f"on the limit at {base} {offset}"] = [base] * 25 + [base + offset] * 4
        groups[f"beyond it at {base} {offset}"] = [base] * 26 + [base + offset] * 4
    expected = []
    for name, values in groups.items():
        retained, iterations = values, 0
        while True:
            mean = Fraction(sum(retained), len(retained))
            threshold = (
                Fraction(25, 4)
                * sum((value - mean) ** 2 for value in retained)
                / len(retained)
            )
            if (
                inliers := [
                    value for value in retained if (value - mean) ** 2 <= threshold
                ]
            ) == retained:
                break
            retained, iterations = inliers, iterations + 1
        expected.append(
            (
                name,
                len(values),
                len(retained),
                iterations,
                float(sum(values) / len(values)),
                float(mean),
            )
        )
    rows = [
        (key, Decimal(int(value * 10_000)).scaleb(-4))
        for key in groups
        for value in groups[key]
    ]
    clipped_df = compute_clipped_means(
        create_df(spark, "key string, value decimal(22,4)", rows), ["key"], "value", 2.5
    )
    assert_same_rows(clipped_df.collect(), expected)


@pytest.mark.parametrize("tile", [3, 1024])
def test_gram_matrix_matches_dense_matrix_product(spark, tile):
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 5, (60, 11)) * (rng.random((60, 11)) < 0.2)
    weights = rng.integers(-1, 3, 60)
    rows = [
        (np.flatnonzero(row) * 10, row[row > 0], weight)
        for row, weight in zip(matrix, weights, strict=True)
    ]
    actual_df = compute_gram_matrix(
        create_df(
            spark, "ids array<bigint>, values array<bigint>, weight bigint", rows
        ),
        tile,
    )
    expected = np.ndenumerate(matrix.T * weights @ matrix)
    assert_same_rows(
        actual_df.collect(),
        [(i * 10, j * 10, float(value)) for (i, j), value in expected if value],
    )


def test_shortest_paths_have_no_hop_limit_and_break_ties_by_fewest_hops(spark):
    rng, nodes = random.Random(5), range(14)
    costs = {
        (rng.choice(nodes), rng.choice(nodes)): rng.randint(8, 20) for _ in range(20)
    }
    costs |= {(node, node + 1): 1 for node in nodes[:-1]} | {(0, 2): 2}
    shortest = {edge: (cost, 1) for edge, cost in costs.items()}
    for via, origin, target in product(nodes, repeat=3):
        if (origin, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[origin, via], shortest[via, target], strict=True))
            )
            shortest[origin, target] = min(
                candidate, shortest.get((origin, target), candidate)
            )
    edges_df = create_df(
        spark,
        "origin int, target int, cost bigint",
        [(*edge, cost) for edge, cost in costs.items()],
    )
    pairs_df = create_df(
        spark, "origin int, target int", list(product(nodes, repeat=2))
    )
    assert_same_rows(
        find_shortest_paths(edges_df, pairs_df).collect(),
        [(*pair, *path) for pair, path in shortest.items()],
    )


def test_paths_irrelevant_to_requested_pairs_are_not_materialized(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        paths,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    ring_df = spark.range(200).selectExpr(
        "id AS origin", "(id + 1) % 200 AS target", "5L AS cost"
    )
    actual_df = find_shortest_paths(
        ring_df, ring_df.selectExpr("origin", "(origin + 3) % 200 AS target")
    )
    assert actual_df.groupBy("cost", "hops").count().collect() == [(15, 3, 200)]
    assert [df.count() for df in materialized] == [200, 400, 600, 600]


def test_bradley_terry_rejects_too_many_players(spark, monkeypatch):
    monkeypatch.setattr(ratings, "MAX_PLAYERS", 2)
    with pytest.raises(DataError, match="more than 2 players"):
        fit_bradley_terry(
            spark.range(3).selectExpr("id AS player", "id AS wins"), spark.range(0)
        )


def test_strengths_satisfy_bradley_terry_equations(spark):
    pair_wins = Counter({(1, 2): 30, (2, 1): 9, (2, 7): 4, (1, 7): 2, (8, 9): 1})
    contests = pair_wins + Counter(
        {(loser, winner): count for (winner, loser), count in pair_wins.items()}
    )
    wins = {
        player: sum(count for pair, count in pair_wins.items() if pair[0] == player)
        for player, _ in contests
    }
    ratings_df = fit_bradley_terry(
        create_df(spark, "player bigint, wins bigint", list(wins.items())),
        create_df(
            spark,
            "player bigint, rival bigint, contests double",
            [(*pair, n) for pair, n in contests.items()],
        ),
    )
    strengths = {
        player: row.strength for player, row in by(ratings_df, "player").items()
    }
    assert strengths.keys() == wins.keys()
    for player, strength in strengths.items():
        expected_wins = sum(
            n * strength / (strength + strengths[j])
            for (i, j), n in contests.items()
            if i == player
        )
        assert expected_wins + 2 * strength / (strength + 1) == pytest.approx(
            wins[player] + 1, abs=1e-8
        )
