from random import Random

import pytest
from pyspark.sql import functions as F

from lanemark.llm.components import connected_components
from lanemark.llm.jaccard import drop_near_duplicates, jaccard_components
from lanemark.llm.queries import shingle_components
from lanemark.llm.statements import SHINGLE_COMPONENTS_SQL
from lanemark.llm.tiles import (
    assign_all_tile_pairs,
    assign_chained_tile_pairs,
    assign_cross_cluster_tile_pairs,
    assign_cluster_tiles,
    assign_tiles,
)
from lanemark.sources.scratch import materialize, workspace
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_matches_duckdb,
    documents,
    make_edge_case_rows,
    generate_words,
)


def brute_force(rows, length, percent):
    def build_shingles(words):
        return {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, 1))
            if words
        }

    def meets_threshold(left, right):
        return left & right and 100 * len(left & right) >= percent * len(left | right)

    shingle_sets = [
        build_shingles((text or "").encode().lower().split()) for _, text in rows
    ]
    neighbors = [
        {
            other
            for other, right in enumerate(shingle_sets)
            if meets_threshold(left, right)
        }
        for left in shingle_sets
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            expanded := component.union(*(neighbors[member] for member in component))
        ) != component:
            component = expanded
        component_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield doc_id, len(shingle_sets[index]), component_id, len(
            neighbors[index] - {index}
        )


def make_near_duplicate_corpus():
    """Build a corpus of edit chains, a near-duplicate cluster, exact duplicates, templated pages and boilerplate."""
    rng, texts = Random(1), []
    for seed, size in enumerate([3, 6, 30, 80, 80, 200, 3000], 1):
        words = generate_words(seed, size)
        for _ in range(6):
            words = words[:]
            words[rng.randrange(len(words))] = rng.choice(
                ["Edit", "edit", "édit", "Édit", "two words"]
            )
            texts.append(words)
    base_words = generate_words(20, 90)
    texts += [
        [word for word in base_words if rng.random() > 0.015] for _ in range(60)
    ] + [base_words] * 60
    for seed, size, n_placeholders in [
        (40, 100, 1),
        (41, 40, 3),
        (42, 40, 7),
        (43, 40, 3),
    ]:
        texts += [
            [*generate_words(seed, size), *[f"id{seed}-{page}"] * n_placeholders]
            for page in range(4)
        ]
    texts += [generate_words(43, 40)]
    texts += [
        generate_words(30, 50) + generate_words(100 + seed, rng.randint(1, 12))
        for seed in range(30)
    ]
    return (
        list(zip(rng.sample(range(100, 1000), len(texts)), map(" ".join, texts)))
        + make_edge_case_rows()
        + [(None, "Twice")]
    )


@pytest.mark.parametrize(
    ("words", "percent", "division"),
    [
        (3, 90, {}),
        (5, 80, {"fragments": 7, "tile_seats": 5, "block_bytes": 9_000}),
        (1, 50, {"fragments": 1}),
    ],
)
def test_matches_brute_force_for_any_partitioning(spark, words, percent, division):
    result = jaccard_components(
        documents(spark, make_near_duplicate_corpus()), words, percent, **division
    )
    assert_same_rows(
        result.collect(), brute_force(make_near_duplicate_corpus(), words, percent)
    )


def make_clustered_corpus():
    """Build three clusters with a shared prefix, a text bridging two of them, and variants with few or no neighbors."""
    rng = Random(2)
    prefix = generate_words(50, 100)
    texts = []
    suffixes = [generate_words(seed, 14) for seed in (51, 52, 53)]
    for suffix in suffixes:
        for n_edits in [1] * 40 + [2, 3, 4, 5] * 5:
            words = prefix[:]
            for index in rng.sample(range(len(prefix)), n_edits):
                words[index] = rng.choice(["one", "two"])
            texts.append(words + suffix)
    texts.append(prefix + suffixes[0] + suffixes[1])
    return list(zip(rng.sample(range(1000, 2000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("tile_seats", [2, 12])
def test_preclustering_preserves_components(spark, tile_seats):
    rows = make_clustered_corpus() + make_near_duplicate_corpus()
    result = jaccard_components(
        documents(spark, rows), 3, 80, count_links=False, tile_seats=tile_seats
    )
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert_same_rows(result.collect(), [row[:3] for row in brute_force(rows, 3, 80)])


def test_clustered_nodes_are_only_compared_across_clusters(spark):
    """All 3,000 nodes share a prefix shingle. The last node has no known connections."""
    columns = (
        "id AS node",
        "10 AS size",
        "1 AS copies",
        "-7L AS family",
        "array(7L) AS prefix",
    )
    nodes = materialize(assign_tiles(spark.range(3000).selectExpr(*columns), 100))
    assert assign_all_tile_pairs(nodes).count() == 30 * 3000
    assert assign_chained_tile_pairs(nodes).count() <= 3 * 3000

    def count_assignments(root):
        roots = spark.range(2999).select(F.col("id").alias("node"), root.alias("root"))
        return assign_cross_cluster_tile_pairs(
            materialize(assign_cluster_tiles(nodes, roots, 100))
        ).count()

    assert count_assignments(F.lit(0)) == 2999 + 30
    assert count_assignments(F.col("id") % 2) == (15 + 1) * 2999 + 30


def test_counts_links_for_skewed_template_without_pairwise_comparison(spark):
    template = " ".join(generate_words(1, 60))
    text = F.when(
        F.col("id") % 3 == 0, F.concat(F.lit(f"{template} "), "id")
    ).otherwise(F.col("id").cast("string"))
    result = jaccard_components(
        spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert result.filter("n_links > 0").groupBy(
        "component_id", "n_links"
    ).count().collect() == [(0, 19_999, 20_000)]


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words(1, 12)
    rows = [(1, " ".join(words)), (2, " ".join(words[:11])), (3, " ".join(words[2:]))]
    result = jaccard_components(documents(spark, rows), 3, 90).collect()
    assert sorted(result) == [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 100))
    expected = [
        (2, text),
        (2, "only the id is the same"),
        (7, None),
        (7, None),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        [*expected, (2, text), (3, f"{text} more"), (None, text), (None, "no id")],
    )
    docs = docs.withColumn(
        "a.b", F.struct(F.create_map(F.lit(1), F.lit(2)).alias("c d"))
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text", "row").collect(),
        [(*row, "extra") for row in expected],
    )


def test_tie_break_between_equal_ids_ignores_row_order(spark):
    rows = [(1, "same words"), (1, "Same  Words")]
    docs, reversed_docs = (
        create_df(spark, "doc_id long, text string", ordering)
        for ordering in (rows, rows[::-1])
    )
    [retained_row] = drop_near_duplicates(docs).collect()
    assert drop_near_duplicates(reversed_docs).collect() == [retained_row]


def test_empty_table(spark):
    assert jaccard_components(documents(spark, []), 3, 90).collect() == []


def test_chain_and_star_components_use_minimum_node_as_root(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 200)), (7, 7)]
    with workspace(spark) as scratch:
        roots = dict(
            connected_components(
                create_df(spark, "node long, other long", edges), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_query_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    assert_matches_duckdb(
        shingle_components(spark, str(source_dir)),
        SHINGLE_COMPONENTS_SQL,
        source_dir,
        "documents",
    )
