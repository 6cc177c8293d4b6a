"""Tests for benchmark decontamination. All benchmark items and their edited copies are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lanemark.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    drop_contaminated,
    find_contamination,
)
from lanemark.llm.queries import contaminated_documents, read_table
from tests.builders import by
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_words

ITEMS_SCHEMA = "item_id long, text string"
ITEM_WORDS = generate_words(1, 40)
IDEOGRAPHS = "".join(map(chr, range(0x4E00, 0x4E14)))


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            match_score = MATCH if item_token == passage_token else -MISMATCH
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + match_score,
                scores[i, j + 1] - GAP,
                scores[i + 1, j] - GAP,
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage)) or (0, 0, 0)
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def embed_in_random_text(words, before=100):
    return " ".join([*generate_words(2, before), *words, *generate_words(3, 100)])


def benchmark(spark):
    items = [
        (7, " ".join(ITEM_WORDS)),
        (8, " ".join(ITEM_WORDS).upper()),
        (9, None),
        (10, ""),
        (11, "x"),
        (None, IDEOGRAPHS),
    ]
    return documents(spark, items, ITEMS_SCHEMA)


def test_flags_verbatim_and_edited_copies_but_not_clean_documents(spark):
    texts = {
        101: embed_in_random_text(ITEM_WORDS, before=20_000),
        102: embed_in_random_text(f"{word.upper()}!!" for word in ITEM_WORDS),
        103: embed_in_random_text(
            "other" if index % 4 == 1 else word for index, word in enumerate(ITEM_WORDS)
        ),
        104: embed_in_random_text(
            [
                *ITEM_WORDS[:10],
                "some",
                "added",
                "words",
                *ITEM_WORDS[10:25],
                *ITEM_WORDS[28:],
            ]
        ),
        105: embed_in_random_text([*ITEM_WORDS[20:], *ITEM_WORDS[:20]]),
        106: f"前の{IDEOGRAPHS}。",
        107: embed_in_random_text(ITEM_WORDS[:6]),
        108: embed_in_random_text(sorted(ITEM_WORDS)),
    }
    matches = by(
        find_contamination(
            documents(spark, [*texts.items(), *make_edge_case_rows()]), benchmark(spark)
        ),
        "doc_id",
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in matches.items()} == {
        101: (7, 80, 1.0, 20_000, 20_040),
        102: (7, 80, 1.0, 100, 140),
        103: (7, 50, 0.625, 100, 140),
        104: (7, 68, 0.85, 100, 140),
        105: (7, 40, 0.5, 100, 120),
        106: (None, 40, 1.0, 2, 22),
    }


def test_detects_widely_leaked_item_of_frequent_words(spark):
    item = "to be or not to be that is the one"
    rows = [(doc_id, f"{item} {doc_id}") for doc_id in range(3000)]
    assert (
        find_contamination(
            documents(spark, rows), documents(spark, [(1, item)], ITEMS_SCHEMA)
        ).count()
        == 3000
    )


def test_matches_long_and_repetitive_items_in_chunks(spark):
    long_item = generate_words(4, 30_000)
    repetitive_item = "row your boat " * 30_000
    items = documents(
        spark, [(1, " ".join(long_item)), (2, repetitive_item)], ITEMS_SCHEMA
    )
    rows = [
        (1, embed_in_random_text(long_item[-20:])),
        (2, embed_in_random_text(long_item[250:263])),
        (3, f"now {repetitive_item}"),
    ]
    matches = (
        find_contamination(documents(spark, rows), items).drop("similarity").collect()
    )
    assert sorted(matches) == [
        (1, 1, 40, 100, 120),
        (2, 1, 26, 100, 113),
        (3, 2, 512, 1, 257),
    ]


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    clean_rows = make_edge_case_rows()
    contaminated_text = embed_in_random_text(ITEM_WORDS)
    docs = documents(
        spark,
        [
            *clean_rows,
            (50, contaminated_text),
            (50, contaminated_text),
            (None, contaminated_text),
        ],
    )
    result = drop_contaminated(docs, benchmark(spark))
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text").collect(), clean_rows)


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_query_finds_all_verbatim_copies_with_few_extra_matches(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    docs, items = (
        {
            row[0]: " ".join(row.text.split())
            for row in read_table(spark, source_dir, name).collect()
        }
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if item in text
    }
    matches = {row[:2] for row in contaminated_documents(spark, source_dir).collect()}
    assert (
        exact_matches
        and exact_matches <= matches
        and len(matches) <= 1.25 * len(exact_matches)
    )
