import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanemark.llm.queries import repeated_substrings
from lanemark.llm.repeats import deduplicate_substrings
from lanemark.llm.statements import REPEATED_SUBSTRINGS_SQL
from lanemark.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_matches_duckdb,
    documents,
    make_edge_case_rows,
    generate_words,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"aab", b"\0", b"\xff", b"ba" * 9]), max_size=40
).map(b"".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.binary(max_size=40) | REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_starts = suffix_array(data)
    assert suffix_starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_starts]
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp_array(data, suffix_starts)[suffix_starts].tolist() == expected


def brute_force(rows, length):
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, text in sorted(encoded_docs, key=lambda doc: doc[1]):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], sort_key)
    for doc_id, sort_key, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < sort_key:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_removal_results(spark, rows, *args, **kwargs):
    results = deduplicate_substrings(documents(spark, rows), *args, **kwargs).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]


def test_removes_only_full_length_matches_from_earlier_documents(spark):
    passage = " ".join(generate_words(1, 30))
    rows = [
        (1, passage[:60]),
        (2, passage[60:120]),
        (3, f"<{passage[:49]}>"),
        (4, f"<{passage[5:55]}>"),
        (5, passage[30:90]),
        (6, "#" * 200),
    ]
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in collect_removal_results(spark, rows)
    }
    assert spans_by_doc == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: [], 6: []}


@pytest.mark.parametrize(
    ("length", "crowded"), [(50, 10_000), (50, 3), (7, 20), (1, 1)]
)
def test_deduplication_matches_brute_force_for_any_partitioning(spark, length, crowded):
    rng = Random(length)
    phrases = [
        " ".join(generate_words(seed, rng.randint(2, 25), "abcé日"))
        for seed in range(12)
    ] + ["a" * 170, "ab" * 90]
    texts = [
        "".join(phrase[rng.randrange(9) :] for phrase in rng.choices(phrases, k=4))
        for _ in range(150)
    ]
    rows = [
        (rng.choice([None, *range(-20, 100)]), text) for text in texts + [texts[0]] * 80
    ] + make_edge_case_rows()
    rows.append((200, " ".join(generate_words(0, 20_000)[9_000:11_000]) + "z" * 70_000))
    actual = collect_removal_results(
        spark, rows, length, crowded=crowded, shard_bytes=20_000, block_bytes=5_000
    )
    assert_same_rows(actual, brute_force(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert_same_rows(collect_removal_results(spark, rows), brute_force(rows, 50))


def test_repeated_substrings_query_matches_duckdb(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    assert_matches_duckdb(
        repeated_substrings(spark, str(source_dir)),
        REPEATED_SUBSTRINGS_SQL,
        source_dir,
        "documents",
    )
