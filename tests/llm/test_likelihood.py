import re
from collections import Counter
from itertools import product
from math import isfinite, log, log10, prod
from random import Random
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from lanemark.llm.likelihood import Lattice, score_documents
from lanemark.llm.queries import PIECE_MODEL, document_likelihoods
from lanemark.llm.statements import WORD_BASELINE_SQL
from lanemark.llm.tasks import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_words

PIECE_PROBABILITIES = {
    "▁": 0.1,
    "a": 0.2,
    "b": 0.15,
    "▁a": 0.1,
    "ab": 0.1,
    "ba": 0.05,
    "abab": 0.02,
    "bca": 0.01,
}
LATTICE = Lattice(
    {piece: log(probability) for piece, probability in PIECE_PROBABILITIES.items()}
)
SPLIT_SCHEMA = "doc_id long, text string, held_out boolean"


def enumerate_segmentations(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in PIECE_PROBABILITIES:
            yield from (
                [text[:end], *rest] for rest in enumerate_segmentations(text[end:])
            )


@pytest.mark.parametrize("text", ["", "▁a", "▁abababab", "▁abcab", "▁aéb", "aba"])
def test_forward_algorithm_sums_over_all_segmentations(text):
    total = sum(
        prod(
            PIECE_PROBABILITIES.get(piece, 0.01 ** len(piece.encode()))
            for piece in segmentation
        )
        for segmentation in enumerate_segmentations(text)
    )
    assert LATTICE.log10_probability(text) == pytest.approx(log10(total))


def test_very_long_word_does_not_underflow():
    assert LATTICE.log10_probability("a" * 50_000) == pytest.approx(50_000 * log10(0.2))


def test_bpe_merge_ranks_score_real_words_above_noise():
    lattice = Lattice.from_model(resolve_tokenizer_path(PIECE_MODEL))
    assert (
        0
        > lattice.log10_probability("▁information")
        > lattice.log10_probability("▁nfrtmnoaiio") + 5
    )


def refitted(words):
    """Refit the piece probabilities with one EM step, enumerating all segmentations of each span pieces can cover."""
    piece_counts = Counter()
    for span, frequency in Counter(
        part for word in words for part in re.findall("[▁abc]+|.", f"▁{word}")
    ).items():
        segmentations = list(enumerate_segmentations(span))
        likelihoods = [
            prod(
                PIECE_PROBABILITIES.get(piece, 0.01 ** len(piece.encode()))
                for piece in segmentation
            )
            for segmentation in segmentations
        ]
        for segmentation, likelihood in zip(segmentations, likelihoods):
            for piece in segmentation:
                piece_counts[piece] += frequency * likelihood / sum(likelihoods)
    total = piece_counts.total() + len(PIECE_PROBABILITIES)
    piece_counts.update(
        {
            piece: len(PIECE_PROBABILITIES) * probability
            for piece, probability in PIECE_PROBABILITIES.items()
        }
    )
    return Lattice({piece: log(count / total) for piece, count in piece_counts.items()})


def brute_force(rows):
    texts = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for _, text, _ in rows
    ]
    counts = Counter(
        token
        for words, row in zip(texts, rows)
        if not row[2]
        for token in [*words, None]
    )
    eos_prob = (counts[None] + 1) / (counts.total() + 2)
    word_counts = Counter({word: count for word, count in counts.items() if word})
    lattice = refitted(word_counts)
    count_of_counts = Counter(word_counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )

    def score_word(word):
        backoff_score = lattice.log10_probability(f"▁{word}") + log10(
            discount * len(word_counts) + 1
        )
        return (
            log10(word_counts[word] - discount + 10**backoff_score)
            if word in word_counts
            else backoff_score
        ) - log10(word_counts.total() + 1)

    for words, (doc_id, _, held_out) in zip(texts, rows):
        tokens = [*words, None]
        base_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = (
            sum(map(score_word, words))
            + len(words) * log10(1 - eos_prob)
            + log10(eos_prob)
        )
        yield doc_id, bool(held_out), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), base_score, score


@pytest.mark.parametrize("frequent_words", [1, 2_000, 100_000])
def test_scores_are_independent_of_broadcast_vocabulary_size(spark, frequent_words):
    texts = make_edge_case_rows() + [
        (100 + seed, " ".join(generate_words(seed, 60, "aB"))) for seed in range(30)
    ]
    rows = [(*row, [False, True, None][index % 3]) for index, row in enumerate(texts)]
    scored = score_documents(
        documents(spark, rows, SPLIT_SCHEMA), LATTICE, frequent_words=frequent_words
    )
    assert_same_rows(scored.collect(), brute_force(rows))


@pytest.mark.parametrize("rows", [[], [(1, "a b", True)]])
def test_tables_without_training_rows(spark, rows):
    assert_same_rows(
        score_documents(documents(spark, rows, SPLIT_SCHEMA), LATTICE).collect(),
        brute_force(rows),
    )


def test_held_out_scores_are_close_to_baseline(spark):
    vocabulary = generate_words(1, 200)
    rows = [
        (seed, " ".join(Random(seed).choices(vocabulary, k=100)), seed < 5)
        for seed in range(40)
    ]
    scored = score_documents(
        documents(spark, rows, SPLIT_SCHEMA),
        Lattice.from_model(resolve_tokenizer_path(PIECE_MODEL)),
    )
    held_out = scored.filter("held_out").collect()
    assert [row.score / row.base_score for row in held_out] == pytest.approx(
        [1] * 5, abs=0.02
    )


def test_unseen_words_benefit_from_training_subwords_and_probabilities_sum_to_at_most_one(
    spark,
):
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("ab", repeat=size)
    ] + ["é" * 5_000]
    rows = [(-1, " ".join("b" * size for size in (1, 2, 3, 5, 6, 7)), False)]
    rows += [(doc_id, word, True) for doc_id, word in enumerate(words)]
    scored = (
        score_documents(documents(spark, rows, SPLIT_SCHEMA), LATTICE)
        .filter("held_out")
        .collect()
    )
    length_log_prob = log10(7 / 9 * 2 / 9)
    scores = {words[row.doc_id]: row.score - length_log_prob for row in scored}
    assert scores["bbbb"] > scores["aaaa"] + 2
    assert (
        all(map(isfinite, scores.values()))
        and 0.5 < sum(10**score for score in scores.values()) <= 1
    )


def test_query_baseline_matches_reference_sql(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet")
    held_out = [
        crc32(str(doc_id).encode()) % 7 == 2 for doc_id in table["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", table.append_column("held_out", [held_out]))
        expected = connection.sql(WORD_BASELINE_SQL).fetchall()
    assert_same_rows(
        document_likelihoods(spark, str(data_dir / "sf0.001")).drop("score").collect(),
        expected,
    )
