"""Language-model scoring of documents: marginal probability over a subword lattice, plus a word unigram baseline."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import accumulate
from math import exp, inf, log, log1p, log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lanemark.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    combine_chunks,
)
from lanemark.llm.pieces import SPACE, are_merge_ranks, piece_scores
from lanemark.llm.tasks import Columns, annotate, doc_id, map_slices, sanitize_text
from lanemark.llm.words import EncodedWords
from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import materialize, workspace

_MAX_FREQUENT_WORD_LENGTH = 64
# Per-word lexicon columns that are summed for each document.
_SCORE_TERMS = ("known", "log_count", "log_word")


class Lattice:
    """A unigram model over subword pieces, defined by their natural log probabilities."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        prefixes = {
            piece[:end]: -inf
            for piece in log_probabilities
            for end in range(1, len(piece))
        }
        self._weights = prefixes | dict(log_probabilities)
        self._per_unknown_byte = min(log_probabilities.values())

    @classmethod
    def from_model(cls, model_file: str | Path) -> Lattice:
        """Build a lattice from the pieces and scores of a SentencePiece model.

        Unigram scores are already log probabilities. BPE scores only rank the merges and the characters, so each of
        the two rankings is converted to probabilities using Zipf's law.
        """
        scores = piece_scores(SentencePieceProcessor(model_file=str(model_file)))
        if not are_merge_ranks(scores):
            return cls(scores)
        ranked = sorted(scores, key=scores.get, reverse=True)
        rankings = (
            [piece for piece in ranked if len(piece) == 1],
            [piece for piece in ranked if len(piece) > 1],
        )
        zipf_weights = {
            piece: 1 / rank
            for ranking in rankings
            for rank, piece in enumerate(ranking, 1)
        }
        total = sum(zipf_weights.values()) + 256 * min(zipf_weights.values())
        return cls(
            {piece: log(weight / total) for piece, weight in zipf_weights.items()}
        )

    def log10_probability(self, text: str) -> float:
        """Return the log10 probability of ``text`` over all segmentations, using the log-space forward algorithm.

        An out-of-vocabulary character is scored as the least likely piece, once per UTF-8 byte.
        """
        return self._forward(text)[-1] / log(10)

    def _forward(self, text: str) -> list[float]:
        """Return the natural log probability of every prefix of ``text``."""
        get_weight, size = self._weights.get, len(text)
        forward = [0.0] + [-inf] * size
        for start, character in enumerate(text):
            prefix_log_prob, end = forward[start], start + 1
            weight = get_weight(character, -inf)
            if weight == -inf:
                weight = self._per_unknown_byte * len(character.encode())
            while weight is not None:
                if weight > -inf:
                    new, old = prefix_log_prob + weight, forward[end]
                    forward[end] = (
                        new + log1p(exp(old - new))
                        if new > old
                        else old + log1p(exp(new - old))
                    )
                end += 1
                weight = get_weight(text[start:end]) if end <= size else None
        return forward

    def expected_counts(self, texts: Iterable[str]) -> dict[str, float]:
        """Return the expected count of each piece or unknown character, weighting segmentations by their posterior."""
        get_weight = self._weights.get
        counts = defaultdict(float)
        for text in texts:
            forward, size = self._forward(text), len(text)
            # Posterior probability of a piece boundary at each offset, computed in a backward pass.
            boundary_probs = [0.0] * size + [1.0]
            for start in reversed(range(size)):
                piece, end = text[start], start + 1
                weight = get_weight(piece, -inf)
                if weight == -inf:
                    weight = self._per_unknown_byte * len(piece.encode())
                while weight is not None:
                    if weight > -inf:
                        posterior = (
                            exp(forward[start] + weight - forward[end])
                            * boundary_probs[end]
                        )
                        boundary_probs[start] += posterior
                        counts[piece] += posterior
                    end += 1
                    weight = (
                        get_weight(piece := text[start:end]) if end <= size else None
                    )
        return counts

    def refitted(self, counts: Mapping[str, float]) -> Lattice:
        """Return a lattice fitted to ``counts``, with the current weights as a prior of one pseudocount per piece."""
        prior = {
            piece: exp(weight)
            for piece, weight in self._weights.items()
            if weight > -inf
        }
        total = sum(counts.values()) + len(prior)
        smoothed = {
            piece: counts.get(piece, 0) + len(prior) * prior.get(piece, 0)
            for piece in {**prior, **counts}
        }
        return Lattice(
            {
                piece: log(count) - log(total)
                for piece, count in smoothed.items()
                if count > 0
            }
        )


def score_documents(
    docs: DataFrame, lattice: Lattice, *, frequent_words: int = 100_000
) -> DataFrame:
    """Score each row's full ``text``, training on all rows whose boolean ``held_out`` column is false or null.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and two log10
    probabilities. ``base_score`` comes from a word unigram model with add-one smoothing. ``score`` marginalizes over
    all word segmentations and uses the end-token probability estimated in training. Its vocabulary is every whole
    training word plus the pieces of ``lattice``, refitted to the distinct training words with one expectation
    maximization (EM) step. Only ``score`` models the spelling of unseen words, so it penalizes them more.

    A null text is treated as empty and has one token. Duplicate rows are each counted and scored. With no training
    rows, all tokens are unknown. Extra columns are ignored.

    Pieces never cross word boundaries, so the lattice is evaluated once per distinct word in the corpus. At most
    ``frequent_words`` short words are broadcast, which removes the hot keys from the join used for the remaining words.
    """
    spark = docs.sparkSession
    docs = docs.select(
        doc_id(),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        sanitize_text(),
    )
    with workspace(spark) as scratch:
        counts_df = map_slices(
            docs, "text", _count_words, "word string, count long, occurrences long"
        )
        counts_df = counts_df.groupBy("word").agg(
            F.sum("count").alias("count"), F.sum("occurrences").alias("occurrences")
        )
        counts_df = scratch.store(counts_df)

        n_train_docs = docs.filter(~F.col("held_out")).count()
        count = F.col("count")
        agg_exprs = (
            F.zeroifnull(F.sum(count)),
            F.count_if(count > 0),
            F.count_if(count == 1),
            F.count_if(count == 2),
        )
        n_train_words, n_distinct_words, n_singletons, n_doubletons = counts_df.agg(
            *agg_exprs
        ).first()
        n_train_tokens = n_train_words + n_train_docs
        vocab_size = n_distinct_words + (n_train_docs > 0)

        fitted_lattice = _refit(lattice, counts_df.filter(count > 0).select("word"))
        lexicon_df = scratch.store(
            annotate(
                counts_df,
                F.col("word"),
                partial(_make_lattice_scorer, fitted_lattice),
                "log_lattice double",
            )
        )
        log_word = _discounted_log_probability(
            n_train_words,
            n_distinct_words,
            discount=(n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2),
        )
        lexicon_df = lexicon_df.withColumns(
            {
                "known": F.sign(count),
                "log_count": F.log10(count + 1),
                "log_word": log_word,
            }
        )

        broadcast_lexicon = spark.sparkContext.broadcast(
            _select_frequent_words(lexicon_df, frequent_words)
            .select("word", *_SCORE_TERMS)
            .toArrow()
        )
        ddl = f"doc_id long, held_out boolean, n_words long, others array<string>, {' double, '.join(_SCORE_TERMS)} double"
        partial_sums_df = map_slices(
            docs,
            "text",
            lambda batch: _score_frequent_words(batch, broadcast_lexicon.value),
            ddl,
        )
        sums_df = _add_rare_word_scores(
            scratch.store(
                partial_sums_df.withColumn("row", F.monotonically_increasing_id())
            ),
            lexicon_df,
        )

        n_tokens = F.col("n_words") + 1
        eos_prob = (n_train_docs + 1) / (n_train_tokens + 2)
        scored_df = sums_df.select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_count")
                + log10(n_train_docs + 1)
                - n_tokens * log10(n_train_tokens + vocab_size + 1)
            ).alias("base_score"),
            (
                F.col("log_word")
                + F.col("n_words") * log10(1 - eos_prob)
                + log10(eos_prob)
            ).alias("score"),
        )
        return materialize(scored_df)


def _tokenize(texts: pa.Array) -> EncodedWords:
    return EncodedWords.split(pc.ascii_lower(texts))


def _count_words(docs: pa.RecordBatch) -> Columns:
    words = _tokenize(docs["text"])
    is_held_out = docs["held_out"].to_numpy(zero_copy_only=False)[
        parent_indices(words.offsets)
    ]
    counts = np.bincount(words.codes[~is_held_out], minlength=len(words.vocabulary))
    return {"word": words.vocabulary, "count": counts, "occurrences": words.counts()}


def _refit(lattice: Lattice, words: DataFrame) -> Lattice:
    """Refit the lattice with one EM step, collecting only one count per piece to the driver.

    Each distinct word is counted once, since unseen words resemble rare ones.
    """

    def compute_expected_counts(batch: pa.RecordBatch) -> Columns:
        counts = lattice.expected_counts(
            SPACE + word for word in batch["word"].to_pylist()
        )
        return {"piece": list(counts), "uses": list(counts.values())}

    counts_df = (
        map_slices(words, "word", compute_expected_counts, "piece string, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    return lattice.refitted(dict(counts_df.collect()))


def _discounted_log_probability(
    words: int, n_distinct_words: int, discount: float
) -> Column:
    """Return a word's log10 probability, moving ``discount`` from each training word's count to the subword model."""
    count = F.col("count")
    log_subword_mass = F.col("log_lattice") + log10(discount * n_distinct_words + 1)
    log_smoothed_count = F.when(
        count > 0, F.log10(count - discount + F.pow(10.0, log_subword_mass))
    ).otherwise(log_subword_mass)
    return log_smoothed_count - log10(words + 1)


def _make_lattice_scorer(lattice: Lattice) -> Callable[[pa.Array], Columns]:
    return lambda words: {
        "log_lattice": [
            lattice.log10_probability(SPACE + word) for word in words.to_pylist()
        ]
    }


def _select_frequent_words(lexicon_df: DataFrame, max_words: int) -> DataFrame:
    """Select at most ``max_words`` of the most frequent short words.

    The cutoff comes from a log-scale histogram with 16 buckets per doubling of the frequency.
    """
    short_words_df = lexicon_df.filter(
        F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    )
    bucket = F.floor(16 * F.log2("occurrences"))
    histogram = sorted(short_words_df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    return short_words_df.filter(
        bucket
        > next(
            (
                bucket_id
                for (bucket_id, _), total in zip(histogram, running_totals)
                if total > max_words
            ),
            -1,
        )
    )


def _score_frequent_words(docs: pa.RecordBatch, frequent_lexicon: pa.Table) -> Columns:
    """Sum the score terms of each document's frequent words and return its remaining words in ``others``."""
    words = _tokenize(docs["text"])
    frequent_vocab = combine_chunks(frequent_lexicon["word"]).cast(
        words.vocabulary.type
    )
    lexicon_idx = (
        pc.index_in(words.vocabulary, frequent_vocab)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    is_rare = lexicon_idx < 0
    text_idx, lexicon_idx = (
        parent_indices(words.offsets)[~is_rare],
        lexicon_idx[~is_rare],
    )
    return {
        "doc_id": docs["doc_id"],
        "held_out": docs["held_out"],
        "n_words": np.diff(words.offsets),
        "others": list_array(
            words.vocabulary.take(words.codes[is_rare]),
            lengths_to_offsets(is_rare)[words.offsets],
        ),
        **{
            term: np.bincount(
                text_idx, frequent_lexicon[term].to_numpy()[lexicon_idx], len(docs)
            )
            for term in _SCORE_TERMS
        },
    }


def _add_rare_word_scores(
    partial_sums_df: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    rare_terms_df = skew_join(
        partial_sums_df.select("row", F.explode("others").alias("word")),
        lexicon_df,
        "word",
    ).select("row", *_SCORE_TERMS)
    terms_df = partial_sums_df.drop("others").unionByName(
        rare_terms_df, allowMissingColumns=True
    )
    passthrough_cols = (
        F.max(name).alias(name) for name in ("doc_id", "held_out", "n_words")
    )
    return terms_df.groupBy("row").agg(
        *passthrough_cols, *(F.sum(term).alias(term) for term in _SCORE_TERMS)
    )
