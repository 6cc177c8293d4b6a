"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known character n-grams. Each text is assigned the language with the highest mean word score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanemark.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    combine_chunks,
)
from lanemark.llm.tasks import Columns, annotate, map_slices, sanitize_text
from lanemark.llm.words import EncodedWords
from lanemark.operators.joins import skew_join
from lanemark.operators.ranking import get_top_n_per_key
from lanemark.sources.scratch import workspace

UNDETERMINED = "und"

# Sentinel n-gram length used as the key for whole words.
_WORD_LEVEL = 0
_MAX_WORD_LENGTH = 48
# Default log10 frequency for a feature not seen in a language.
_UNSEEN_LOG_FREQUENCY = -7.0


@dataclass(frozen=True)
class _FrequencyTable:
    """Words or n-grams of one length, with per-language indices and gains (log frequency above the unseen default)."""

    features: pa.Array
    by_language: Mapping[str, tuple[np.ndarray, np.ndarray]]

    def find(self, strings: pa.Array) -> np.ndarray:
        return (
            pc.index_in(strings.cast(pa.binary()), self.features)
            .fill_null(-1)
            .to_numpy()
        )

    def gains(self, language: str) -> np.ndarray:
        gains = np.zeros(len(self.features))
        feature_idx, values = self.by_language.get(language, ([], []))
        gains[feature_idx] = values
        return gains


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by :func:`fit_language_model`. ``tables`` is in backoff order, from words to single characters."""

    languages: tuple[str, ...]
    tables: Mapping[int, _FrequencyTable]

    def predict(self, texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        text_idx = parent_indices(words.offsets)
        n_words = np.diff(words.offsets)
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "n_words": n_words,
            }

        def mean_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_idx, word_values[words.codes], len(texts)
            ) / np.maximum(n_words, 1)

        matches, n_matches = self._back_off(words.vocabulary)
        means = np.zeros((len(self.languages), len(texts)))
        for i, language in enumerate(self.languages):
            gains = sum(
                np.bincount(
                    word_idx, table.gains(language)[feature_idx], len(n_matches)
                )
                for table, word_idx, feature_idx in matches
            )
            means[i] = mean_per_text(gains / np.maximum(n_matches, 1))
        odds = 10 ** ((means - means.max(axis=0)) * np.sqrt(n_words))
        best_idx = np.where(n_words > 0, means.argmax(axis=0), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": mean_per_text(n_matches > 0) / odds.sum(axis=0),
            "n_words": n_words,
        }

    def _back_off(
        self, vocabulary: pa.Array
    ) -> tuple[list[tuple[_FrequencyTable, np.ndarray, np.ndarray]], np.ndarray]:
        """Back off until each word matches. Return (table, word indices, feature indices) and per-word match counts."""
        matches = []
        n_matches = np.zeros(len(vocabulary), np.int64)
        for length, table in self.tables.items():
            word_idx = np.flatnonzero(n_matches == 0)
            strings = vocabulary.take(word_idx)
            if length != _WORD_LEVEL:
                strings, parent_idx = _character_ngrams(strings, length)
                word_idx = word_idx[parent_idx]
            feature_idx = table.find(strings)
            matches.append(
                (table, word_idx[feature_idx >= 0], feature_idx[feature_idx >= 0])
            )
            n_matches += np.bincount(
                word_idx[feature_idx >= 0], minlength=len(n_matches)
            )
        return matches, n_matches


def fit_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 1000,
    max_entries: int = 1_200_000,
    max_ngram_length: int = 5,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns. Rows with a null label or no letters contribute no features.

    Samples at most ``docs_per_language`` distinct rows per language by hash. The model stores at most ``max_entries``
    frequencies, which bounds the collect and broadcast size: each language gets an equal quota of its most frequent
    words (up to 48 letters) and n-grams of each length. Other words are scored by backoff.
    """
    labelled_df = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text()
    ).filter(F.isnotnull("lang"))
    with workspace(docs.sparkSession) as scratch:
        doc_counts_df = scratch.store(
            labelled_df.groupBy("lang")
            .agg(F.approx_count_distinct("doc_id").alias("ids"))
            .coalesce(1)
        )
        sample_df = _sample_per_language(labelled_df, doc_counts_df, docs_per_language)
        words = map_slices(
            sample_df, "text", _count_words, "lang string, word string, count long"
        )
        words = words.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        features_df = scratch.store(_count_features(words, max_ngram_length))
        max_per_table = max_entries // (
            max(doc_counts_df.count(), 1) * (max_ngram_length + 1)
        )
        entries = _select_top_features(features_df, max_per_table).toArrow()
    tables = {
        length: _build_frequency_table(entries.filter(pc.field("length") == length))
        for length in (_WORD_LEVEL, *range(max_ngram_length, 0, -1))
    }
    return LanguageModel(tuple(sorted(entries["lang"].unique().to_pylist())), tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``n_words`` to each row, using only its full ``text``. Does not shuffle.

    ``score`` ranges from 0 to 1. It is the predicted language's normalized odds (log odds are scaled by the square root
    of the word count) times the fraction of words with at least one known feature. Ties are broken alphabetically.
    Returns ``und`` and 0 if the text is null or has no letters, or if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        sanitize_text(),
        lambda: broadcast_model.value.predict,
        "lang_pred string, score double, n_words long",
    )


def _sample_per_language(
    labelled_df: DataFrame, doc_counts_df: DataFrame, sample_size: int
) -> DataFrame:
    """Sample the lowest-hash rows per language, prefiltering to about twice ``sample_size`` before ranking."""
    candidates_df = skew_join(labelled_df, doc_counts_df, "lang").withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    candidates_df = candidates_df.filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("ids") <= 2 * sample_size + 30
    )
    return get_top_n_per_key(
        candidates_df.select("lang", "draw", "text").distinct(),
        ["lang"],
        ["draw"],
        sample_size,
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase runs of letters, keeping their combining marks."""
    separator_pattern = r"^\p{M}\P{L}*|[^\p{L}\p{M}]\P{L}*"
    return EncodedWords.split(texts).rewritten(
        lambda raw: pc.replace_substring_regex(
            pc.utf8_lower(raw), separator_pattern, " "
        )
    )


def _character_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return all character n-grams and their word indices. Words are space-padded on both sides unless n is 1."""
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, words, space, empty) if length > 1 else words
    )
    char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts) - length + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], counts)
    sizes = char_offsets[ngram_starts + length] - char_offsets[ngram_starts]
    return binary_array(
        data[concat_ranges(char_offsets[ngram_starts], sizes)],
        lengths_to_offsets(sizes),
    ), parent_indices(lengths_to_offsets(counts))


def _count_words(docs: pa.RecordBatch) -> Columns:
    words = _tokenize(docs["text"])
    labels = docs["lang"].dictionary_encode()
    label_codes = labels.indices.to_numpy().astype(np.int64)[
        parent_indices(words.offsets)
    ]
    packed_keys, counts = np.unique(label_codes << 32 | words.codes, return_counts=True)
    return {
        "lang": labels.dictionary.take(packed_keys >> 32),
        "word": words.vocabulary.take(packed_keys.astype(np.int32)),
        "count": counts,
    }


def _count_features(words: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count words and their n-grams per language. N-grams are extracted from distinct words, not from the full text."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngram_cols = [
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
        for n in range(2, max_ngram_length + 1)
    ]
    by_length = F.array(
        F.array("word"), F.regexp_extract_all("word", F.lit("(?s)(.)")), *ngram_cols
    )
    features_df = words.select(
        "lang", "count", F.posexplode(by_length).alias("length", "features")
    )
    features_df = features_df.select(
        "lang", "length", F.explode("features").alias("feature"), "count"
    )
    features_df = features_df.filter(F.length("feature") <= _MAX_WORD_LENGTH)
    return features_df.groupBy("lang", "length", "feature").agg(
        F.sum("count").alias("count")
    )


def _select_top_features(features_df: DataFrame, max_per_table: int) -> DataFrame:
    """Keep at most ``max_per_table`` top features per language and length, using a count histogram for the cutoff."""
    window = Window.partitionBy("lang", "length")
    histogram_df = features_df.groupBy("lang", "length", "count").agg(
        F.count("*").alias("features")
    )
    histogram_df = histogram_df.withColumns(
        {
            "total": F.sum(F.col("count") * F.col("features")).over(window),
            "through": F.sum("features").over(window.orderBy(F.desc("count"))),
        }
    )
    top_features_df = skew_join(
        features_df,
        histogram_df.filter(F.col("through") <= max_per_table),
        ["count", "lang", "length"],
    )
    gain = F.greatest(
        F.log10(F.col("count") / F.col("total")) - _UNSEEN_LOG_FREQUENCY, F.lit(0.0)
    )
    return top_features_df.select("lang", "length", "feature", gain.alias("gain"))


def _build_frequency_table(entries: pa.Table) -> _FrequencyTable:
    entries = entries.sort_by("lang")
    features, labels = (
        combine_chunks(entries[name]).dictionary_encode()
        for name in ("feature", "lang")
    )
    boundaries = run_offsets(labels.indices.to_numpy())[1:-1]
    groups = zip(
        np.split(features.indices.to_numpy(), boundaries),
        np.split(entries["gain"].to_numpy(), boundaries),
    )
    return _FrequencyTable(
        features.dictionary.cast(pa.binary()),
        dict(zip(labels.dictionary.to_pylist(), groups)),
    )
