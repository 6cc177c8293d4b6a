"""Detect verbatim and edited copies of benchmark items in training documents by seeding and local alignment.

A *seed* is the shortest rare n-gram starting at a given position in an item. Rare means that the corpus frequencies of
its words make it unlikely to occur by chance. The n-gram's own frequency is ignored, so heavily leaked items are still
detected. Seeds are joined to the documents, and each candidate passage is aligned with its item (Smith and Waterman,
1981).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.llm.arrays import flatten_lists, list_array, parent_indices, run_offsets
from lanemark.llm.bloom import BloomFilter
from lanemark.llm.tasks import Columns, annotate, doc_id, map_slices, sanitize_text
from lanemark.llm.words import EncodedWords, extend_ngram_hashes
from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import Workspace, materialize, workspace

# Alignment scoring: the reward for a matching word, and the penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

# Alignment cost is the product of the two lengths, so longer items are split into overlapping sections of this length.
_SECTION_WORDS, _SECTION_STRIDE = 256, 192

_ALIGNMENT_COLUMNS = ("score", "similarity", "start_word", "end_word")


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for selecting seeds and flagging alignments as contamination.

    An n-gram of at least two words is a seed if its probability at any given position is at most ``seed_chance``, or
    once it reaches ``longest_seed`` words. An alignment is flagged if it scores at least ``min_similarity`` times the
    score of a verbatim copy. The required score is capped at that of ``enough_words`` consecutive matches, and is at
    least that of ``least_words`` matches, or of the whole item if it is shorter.
    """

    seed_chance: float = 1e-8
    longest_seed: int = 8
    min_similarity: float = 0.5
    least_words: int = 7
    enough_words: int = 13

    def needed_score(self, item_length: int) -> float:
        return MATCH * min(
            max(self.min_similarity * item_length, self.least_words),
            self.enough_words,
            item_length,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) that has leaked into it.

    The output has ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity`` (1 for a verbatim copy),
    ``start_word`` and ``end_word`` (zero-based, end-exclusive offsets in the document). Ties go to the earliest
    alignment. Words are lowercased runs of letters and digits, and each ideograph is a separate word. Items longer than
    256 words are reported by their best-scoring section of that length.

    Null and empty texts match nothing, and neither do items too short and common to have a seed. Items with identical
    words are deduplicated to their smallest id, and duplicate documents are reported once. Null ids are reported as
    null. Texts are searched in full regardless of length, and extra columns are ignored.
    """
    return _find_leaks(docs, benchmark, sensitivity).drop("document")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    leaks = _find_leaks(docs, benchmark, sensitivity)
    join_condition = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        _document_key(docs) == leaks["document"]
    )
    return docs.join(leaks, join_condition, "left_anti")


def _document_key(docs: DataFrame):
    return F.xxhash64(docs["doc_id"], docs["text"])


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, sensitivity: ContaminationThresholds
) -> DataFrame:
    docs = docs.select(_document_key(docs).alias("document"), doc_id(), sanitize_text())
    with workspace(docs.sparkSession) as work:
        items = work.store(
            _split_sections(benchmark).withColumn(
                "item", F.monotonically_increasing_id()
            )
        )
        seeds = work.store(_build_seeds(items, docs, sensitivity, work))

        seed_filter = BloomFilter.broadcast(seeds, "seed")
        search = partial(_search_seeds, longest=sensitivity.longest_seed)
        schema = "document long, doc_id long, words array<long>, hits array<struct<seed: long, place: long>>"
        candidate_docs = map_slices(
            docs, "text", lambda batch: search(batch, seed_filter.value), schema
        )
        candidate_docs = candidate_docs.dropDuplicates(["document", "doc_id"])
        candidate_docs = work.store(
            candidate_docs.withColumn("row", F.monotonically_increasing_id())
        )

        passages = skew_join(
            _extract_candidate_passages(candidate_docs, seeds), items, "item"
        ).repartition("document", "item", "first")
        passages = passages.select(
            "document", "doc_id", "item", "first", "passage", "words"
        )
        schema = "document long, doc_id long, item long, score long, similarity double, start_word long, end_word long"
        leaks = map_slices(
            passages,
            "passage",
            partial(_align_passages, sensitivity=sensitivity),
            schema,
        )
        best_alignment = F.min_by(
            F.struct(*_ALIGNMENT_COLUMNS),
            F.struct(-F.col("score"), "end_word", "start_word"),
        ).alias("best")
        leaks = skew_join(leaks, items.drop("words"), "item")
        leaks = leaks.groupBy("document", "doc_id", "whole_item", "item_id").agg(
            best_alignment
        )
        return materialize(leaks.select("document", "doc_id", "item_id", "best.*"))


def _split_sections(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items and split them into distinct sections, each searched as its own item. Most have only one."""
    items = annotate(
        benchmark.select("item_id", "text"),
        sanitize_text(),
        lambda: _hash_words,
        "words array<long>",
    )
    items = (
        items.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("whole_item", F.xxhash64("words"))
    )
    last_start = F.greatest(F.size("words") - _SECTION_WORDS, F.lit(0))
    starts = F.sequence(
        F.lit(0), last_start + _SECTION_STRIDE - 1, F.lit(_SECTION_STRIDE)
    )
    sections = F.transform(
        starts,
        lambda start: F.slice("words", F.least(start, last_start) + 1, _SECTION_WORDS),
    )
    return items.select(
        "item_id", "whole_item", F.explode(sections).alias("words")
    ).distinct()


def _tokenize(texts: pa.Array) -> EncodedWords:
    def normalize(words: pa.Array) -> pa.Array:
        words = pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+", " "
        )
        return pc.replace_substring_regex(
            words, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )

    return EncodedWords.split(texts).rewritten(normalize)


def _hash_words(texts: pa.Array) -> Columns:
    words = _tokenize(texts)
    return {
        "words": list_array(words.hashes().view(np.int64)[words.codes], words.offsets)
    }


def _count_words(docs: pa.RecordBatch, word_filter: BloomFilter) -> Columns:
    """Count each word that passes ``word_filter``, and total all other words under a null key."""
    words = _tokenize(docs["text"])
    hashes = words.hashes()
    matched_indices = word_filter.passing(hashes)
    counts = words.counts()[matched_indices]
    return {
        "word": pa.concat_arrays(
            [pa.array(hashes[matched_indices].view(np.int64)), pa.nulls(1, pa.int64())]
        ),
        "count": np.append(counts, len(words.codes) - counts.sum()),
    }


def _build_seeds(
    items: DataFrame,
    docs: DataFrame,
    sensitivity: ContaminationThresholds,
    work: Workspace,
) -> DataFrame:
    word_filter = BloomFilter.broadcast(
        items.select(F.explode("words").alias("word")), "word"
    )
    schema = "word long, count long"
    counts = map_slices(
        docs.select("text"),
        "text",
        lambda batch: _count_words(batch, word_filter.value),
        schema,
    )
    counts = work.store(counts.groupBy("word").agg(F.sum("count").alias("count")))
    # Smooth the frequencies by padding the total, since a few documents cannot establish that a word is frequent.
    total_words = (counts.agg(F.sum("count")).first()[0] or 0) + 10_000

    words_with_counts = skew_join(
        items.select("item", F.posexplode("words").alias("place", "word")),
        counts,
        "word",
        "left",
    )
    rarity = log10(total_words) - F.log10(F.coalesce("count", F.lit(1)))
    ordered_words = F.sort_array(
        F.collect_list(F.struct("place", "word", rarity.alias("rarity")))
    )
    scored_items = (
        words_with_counts.groupBy("item")
        .agg(ordered_words.alias("words"))
        .select("item", "words.word", "words.rarity")
    )
    choose_seeds = partial(_choose_seeds, sensitivity=sensitivity)
    return map_slices(
        scored_items, "word", choose_seeds, "seed long, item long, item_words long"
    ).distinct()


def _choose_seeds(
    items: pa.RecordBatch, sensitivity: ContaminationThresholds
) -> Columns:
    words, offsets = flatten_lists(items["word"])
    words = words.view(np.uint64)
    word_rarity = flatten_lists(items["rarity"])[0]
    item_indices = parent_indices(offsets)
    remaining_words = offsets[item_indices + 1] - np.arange(len(words))
    seeds = np.zeros_like(words)
    has_seed = np.zeros(len(words), bool)
    ngrams, ngram_rarity = words, word_rarity
    for length in range(2, sensitivity.longest_seed + 1):
        ngrams = extend_ngram_hashes(ngrams, words, length)
        ngram_rarity = ngram_rarity[:-1] + word_rarity[length - 1 :]
        is_rare = (ngram_rarity >= -log10(sensitivity.seed_chance)) | (
            length == sensitivity.longest_seed
        )
        new_positions = np.flatnonzero(
            is_rare & ((remaining_words >= length) & ~has_seed)[: len(ngrams)]
        )
        seeds[new_positions], has_seed[new_positions] = ngrams[new_positions], True
    item_indices = item_indices[has_seed]
    return {
        "seed": seeds[has_seed].view(np.int64),
        "item": items["item"].take(item_indices),
        "item_words": np.diff(offsets)[item_indices],
    }


def _search_seeds(
    docs: pa.RecordBatch, may_be_seed: BloomFilter, longest: int
) -> Columns:
    """Return the documents containing n-grams that pass the Bloom filter, with their word hashes and those n-grams."""
    doc_words = _hash_words(docs["text"])["words"]
    words, offsets = flatten_lists(doc_words)
    ngrams = words = words.view(np.uint64)
    matches = []
    for length in range(2, longest + 1):
        ngrams = extend_ngram_hashes(ngrams, words, length)
        positions = may_be_seed.passing(ngrams)
        positions = positions[
            positions + length
            <= offsets[np.searchsorted(offsets, positions, side="right")]
        ]
        matches.append((positions, ngrams[positions].view(np.int64)))
    positions, seeds = map(np.concatenate, zip(*matches))
    order = np.argsort(positions)
    doc_indices = np.searchsorted(offsets, positions[order], side="right") - 1
    hits = pa.StructArray.from_arrays(
        [seeds[order], positions[order] - offsets[doc_indices]], ["seed", "place"]
    )
    candidate_indices = np.unique(doc_indices)
    return {
        "document": docs["document"].take(candidate_indices),
        "doc_id": docs["doc_id"].take(candidate_indices),
        "words": doc_words.take(candidate_indices),
        "hits": list_array(hits, run_offsets(doc_indices)),
    }


def _extract_candidate_passages(
    candidate_docs: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return each document's distinct passages to align with an item, with their earliest offset as ``first``.

    Documents are split into chunks of the item's length. A passage is a chunk containing a seed plus two chunks on each
    side, which fits the item and an equal number of inserted words regardless of the seed's position in the item.
    """
    hits = skew_join(candidate_docs.select("row", F.inline("hits")), seeds, "seed")
    item_length = F.col("item_words")
    passage_start = F.greatest(
        (F.floor(F.col("place") / item_length) - 2) * item_length, F.lit(0)
    )
    passage_ranges = hits.select(
        "row", "item", "item_words", passage_start.alias("first")
    ).distinct()
    passage = F.slice(
        "words", F.col("first").cast("int") + 1, 5 * item_length.cast("int")
    ).alias("passage")
    passages = skew_join(passage_ranges, candidate_docs, "row").select(
        "document", "doc_id", "item", "first", passage
    )
    return passages.groupBy("document", "doc_id", "item", "passage").agg(
        F.min("first").alias("first")
    )


def _smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in ``item`` and ``passage``.

    The scoring matrix is filled row by row, keeping only one row in memory.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_penalties) - gap_penalties
        end = int(row.argmax())
        if (row[end], -end) > (best[0], -best[2]):
            best = (int(row[end]), item_end, end)
    return best


def align(
    item: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> tuple[int, int, int] | None:
    """Return the best local alignment's score, start and end in ``passage``, or ``None`` if below ``min_score``."""
    score, item_end, end = _smith_waterman(item, passage)
    if score < min_score:
        return None
    return (
        score,
        end - _smith_waterman(item[:item_end][::-1], passage[:end][::-1])[2],
        end,
    )


def _align_passages(
    pairs: pa.RecordBatch, sensitivity: ContaminationThresholds
) -> Columns:
    (items, item_offsets), (passages, passage_offsets) = flatten_lists(
        pairs["words"]
    ), flatten_lists(pairs["passage"])
    sequence_pairs = zip(
        np.split(items, item_offsets[1:-1]), np.split(passages, passage_offsets[1:-1])
    )
    alignments = (
        align(item, passage, sensitivity.needed_score(len(item)))
        for item, passage in sequence_pairs
    )
    leaks = np.array(
        [(row, *alignment) for row, alignment in enumerate(alignments) if alignment],
        np.int64,
    ).reshape(-1, 4)
    row_indices, scores, starts, ends = leaks.T
    passage_starts = pairs["first"].to_numpy()[row_indices]
    return {
        **{
            name: pairs[name].take(row_indices)
            for name in ("document", "doc_id", "item")
        },
        "score": scores,
        "similarity": scores / (MATCH * np.diff(item_offsets)[row_indices]),
        "start_word": passage_starts + starts,
        "end_word": passage_starts + ends,
    }
