"""The words of a batch of texts, dictionary-encoded so that work on a word is done once and not per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lanemark.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
)

_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class EncodedWords:
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """The stretches between ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        offsets = parts.offsets.to_numpy().astype(np.int64)
        is_word = pc.binary_length(words).to_numpy() > 0
        if not is_word.all():
            words = words.filter(is_word)
            offsets = lengths_to_offsets(is_word)[offsets]
        return cls.of(words, offsets)

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray
    ) -> EncodedWords:
        """Cut the bytes of texts at their starts and wherever ``starts_word`` is set, losing none."""
        is_edge = np.append(starts_word, True)
        is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        return cls.of(binary_array(data, edges), np.searchsorted(edges, offsets))

    def spelled(self) -> np.ndarray:
        """The vocabulary as Python ``bytes``."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)

    def counts(self) -> np.ndarray:
        """How often each word of the vocabulary occurs."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary, the same in every process."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.spelled()), np.uint64, len(self.vocabulary)
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a row of values for each word of the vocabulary, the values and offsets of the texts."""
        rows = binary_array(values.view(np.uint8), offsets * values.itemsize)
        data, edges = flatten_bytes(rows.take(self.codes))
        return data.view(values.dtype), edges[self.offsets] // values.itemsize

    def rewritten(self, rewrite: Callable[[pa.Array], pa.Array]) -> EncodedWords:
        """Apply ``rewrite`` to every word and split again, so that a word may vanish or become several."""
        parts = EncodedWords.split(rewrite(self.vocabulary))
        return EncodedWords(parts.vocabulary, *self.expand(parts.codes, parts.offsets))


def lookup_byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each byte, the entry of a 256 by 256 table under the byte before it and itself."""
    return table.take(np.roll(data, 1).astype(np.uint16) << 8 | data)


def extend_ngram_hashes(
    ngrams: np.ndarray, words: np.ndarray, length: int
) -> np.ndarray:
    """From the hashes of the n-grams one word shorter, those of the ``length`` words that start at each place."""
    return mix64(ngrams[:-1] * GOLDEN_GAMMA + words[length - 1 :])


class TokenCache:
    """Turns words into token ids, asking ``encode`` only about words that it has not kept from an earlier batch.

    ``encode`` returns each word's ids as the bytes of 32-bit integers. Only short words are kept, and beyond
    ``capacity`` of them the later half is forgotten; frequent words come early and so stay.
    """

    def __init__(
        self,
        encode: Callable[[Sequence[bytes]], Sequence[bytes]],
        capacity: int = 600_000,
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """The ids and offsets of the texts."""
        spelled = words.spelled()
        encoded = np.fromiter(map(self._known.get, spelled), object, len(spelled))
        new = np.flatnonzero(np.equal(encoded, None))
        encoded[new] = np.fromiter(self._encode(spelled[new]), object, len(new))
        new = new[
            pc.binary_length(words.vocabulary).to_numpy()[new]
            <= _MAX_CACHED_WORD_LENGTH
        ]
        self._known.update(zip(spelled[new], encoded[new]))
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        data, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
        return words.expand(data.view(np.int32), offsets // 4)


def get_token_id_type(raw: bool) -> str:
    """Token ids are an array or, if ``raw``, one binary value of little-endian 32-bit integers."""
    return "binary" if raw else "array<int>"


def build_token_id_array(ids: np.ndarray, offsets: np.ndarray, raw: bool) -> pa.Array:
    ids = ids.astype("<i4", copy=False)
    return binary_array(ids, 4 * offsets) if raw else list_array(ids, offsets)
