"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is *compatible*: running BPE on
just their characters returns the same two pieces. That sequence is unique, so it can be found by a left-to-right,
longest-match-first search with backtracking.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lanemark.llm.arrays import flatten_bytes, flatten_lists
from lanemark.llm.tasks import Columns, annotate, sanitize_text
from lanemark.llm.words import (
    TokenCache,
    EncodedWords,
    lookup_byte_pairs,
    build_token_id_array,
    get_token_id_type,
)

SPACE = "▁"

# Keep slices small: encoding and decoding expand a text to several times its size.
_SLICE_BYTES = 1 << 20
_KEPT_NEIGHBOURS = 400_000


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each normal piece, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }


def are_merge_ranks(scores: dict[str, float]) -> bool:
    """Return whether the scores are negated BPE merge ranks rather than unigram log probabilities."""
    return all(score.is_integer() for score in scores.values())


class PieceEncoder:
    """BPE encoder that matches sentencepiece's output. The library is only used to load the model and normalize text."""

    def __init__(self, model_proto: bytes, cached_words: int = 200_000):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._scores = piece_scores(self._model)
        if (
            not are_merge_ranks(self._scores)
            or sum(score == 0 for score in self._scores.values()) > 1
        ):
            raise ValueError(
                "only merge-type models without user-defined symbols can be encoded"
            )
        # A piece can appear in an encoding only if merging its own characters produces it.
        reachable = [piece for piece in self._scores if self._merge(piece) == [piece]]
        self._ids = {
            piece: array("i", [self._model.piece_to_id(piece)]).tobytes()
            for piece in reachable
        }
        self._shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in self._ids
                ),
                piece[0],
            )
            for piece in reachable
            if len(piece) > 1
        }
        self._automaton = ahocorasick.Automaton()
        # Single characters need no search, but the automaton must not be empty.
        for piece in self._shorter or reachable:
            self._automaton.add_word(piece, (piece, len(piece) - 1))
        self._automaton.make_automaton()
        # Cache of _fit results by left and right piece. Nested dicts avoid allocating a key tuple for each pair.
        self._fits: dict[str, dict[str, str]] = defaultdict(dict)
        self._kept_fits = 0
        # Whether each pair of adjacent bytes can occur within one piece or UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        self._joined[
            *zip(*{pair for piece in reachable for pair in pairwise(piece.encode())})
        ] = True
        self._cache = TokenCache(self._encode_words, cached_words)

    def _merge(self, text: str) -> list[str]:
        """Run naive BPE on a string of at most two pieces, merging the highest-scoring pair first (leftmost on ties)."""
        parts, get_score = list(text), self._scores.get
        scores = [get_score(left + right, -inf) for left, right in pairwise(parts)]
        while scores and (best_score := max(scores)) > -inf:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts

    def _fit(self, left: str, right: str) -> str:
        """Return the longest piece that is a prefix of ``right`` and compatible with ``left``, or an empty string."""
        if (piece := self._fits[left].get(right)) is None:
            is_compatible = (
                not left or not right or self._merge(left + right) == [left, right]
            )
            piece = (
                right
                if is_compatible
                else self._fit(left, self._shorter.get(right, ""))
            )
            if self._kept_fits >= _KEPT_NEIGHBOURS:
                self._fits.clear()
                self._kept_fits = 0
            self._fits[left][right] = piece
            self._kept_fits += 1
        return piece

    def split(self, text: str) -> list[str]:
        """Split normalized text into pieces. An out-of-vocabulary character becomes its own piece.

        Runs in linear time: only one compatible sequence leads to each offset, so no offset is reached twice.
        """
        longest_matches = [*text, ""]
        for end_idx, (piece, distance_to_start) in self._automaton.iter(text):
            longest_matches[end_idx - distance_to_start] = piece
        pair_cache, size = self._fits, len(text)
        pieces = [""]
        offset, left, right = 0, "", longest_matches[0]
        while offset < size:
            if (piece := pair_cache[left].get(right)) is None:
                piece = self._fit(left, right)
            if piece:
                pieces.append(piece)
                offset += len(piece)
                left, right = piece, longest_matches[offset]
            else:
                offset -= len(pieces.pop())
                left, right = pieces[-1], self._shorter.get(left, "")
        return pieces[1:]

    def _fallback(self, character: str) -> bytes:
        return array(
            "i",
            [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()],
        ).tobytes()

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        get_id = self._ids.get
        return [
            b"".join(
                [
                    get_id(piece) or self._fallback(piece)
                    for piece in self.split(word.decode())
                ]
            )
            for word in words
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the texts.

        Texts are split at boundaries that no piece can cross, and each distinct segment is encoded once.
        """
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        return self._cache.ids(
            EncodedWords.cut(data, offsets, lookup_byte_pairs(~self._joined, data))
        )

    def framed(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Wrap each text's token ids in BOS and EOS ids."""
        special_ids = np.tile(
            [self._model.bos_id(), self._model.eos_id()], len(offsets) - 1
        )
        return np.insert(
            ids, np.repeat(offsets, 2)[1:-1], special_ids
        ), offsets + 2 * np.arange(len(offsets))


# Python workers are reused, so caching the encoder preserves its word cache across tasks.
_get_cached_encoder = lru_cache(1)(PieceEncoder)


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    *,
    framed: bool = True,
    raw: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text`` and add ``ids`` and ``n_tokens``. Does not shuffle.

    Requires a BPE model with byte fallback. With ``framed``, the ids are wrapped in BOS and EOS ids; a null or empty
    text produces no other ids. With ``raw``, they are returned as one binary value of little-endian 32-bit integers
    instead of an array. ``round_trip`` also adds the ``decoded`` column of :func:`decode_pieces` in the same pass,
    which avoids a second Python worker per task.
    """
    model_proto = Path(model_file).read_bytes()
    model = SentencePieceProcessor(model_proto=model_proto)
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("only models with byte fallback can be encoded")
    encode_fn_factory = partial(_make_encode_fn, model_proto, framed, raw, round_trip)
    ddl = f"ids {get_token_id_type(raw)}, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    return annotate(docs, sanitize_text(), encode_fn_factory, ddl, _SLICE_BYTES)


def _make_encode_fn(
    model_proto: bytes, framed: bool, raw: bool, round_trip: bool
) -> Callable[[pa.Array], Columns]:
    encoder = _get_cached_encoder(model_proto)
    decode = _make_decode_fn(model_proto)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = encoder.encode(texts)
        if framed:
            ids, offsets = encoder.framed(ids, offsets)
        id_array = build_token_id_array(ids, offsets, raw)
        return {
            "ids": id_array,
            "n_tokens": np.diff(offsets),
            **(decode(id_array) if round_trip else {}),
        }

    return encode


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids``, in the array or binary format of :func:`encode_pieces`, into a ``decoded`` text column.

    The result is null if ``ids`` is null, or contains a null or an out-of-range id.
    """
    return annotate(
        df,
        F.col("ids"),
        partial(_make_decode_fn, Path(model_file).read_bytes()),
        "decoded string",
    )


def _make_decode_fn(model_proto: bytes) -> Callable[[pa.Array], Columns]:
    model = SentencePieceProcessor(model_proto=model_proto)

    def decode(id_array: pa.Array) -> Columns:
        if pa.types.is_list(id_array.type):
            ids, offsets = flatten_lists(id_array, null=-1)
        else:
            data, byte_offsets = flatten_bytes(id_array.fill_null(b""))
            ids, offsets = data.view("<i4"), byte_offsets // 4
        is_valid = id_array.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            np.searchsorted(
                offsets, np.flatnonzero((ids < 0) | (ids >= len(model))), side="right"
            )
            - 1
        ] = False
        rows = zip(np.split(ids, offsets[1:-1]), is_valid)
        return {
            "decoded": [
                (model.decode(row.tolist()) or "") if valid else None
                for row, valid in rows
            ]
        }

    return decode
