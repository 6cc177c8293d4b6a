from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lanemark.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, piece_scores
from lanemark.llm.queries import PIECE_MODEL, piece_round_trips, read_table
from lanemark.llm.tasks import resolve_tokenizer_path
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_words


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def encode():
    encoder = PieceEncoder(
        resolve_tokenizer_path(PIECE_MODEL).read_bytes(), cached_words=500
    )

    def encode_texts(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        return [row.tolist() for row in np.split(ids, offsets[1:-1])]

    return encode_texts


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n-=*.aeinst"), min_size=1, max_size=4))
def test_backtracking_matches_sentencepiece_on_arbitrary_text(encode, library, texts):
    assert encode(texts) == library.encode(texts)


def test_backtracking_matches_sentencepiece_on_concatenated_and_repeated_pieces(
    encode, library
):
    pieces = list(piece_scores(library))
    shuffled_indices = np.random.default_rng(1).permutation(len(pieces))
    texts = [
        "".join(pieces[index] for index in chunk)
        for chunk in np.array_split(shuffled_indices, 4000)
    ]
    texts += [
        f"a{pattern * count}b"
        for pattern in (" ", "-", "=", "*", "ab", "\t")
        for count in range(70)
    ]
    assert encode(texts) == library.encode(texts)


def test_adjacent_pair_merges_are_cached_for_large_vocabulary(library, monkeypatch):
    encoder = PieceEncoder(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
    text = "".join(np.random.default_rng(2).choice(list(piece_scores(library)), 80_000))
    expected = encoder.split(text)
    monkeypatch.setattr(
        encoder, "_merge", lambda pair: pytest.fail(f"{pair!r} was merged again")
    )
    assert encoder.split(text) == expected


def test_pair_cache_eviction_does_not_change_output(library, monkeypatch):
    monkeypatch.setattr("lanemark.llm.pieces._KEPT_NEIGHBOURS", 5)
    encoder = PieceEncoder(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
    text = " ".join(generate_words(3, 500))
    assert encoder.split(library.normalize(text)) == library.encode(text, out_type=str)
    assert sum(map(len, encoder._fits.values())) <= 5


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_encode_decode_round_trip_preserves_rows_and_columns(spark, library, rows):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    actual = decode_pieces(
        encode_pieces(documents(spark, rows), model_path, framed=False), model_path
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == library.encode(row.text or "") and row.n_tokens == len(
            row.ids
        )
        assert (
            row.decoded == (row.text or "").replace("▁", " ") and row.block == "extra"
        )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([None],), ([-1],), ([5, 32_000],), ([1, 2],)],
    )
    assert [
        row.decoded
        for row in decode_pieces(ids_df, resolve_tokenizer_path(PIECE_MODEL)).collect()
    ] == [None] * 4 + [""]


def test_piece_round_trips_query_matches_sentencepiece(spark, data_dir, library):
    source_dir = str(data_dir / "sf0.001")
    expected = []
    for row in read_table(spark, source_dir, "documents").collect():
        ids = library.encode(row.text, add_bos=True, add_eos=True)
        digests = (
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(piece_round_trips(spark, source_dir).collect(), expected)
