import io
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanemark.llm.bit_packing import (
    TokenBatch,
    TokenFile,
    bits_per_token,
    pack,
    write_token_file,
)
from lanemark.llm.queries import BYTE_TOKENIZER, packed_token_digests, read_table
from lanemark.llm.tasks import resolve_tokenizer_path
from lanemark.llm.token_files import TextEncoder, read_tokens, write_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_rows

WHITE_SPACE = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
TEXT_FRAGMENTS = st.sampled_from(
    [" ", " ", "\n", "a", "é", "'s", "7", ".", "|", "<|endoftext|>"]
) | st.sampled_from(WHITE_SPACE)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(BYTE_TOKENIZER).read_text())


def test_ids_are_packed_lsb_first_with_minimum_bit_width():
    assert [
        bits_per_token(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]
    assert pack(np.array([1, 7, 5]), 3).tolist() == [0b01_111_001, 0b1]
    with pytest.raises(ValueError, match="3 bits"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_token_file_supports_range_reads(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 96)
    stream = io.BytesIO()
    batches = [
        TokenBatch(pa.array([5, 6]), ids[:35], np.array([0, 0, 35])),
        TokenBatch(pa.array([None], pa.int64()), ids[35:], np.array([0, 61])),
    ]
    assert write_token_file(stream, batches, bits, block_ids=16) == (3, 96)
    assert stream.getvalue().startswith(pack(ids, bits).tobytes())
    token_file = TokenFile(stream)
    assert (
        token_file.doc_ids.to_pylist() == [5, 6, None]
        and (token_file.document(2) == ids[35:]).all()
    )
    for start, stop in [(0, 0), (0, 96), (15, 17), (16, 32), (33, 34), (96, 96)]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        TokenFile(io.BytesIO(stream.getvalue()[:-1]))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(library, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = resolve_tokenizer_path("word_bpe_49k.json").read_text()
    text = EDGE_CASE_TEXTS[5]
    ids, _ = TextEncoder(tokenizer_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, settings, library, tmp_path, rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    target_dir = tmp_path / "token files"
    write_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        str(target_dir),
        end_id=0,
    )
    (target_dir / "tokens-0000000-00000-of-a-lost-executor.bin").write_bytes(
        b"half a file"
    )
    actual = read_tokens(spark, str(target_dir)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, [*library(text), 0]) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, rows),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            str(target_dir),
            end_id=0,
        )


def test_packed_token_digests_query_matches_reference_tokenizer(
    spark, data_dir, library
):
    source_dir = str(data_dir / "sf0.001")
    offset = 0
    expected = []
    for row in read_table(spark, source_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*library(row.text), 0], "<u4")
        expected.append((row.doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_same_rows(packed_token_digests(spark, source_dir).collect(), expected)
