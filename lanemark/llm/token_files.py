"""Read and write a tokenized corpus as bit-packed files sorted by ``doc_id`` and listed in a Parquet manifest.

Every task attempt writes uniquely named files, and Spark commits the manifest rows of only one attempt. A lost
executor can therefore leave orphaned files behind, but the manifest never references them.
"""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from lanemark.llm.arrays import flatten_bytes, lengths_to_offsets
from lanemark.llm.bit_packing import (
    TokenBatch,
    TokenFile,
    bits_per_token,
    write_token_file,
)
from lanemark.llm.tasks import (
    arrow_schema,
    doc_id,
    prepare_session,
    iter_slices,
    sanitize_text,
    to_batch,
)
from lanemark.llm.words import (
    TokenCache,
    EncodedWords,
    lookup_byte_pairs,
    build_token_id_array,
    get_token_id_type,
)
from lanemark.operators.sequences import SLICE_COLUMN, add_window_columns
from lanemark.sources.files import Folder
from lanemark.sources.scratch import workspace

_MANIFEST_SCHEMA = "task long, number long, file string, n_docs long, n_tokens long"
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes whole texts with a tokenizer from the ``tokenizers`` library, without adding special tokens.

    A plain byte-level tokenizer always starts a new token at a space or line feed that follows a non-whitespace
    character, and at punctuation that follows a letter. Texts are split at these boundaries so that each distinct
    word is tokenized once. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = list(self._tokenizer.get_added_tokens_decoder().values())
        self._cache = (
            TokenCache(self._encode_words)
            if self._is_plain_byte_level(added_tokens)
            else None
        )
        # Lookup table of the byte pairs that form a word boundary. Added tokens must never be split.
        punctuation = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[ord("!") :, list(b" \n")] = True
        self._cuts[
            np.ix_(list(map(ord, string.ascii_letters)), list(map(ord, punctuation)))
        ] = True

    def _is_plain_byte_level(self, added_tokens: Sequence[AddedToken]) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = (
            json.loads(pre_tokenizer.__getstate__())
            if pre_tokenizer is not None
            else {}
        )
        return (
            settings.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and self._tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                character.isspace()
                for token in added_tokens
                for character in token.content
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        if self._cache is None:
            rows = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.array(
                [token for row in rows for token in row], np.int32
            ), lengths_to_offsets(list(map(len, rows)))
        data, offsets = flatten_bytes(texts)
        is_word_start = lookup_byte_pairs(self._cuts, data)
        # Avoid splitting after non-ASCII whitespace, whose second-to-last UTF-8 byte is always one of these values.
        penultimate_indices = np.flatnonzero(is_word_start[2:] & (data[1:-1] >= 0x80))
        is_word_start[penultimate_indices + 2] = ~np.isin(
            data[penultimate_indices], [0x80, 0x81, 0x9A, 0xA0, 0xC2]
        )
        return self._cache.ids(EncodedWords.cut(data, offsets, is_word_start))

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        encoded = []
        for chunk_start in range(0, len(words), _WORDS_PER_CALL):
            chunk = [
                word.decode()
                for word in words[chunk_start : chunk_start + _WORDS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(chunk) + 1)
            )
            encoded += [
                ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            ]
        return encoded


# Python workers are reused, so caching the encoder preserves its token cache across tasks.
@lru_cache(1)
def _get_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    target_dir: str,
    *,
    end_id: int,
    ids_per_file: int = 1 << 26,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, write the ids in ``doc_id`` order and return the manifest.

    Each id takes the fewest bits that the vocabulary allows. ``target_dir`` must not exist yet, and must be on a file
    system that Spark and Arrow can access from every executor. The manifest lists each ``file``, its ``n_docs`` and
    ``n_tokens``, and ``start``, its token offset in the corpus. A file rolls over after the first batch that takes it
    past ``ids_per_file``.

    A null or empty text yields only the end id. Rows with a null ``doc_id`` sort last. Rows with a duplicate ``doc_id``
    are all written, in an order that depends only on their texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, target_dir)
    if folder.exists("."):
        raise FileExistsError(target_dir)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = bits_per_token(
        max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
    )
    uri = folder.uri
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, TokenBatch]]:
        ids_written = 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            ids, offsets = _get_encoder(definition).encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield ids_written // ids_per_file, TokenBatch(
                pa.concat_arrays([chunk["doc_id"]]), ids, offsets
            )
            ids_written += len(ids)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        for file_index, group in groupby(
            encode_batches(batches), key=lambda pair: pair[0]
        ):
            file_name = (
                f"tokens-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.bin"
            )
            with fs.open_output_stream(
                f"{path}/{file_name}", buffer_size=1 << 20
            ) as stream:
                counts = write_token_file(
                    stream, (token_batch for _, token_batch in group), bit_width
                )
            yield pa.record_batch(
                [[value] for value in (partition_id, file_index, file_name, *counts)],
                schema=schema,
            )

    prepare_session(spark)
    order_by = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), sanitize_text())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by, "text")
    )
    with workspace(spark) as scratch:
        manifest = scratch.store(
            sorted_docs.mapInArrow(write_files, _MANIFEST_SCHEMA)
        ).withColumn(SLICE_COLUMN, F.expr("task div 1024"))
        manifest = add_window_columns(
            manifest, [], ["task", "number"], running={"end": "n_tokens"}
        )
        start = (F.col("end") - F.col("n_tokens")).alias("start")
        manifest.select("file", "n_docs", "n_tokens", start).write.parquet(
            f"{target_dir}/manifest"
        )
    return spark.read.parquet(f"{target_dir}/manifest")


def read_tokens(
    spark: SparkSession, source_dir: str, *, raw: bool = False
) -> DataFrame:
    """Read the output of :func:`write_tokens` as one row per document.

    The columns are ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``.
    With ``raw`` the ids are one binary value of little-endian 32-bit integers instead of an array.
    """
    ddl = f"doc_id long, start long, n_tokens long, ids {get_token_id_type(raw)}"
    uri = Folder(spark, source_dir).uri
    schema = arrow_schema(ddl)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            start = entry["start"]
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                for doc_ids, ids, offsets in TokenFile(stream).batches():
                    spans = {
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield to_batch(
                        {
                            "doc_id": doc_ids,
                            **spans,
                            "ids": build_token_id_array(ids, offsets, raw),
                        },
                        schema,
                    )
                    start += len(ids)

    prepare_session(spark)
    manifest = spark.read.parquet(f"{source_dir}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "start").mapInArrow(
        read_files, ddl
    )
