"""Queries that run each operator on a full corpus table and summarize the output as auditable counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanemark.llm.chat import (
    format_chats,
    concat_ordered,
    extract_loss_text,
    parse_turns,
)
from lanemark.llm.decontamination import find_contamination
from lanemark.llm.jaccard import jaccard_components
from lanemark.llm.language import fit_language_model, identify_languages
from lanemark.llm.likelihood import Lattice, score_documents
from lanemark.llm.pieces import encode_pieces
from lanemark.llm.repeats import deduplicate_substrings
from lanemark.llm.search import quantize, top_k
from lanemark.llm.secret_scan import RULES, scan_secrets
from lanemark.llm.tasks import resolve_tokenizer_path
from lanemark.llm.token_files import read_tokens, write_tokens
from lanemark.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _read_documents(
    spark: SparkSession, corpus_dir: str, *extra_cols: Column | str
) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` deterministic ``doc_id`` hash buckets as held out. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = _read_documents(spark, corpus_dir, "lang", _is_held_out(4))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "n_words"
    )


def repeated_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that also occur in an earlier document."""
    return deduplicate_substrings(_read_documents(spark, corpus_dir), 50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 quantized embeddings by inner product for each vector whose id is divisible by 20."""
    vectors_df = quantize(read_table(spark, corpus_dir, "embeddings"), 64)
    return top_k(vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, 20)


def document_likelihoods(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with the subword lattice and the word baseline, holding out a seventh from training."""
    lattice = Lattice.from_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return score_documents(_read_documents(spark, corpus_dir, _is_held_out(7)), lattice)


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Return counts and digests of each conversation's turns and loss-mask text, parsed from its formatted parts."""
    formatted = F.col("formatted")
    is_whole = F.col("is_whole")

    def compute_digest(text: Column) -> Column:
        """Hash ``text`` per conversation. Only the text of multi-part conversations is shuffled again."""
        concatenated = concat_ordered(F.when(~is_whole, text), F.col("part"))
        return F.coalesce(
            F.max(F.when(is_whole, F.sha2(text, 256))), F.sha2(concatenated, 256)
        )

    parts_df = format_chats(turns_df).withColumn("turns", parse_turns(formatted))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = parts_df.withColumns(
        {
            "lines": F.array_join(lines, ""),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    return parts_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest(F.col("lines")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        compute_digest(F.col("loss")).alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )


def contaminated_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return documents that contain a verbatim or edited benchmark item, with the matched item and its alignment."""
    return find_contamination(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def packed_token_digests(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them back to get each document's offset and checksum."""
    target_dir = target_dir or new_scratch_path(spark, "tokens")
    write_tokens(
        _read_documents(spark, corpus_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        target_dir,
        end_id=0,
    )
    tokens_df = read_tokens(spark, target_dir, raw=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shingle_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component and degree, using a 90% Jaccard threshold on three-word shingles."""
    return jaccard_components(_read_documents(spark, corpus_dir), words=3, percent=90)


def piece_round_trips(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(
        _read_documents(spark, corpus_dir), model_path, raw=True, round_trip=True
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus the spans of secrets in any layer."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["encodings"]) == 0
    )
    return scan_secrets(_read_documents(spark, corpus_dir), whole_matches=True).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
