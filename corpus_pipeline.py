"""Training corpus pipeline: language filtering, deduplication, decontamination, secret redaction and tokenization.

Every stage takes a SparkSession, the output of the previous stage, and the corpus directory. All but the last
preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanemark.llm.decontamination import drop_contaminated
from lanemark.llm.jaccard import drop_near_duplicates
from lanemark.llm.language import fit_language_model, identify_languages
from lanemark.llm.pieces import encode_pieces
from lanemark.llm.queries import PIECE_MODEL, read_table
from lanemark.llm.secret_scan import redact_secrets
from lanemark.llm.tasks import sanitize_text, resolve_tokenizer_path
from lanemark.sources.scratch import materialize

# Just below 0.5 so that documents mixing two known languages are kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages labelled in the corpus.

    Documents do not need their own label. If the corpus has no labels, every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    scored = identify_languages(
        docs.select("text", F.struct("*").alias("document")), model
    )
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else F.col("n_words") > 0
    )
    return scored.filter(is_accepted).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate cluster.

    Documents are linked at a Jaccard similarity of 80% on five-word shingles. Exact duplicate rows are removed too.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited copy of an item in the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials and recompute ``n_chars``. Rows without secrets are unchanged."""
    redacted = redact_secrets(docs.select("text", F.struct("*").alias("document")))
    document, text = F.col("document"), F.col("text")
    n_chars = F.when(text != document["text"], F.length(text)).otherwise(
        document["n_chars"]
    )
    return redacted.select(
        document.withField("text", text).withField("n_chars", n_chars).alias("new")
    ).select("new.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` with BOS and EOS, and flag whether the round trip is lossless.

    Null text is treated as an empty string.
    """
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids",
        (F.col("decoded") == sanitize_text()).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
