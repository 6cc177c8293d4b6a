import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lanemark.llm.queries import PIECE_MODEL
from lanemark.llm.tasks import resolve_tokenizer_path
from lanemark.sources.scratch import materialize
from tests.builders import create_df
from tests.llm.corpora import documents, generate_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, words=80, letters="ghijklm"):
    return " ".join(generate_words(seed, words, letters))


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, "item_id long, text string", [(1, text(9, 30))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_applies_and_preserves_clean_documents(spark, folder):
    # The password is a fake test value.
    rows = [
        (1, text(1, 20_000), "aa"),
        (2, text(2, letters="rstuvw"), "bb"),
        (3, text(3), None),
        (None, text(4), "aa"),
        (10, None, "aa"),
        (11, "", "aa"),
        (12, "Совсем другое письмо", None),
        (3, text(3), None),
        (20, f"{text(3)} more", "aa"),
        (30, f"{text(5)} {text(9, 30)}", "aa"),
        (40, f"{text(6)} password=madeupmadeup", "aa"),
    ]
    docs_df = documents(spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs_df.select("doc_id").orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 3, 20, 30, 40],
        [None, 1, 2, 3, 30, 40],
        [None, 1, 2, 3, 40],
        [None, 1, 2, 3, 40],
    ]

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    tokenized_rows = corpus_pipeline.tokenize(spark, docs_df, folder).collect()
    expected = {doc_id: content for doc_id, content, _ in rows[:4]} | {
        40: f"{text(6)} password=[SECRET]"
    }
    assert {
        row.doc_id: tokenizer.decode(row.ids)
        for row in tokenized_rows
        if row.is_lossless
    } == expected
    assert {row.doc_id: row.n_chars for row in docs_df.collect() if row.n_chars} == {
        40: len(expected[40])
    }


def test_unlabeled_corpus_keeps_all_documents_with_letters(spark, folder):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "words", None, None, None), (2, "123", None, None, None)],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, folder
        ).collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, folder):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
