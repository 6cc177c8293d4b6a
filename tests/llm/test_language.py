from math import log10

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanemark.llm.language import fit_language_model, identify_languages
from lanemark.llm.queries import language_predictions, read_table
from tests.builders import create_df
from tests.llm.corpora import documents, make_edge_case_rows, generate_words

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, "Abab abab, abab: mine!", "aa"),
        (2, "xyxy mine mine MINE", "xx"),
        (3, "qqq", None),
        (4, None, "zz"),
    ]
    return fit_language_model(documents(spark, rows, LABELLED_SCHEMA))


def predict(model, text):
    predictions = model.predict(pa.array([text]))
    return predictions["lang_pred"][0].as_py(), pytest.approx(predictions["score"][0])


def test_known_word_is_scored_by_per_language_frequency(model):
    assert model.languages == ("aa", "xx")
    assert predict(model, "mine") == ("xx", 0.75)


def test_unknown_word_backs_off_to_longest_known_ngrams(model):
    # Only the 5-gram " abab" is scored, even though most of the letters belong to the other language.
    assert predict(model, "ababxxyyxxyy") == ("aa", 1 / (1 + 10 ** -(7 + log10(3 / 8))))
    # The longest known n-gram is the unigram "y".
    assert predict(model, "qyq")[0] == "xx"


def test_ties_resolve_to_first_language_and_unknown_scripts_score_zero(model):
    assert predict(model, "Привет") == ("aa", 0)
    assert predict(model, "abab Привет") == ("aa", pytest.approx(0.5, abs=1e-4))


def test_handles_edge_case_rows_and_preserves_columns(spark, model):
    rows = [*make_edge_case_rows(), (60, "12 + 34 = 46 \N{COMBINING ACUTE ACCENT}")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and row.block == "extra"


def test_empty_model_predicts_undetermined(spark):
    empty_docs = documents(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    assert identify_languages(
        create_df(spark, "text string", [("words",)]), model
    ).collect() == [("words", "und", 0, 1)]


def test_fit_respects_sample_and_model_size_limits(spark):
    rows = [
        (doc_id, " ".join([word] * (doc_id + 1)), "aa")
        for doc_id, word in enumerate(generate_words(1, 40))
    ]
    docs = create_df(spark, LABELLED_SCHEMA, rows)
    assert len(fit_language_model(docs, docs_per_language=5).tables[0].features) == 5
    assert (
        0
        < sum(
            len(table.features)
            for table in fit_language_model(docs, max_entries=60).tables.values()
        )
        <= 60
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    predictions = language_predictions(spark, source_dir).join(
        read_table(spark, source_dir, "documents"), "doc_id"
    )
    n_held_out, accuracy = (
        predictions.filter("held_out")
        .agg(F.count("*"), F.avg(F.expr("int(lang = lang_pred)")))
        .first()
    )
    assert n_held_out > 200 and accuracy > 0.97
