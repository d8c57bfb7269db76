"""Tests for language identification: accuracy on held-out documents and rejection of unknown languages."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventlake.llm import jobs, language
from eventlake.llm.language import filter_known_languages, fit_language_model
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def generate_random_text(alphabet, seed, num_words=200):
    """Generate random five-character words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.predict(col("text")).alias("guess")
    )
    return [row.guess for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(jobs.read_table(spark, sample_dir, "documents"))


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    result = jobs.document_languages(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in held_out]) <= 0.01


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark, model):
    unknown_texts = [
        generate_random_text("абвгдежзиклмнопрст", 0),
        generate_random_text("日本語の文字列です", 1),
        generate_random_text("bcdfgjkpqvwxz", 2),
    ]
    assert all(
        prediction.rejected and prediction.lang != "und"
        for prediction in predict_languages(spark, model, unknown_texts)
    )
    assert {
        prediction[:3]
        for prediction in predict_languages(spark, model, [None, "", " 12 !? 🙂"])
    } == {("und", 0.0, True)}


def test_vectorization_is_independent_of_chunk_size(model, monkeypatch):
    text = "  Several words,   ünd more... 12 "
    expected = model.vectoriser.sparse(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 2)
    assert np.array_equal(model.vectoriser.sparse(text), expected)


def test_filter_returns_known_language_rows_unchanged(spark, model, sample_documents):
    valid_rows = [(None, sample_documents[0]["text"])] * 2 + [
        (1, sample_documents[1]["text"] * 300)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (2, None), (3, generate_random_text("жзщ", 0))])
    )
    assert_same_rows(
        filter_known_languages(docs, model),
        with_conflicting_columns(documents(spark, valid_rows)),
    )


def test_multi_script_language_has_a_centroid_per_script(spark, as_if_large):
    scripts = [("abcde", "two"), ("абвгд", "two"), ("vwxyz", "one")]
    rows = [
        (n, generate_random_text(scripts[n % 3][0], n), scripts[n % 3][1])
        for n in range(300)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (None, None, "none"),
        (7, "123", "none"),
    ]
    model = fit_language_model(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_DOCUMENT_SCHEMA)),
        sample_per_language=80,
    )
    assert set(model.languages) == {"one", "two"}
    predictions = predict_languages(
        spark, model, [generate_random_text(alphabet, -1) for alphabet, _ in scripts]
    )
    assert [prediction.lang for prediction in predictions] == ["two", "two", "one"]
    assert min(prediction.score for prediction in predictions) > 0.9


def test_empty_model_rejects_only_non_alphabetic_texts(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_DOCUMENT_SCHEMA))
    assert [
        prediction[:3] for prediction in predict_languages(spark, model, ["word", "1"])
    ] == [("und", 0, False), ("und", 0, True)]
