"""Tests for language identification. The languages in the inline test data are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tablewright.llm.documents import read_table
from tablewright.llm.language_id import fit_language_model
from tablewright.llm.queries import document_languages
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_pandas,
    write_documents,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": "ba de ki lo mu",
    "bb": "sch ung ei tz ö",
    "cc": "漢 字 日 本 語",
}


@pytest.fixture(scope="module")
def examples(frame):
    rows = [
        (n, generate_text(n, 30, syllables), lang, None)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(40)
    ]
    return frame(
        DOCUMENTS_SCHEMA,
        [*rows, (1, "123", "digits", None), (2, "unlabelled", None, None)],
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    result = document_languages(spark, larger_sample_dir)
    predictions = result.toPandas().merge(read_pandas(larger_sample_dir, "documents"))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97

    is_held_out = col("doc_id").isin(predictions.doc_id[predictions.held_out].tolist())
    docs = read_table(spark, larger_sample_dir, "documents")
    mislabeled_df = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    assert_rows_equal(
        document_languages(spark, write_documents(mislabeled_df, tmp_path)),
        collect_sorted_rows(result),
    )


def test_prediction_uses_full_text(frame, examples, vocabulary):
    model = fit_language_model(examples, vocabulary, examples_per_language=20)
    assert model.languages == list(SYLLABLES_BY_LANGUAGE)
    mixed_text = (
        generate_text(1, 5000, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + generate_text(2, 15_000, SYLLABLES_BY_LANGUAGE["bb"])
    )
    texts = {"aa": "BADEKI, MULO!", "bb": mixed_text, "cc": "日本語漢字" * 300}
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(n, text, "xx", None) for n, text in enumerate(texts.values())],
    )
    assert_rows_equal(model.identify(docs).drop("score"), enumerate(texts))


def test_log_likelihood_increases_with_each_iteration(examples, vocabulary):
    texts = pa.array([row.text for row in examples.where("lang = 'aa'").collect()])
    models = [
        fit_language_model(examples, vocabulary, iterations=count) for count in range(3)
    ]
    assert (
        np.diff([model.log_likelihoods(texts)[:, 0].sum() for model in models]) > 0
    ).all()
    assert np.allclose(np.exp(models[-1].log_probabilities).sum(axis=0), 1)


def test_breaks_language_ties_alphabetically(frame, vocabulary):
    docs = frame(DOCUMENTS_SCHEMA, [(1, "same", lang, None) for lang in "jihgfedcba"])
    predictions = fit_language_model(docs, vocabulary).identify(docs)
    assert_rows_equal(predictions, [(1, "a", 0.1)] * 10)


def test_handles_edge_case_documents(odd_docs, vocabulary):
    rows = fit_language_model(odd_docs, vocabulary).identify(odd_docs).collect()
    for row, (doc_id, text, *_) in zip(rows, EDGE_CASE_DOCUMENTS, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id
        assert row.language in (("aa", "bb") if has_letter else ("und",))
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0


def test_predicts_undetermined_without_training_data(no_docs, odd_docs, vocabulary):
    model = fit_language_model(no_docs, vocabulary)
    assert model.identify(no_docs).collect() == []
    assert_rows_equal(
        model.identify(odd_docs).drop("doc_id").distinct(), [("und", 0.0)]
    )
