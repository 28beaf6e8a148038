"""Test language identification on held-out texts in three synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roamledger.llm import language
from roamledger.llm.rows import balanced_sample, limit_examples_by_bytes
from roamledger.operators.reshape import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, generate_text

# Two of the languages share most of their syllables, which makes short texts ambiguous.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [*SYLLABLES[3:], "qué", "ñor", "zi"],
    "cc": "ша ру ко ми".split(),
}


def make_samples(seeds, n_words):
    return [
        (generate_text(seed, n_words, LANGUAGES[lang]), lang)
        for seed in seeds
        for lang in LANGUAGES
    ]


def evaluate_model(model, samples):
    texts, labels = zip(*samples)
    predictions = language.predict(pa.array(texts), model)
    correct = np.array(predictions["lang_pred"].to_pylist()) == labels
    return correct, predictions["score"], predictions["accepted"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_samples(range(80), 80), (None, "dd"), ("123", "dd"), ("ka lo", None)]
    docs = create_literal_df(spark, rows * 2, "text string, lang string")
    return language.train(docs.selectExpr("*", "bigint(NULL) AS doc_id", "0 AS label"))


def test_classifies_and_accepts_held_out_texts(model):
    correct, _, accepted = evaluate_model(model, make_samples(range(100, 200), 30))
    assert model.languages == list(LANGUAGES)
    assert correct.mean() > 0.99 and accepted.mean() > 0.95


def test_confidence_is_calibrated_and_ambiguous_texts_are_rejected(model):
    correct, scores, accepted = evaluate_model(model, make_samples(range(100, 700), 1))
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.05)
    assert correct[accepted].mean() > 0.95 > correct.mean()
    assert not evaluate_model(
        model, [("ελληνικά γράμματα που κανείς δεν έμαθε", "el")]
    )[2][0]


def test_handles_edge_case_rows(spark, model):
    mostly_cyrillic = (
        f"{generate_text(1, 500)} {generate_text(2, 20_000, LANGUAGES['cc'])}"
    )
    actual = language.identify_language(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, mostly_cyrillic)]), model
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in LANGUAGES) == has_letter == (0 < row.score <= 1)
        assert row.lang_pred == {1: "cc", 9001: "und", 9005: "aa"}.get(
            row.doc_id, row.lang_pred
        )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumn("lang", F.lit("aa"))
    empty_model = language.train(docs.limit(0))
    assert {
        row.lang_pred for row in language.identify_language(docs, empty_model).collect()
    } == {"und"}
    assert language.identify_language(docs.limit(0), empty_model).isEmpty()


def test_balanced_sample_is_bounded_and_keeps_minority_class(spark):
    df = spark.range(50_000).selectExpr(
        "lpad(string(id), 9) AS text", "id < 20 AS label"
    )
    sample = balanced_sample(df, 200)
    assert dict(sample.groupBy("label").count().collect()) == {True: 20, False: 180}
    assert limit_examples_by_bytes(sample, max_bytes=1000).count() == 100
