"""Tests for the toxicity model on held-out texts. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa

from roamledger.llm import toxicity
from roamledger.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    has_same_rows,
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'x' AS text"
    )


def test_learns_skip_gram_when_no_unigram_is_predictive():
    def make_text(seed):
        gap_word = generate_text(seed, 1)
        filler = generate_text(-seed, 20)
        return (
            f"you {gap_word} grobnik {filler}"
            if seed % 2
            else f"grobnik {filler} you {gap_word}"
        )

    texts = pa.array(map(make_text, range(900)))
    labels = np.arange(900) % 2 == 1
    model = toxicity.fit(texts[:600], labels[:600])
    assert (
        np.mean((toxicity.probabilities(texts[600:], model) >= 0.5) == labels[600:])
        > 0.98
    )
    assert len(model.features) < 200
    scores = toxicity.probabilities(
        pa.array(["you qq", "grobnik", "you qq grobnik"]), model
    )
    assert scores[2] > max(scores[:2]) + 0.3


def test_detects_unseen_insult_variant_by_stem():
    texts = [
        f"{generate_text(n, 20)} grobnik{n}" if n % 2 else generate_text(n, 21)
        for n in range(200)
    ]
    model = toxicity.fit(pa.array(texts), np.arange(200) % 2 == 1)
    scores = toxicity.probabilities(
        pa.array(["GROBNIKEST", "grob", generate_text(-1, 100_000)]), model
    )
    assert (scores >= 0.5).tolist() == [True, False, False]


def test_score_increases_with_term_frequency_until_saturation():
    texts = [
        f"{generate_text(n, 20)} snarf" if n % 2 else generate_text(n, 21)
        for n in range(60)
    ]
    model = toxicity.fit(pa.array(texts), np.arange(60) % 2 == 1)
    repeated_texts = pa.array(
        "snarf " * n for n in (1, 2, toxicity.SATURATING_REPEATS, 1000)
    )
    score_once, score_twice, score_at_cap, score_above_cap = toxicity.probabilities(
        repeated_texts, model
    )
    assert score_once < score_twice < score_at_cap == score_above_cap


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    insults = [
        rng.choice(["Grobnik!", "“snarfle”"]) if n % 5 == 0 else "" for n in range(400)
    ]
    rows = [
        (n, f"{generate_text(n, 15)} {insult} {generate_text(-n, 15)}")
        for n, insult in enumerate(insults)
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, *EDGE_CASE_ROWS, (500, f"{generate_text(500, 500)} GROBNIK snarfle")],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [(0, 0), (None, 1), (9001, 0), (1, None)]
    model = toxicity.train(
        docs_df, make_labels_df(spark, [*labels, *labels, *edge_case_labels])
    )

    scored_rows = toxicity.score(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [
        *range(0, 400, 5),
        500,
    ]
    clean_df = docs_df.filter(
        "(doc_id % 5 = 0 AND doc_id BETWEEN 0 AND 500) IS NOT TRUE"
    )
    assert has_same_rows(
        toxicity.drop_toxic(docs_df, model).collect(), clean_df.collect()
    )


def test_model_trained_without_labels_drops_no_documents(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = toxicity.train(docs_df, make_labels_df(spark, []))
    assert toxicity.drop_toxic(docs_df, model).count() == len(EDGE_CASE_ROWS)
