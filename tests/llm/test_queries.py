"""Validate LLM queries on the sample tables against reference results or held-out folds."""

import hashlib

import duckdb
import pytest
from tokenizers import Tokenizer

from roamledger import plain_sql
from roamledger.llm import queries
from tests.compare import assert_same_rows
from tests.llm.corpus import has_same_rows
from tests.llm.test_secret_scan import find_spans_with_regex


@pytest.fixture(scope="module")
def folder(sample_dir):
    return str(sample_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, "exact_dedup"),
        (queries.ngram_jaccard_join, "ngram_jaccard_join"),
        (queries.lm_scores, "unigram_scores"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(plain_sql.statement(statement)).to_arrow_table()
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


def test_token_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    encoded = [
        (i, tokenizer.encode(text, add_special_tokens=False).ids, text)
        for i, text in texts
    ]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for i, ids, text in encoded
    ]
    assert has_same_rows(queries.bpe_round_trip(spark, folder).collect(), expected)


def test_secret_digests_match_reference_regex(spark, folder, texts):
    def summarize_spans(text):
        spans = find_spans_with_regex(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    actual = queries.secrets(spark, folder).drop("spans").collect()
    assert has_same_rows(
        actual, [(doc_id, *summarize_spans(text)) for doc_id, text in texts]
    )


def test_language_id_accuracy_on_held_out_fold(spark, folder):
    predictions_df = queries.language_id(spark, folder).filter("held_out")
    predictions_df = predictions_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_fold(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    predictions_df = predictions_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.01
