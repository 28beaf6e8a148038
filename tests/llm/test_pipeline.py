"""End-to-end pipeline tests on a synthetic corpus with cases injected for each stage."""

import pytest

import corpus_pipeline
from roamledger.operators.reshape import create_literal_df
from roamledger.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

BENCHMARK_ITEM = generate_text(1000, 40)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(10, 110)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} grobnik {generate_text(-n, 30)}")
    for n in range(200, 240)
]
PLANTED_DOCS = [
    (300, CLEAN_DOCS[0][1].replace(" ", "")),
    (301, f"{CLEAN_DOCS[1][1]} more"),
    (302, f"{generate_text(302, 80)} {BENCHMARK_ITEM.upper()}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n >= 200)) for n, _ in CLEAN_DOCS + TOXIC_DOCS[:30]]
    labels = create_literal_df(spark, labels, "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = make_documents_df(
        spark, [*CLEAN_DOCS, *TOXIC_DOCS, *PLANTED_DOCS, *EDGE_CASE_ROWS]
    )
    dropped_ids_by_stage = [set(range(200, 240)), {300, 9001, 9002}, {301}, {302}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, filtered_df)
        )
        assert input_ids - output_ids == expected
        docs_df = filtered_df
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert len(encoded_rows) == len(CLEAN_DOCS) + len(EDGE_CASE_ROWS) - 4
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in encoded_rows)


def test_pipeline_handles_empty_input(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, folder)
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens", "round_trips"]
    assert encoded_df.isEmpty()
