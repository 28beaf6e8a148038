"""Training corpus preparation pipeline, from raw documents to token IDs.

Each stage receives all documents retained by the previous stage. Every stage except the last
preserves the input columns, regardless of their names. Null and blank texts are treated as
duplicates of each other, so at most one is retained. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.llm import bpe, decontamination, exact_copies, near_copies, toxicity
from roamledger.llm.queries import read_table, tokenizer_path
from roamledger.llm.rows import save_and_clean_shuffle
from roamledger.storage.scratch import Scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical or differ only in whitespace."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return near_copies.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether they decode to the original text."""
    texts_df = docs.select("doc_id", "text")
    encoded_df = bpe.encode(
        texts_df, bpe.build_encoder(texts_df, tokenizer_path()), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.expr("decoded = nvl(text, '')").alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = save_and_clean_shuffle(scratch, stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
