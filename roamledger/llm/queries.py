"""Each operator applied to a whole table of a folder, with its production parameters.

The learned ones hold out a fixed fold of the documents, so that their results show how well they
do on text that they have not seen.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm import (
    bpe,
    decontamination,
    exact_copies,
    language,
    licenses,
    lm_scoring,
    near_copies,
    secret_scan,
    toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(n_folds: int, fold: int) -> Column:
    """Whether a document is in one of some folds. A document without an id is in none."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan(read_table(spark, sf_dir, "documents"))


def lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log10 probability under a suffix tree of six sevenths of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    unseen = held_out(7, 2)
    model = lm_scoring.train(docs.filter(~unseen))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        unseen.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's likeliest language, and whether the model is sure enough of it."""
    docs = read_table(spark, sf_dir, "documents")
    unseen = held_out(4, 2)
    identified = language.identify_language(docs, language.train(docs.filter(~unseen)))
    return identified.select(
        "doc_id", unseen.alias("held_out"), "lang_pred", "score", "accepted"
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's secrets: counts and a digest of those that patterns find, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = secret_scan.scan(
        docs, secret_scan.train(secret_scan.build_corpus_samples(docs))
    )
    by_pattern = [
        kind for kind in secret_scan.PATTERNS if kind != secret_scan.RANDOM_KIND
    ]
    counts = {
        f"n_{k}": f"bigint(size(filter(spans, s -> s.kind = '{k}')))"
        for k in by_pattern
    }
    listed = (
        "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    )
    base = listed.format(f"filter(spans, s -> s.kind != '{secret_scan.RANDOM_KIND}')")
    return found.select(
        "doc_id",
        *aliased_columns(
            **counts, base_sha256=f"sha2({base}, 256)", spans=listed.format("spans")
        ),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document quotes the benchmark, and which item most closely."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(docs, benchmark)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity by a model of four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    unseen = held_out(5, 0)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").filter(~unseen))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", unseen.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded again."""
    docs = read_table(spark, sf_dir, "documents")
    encoded = bpe.encode(
        docs, bpe.build_encoder(docs, tokenizer_path()), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    found = near_copies.find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of copies, the row that stays, and a digest of the compared text."""
    digest = F.sha2(exact_copies.text_without_whitespace(), 256)
    copies = exact_copies.find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), text_sha256=digest
    )
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
