"""Byte-level BPE encoding and decoding of a corpus.

The most frequent words in the corpus are encoded once and compiled into a lexicon, a transducer
file that every executor fetches and memory-maps. Tasks look words up in the lexicon and fall back
to the tokenizer's ranked merges on a miss, so the lexicon affects speed but never the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from roamledger.llm.bpe_vocabulary import Vocabulary, group_ids_by_word, read_tokenizer
from roamledger.llm.bpe_words import character_classes, split_words
from roamledger.llm.lexicon import Lexicon, compile_lexicon
from roamledger.llm.rows import save_and_clean_shuffle
from roamledger.llm.tasks import (
    Columns,
    with_task_columns,
    flat_map_texts,
    run_in_single_task,
)
from roamledger.storage.files import Folder
from roamledger.storage.scratch import Scratch, make_temp_path

# Together these limit the size of the lexicon file and of the task that compiles it.
MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_LENGTH = 48

_CANDIDATES_PER_WORD = 40


@dataclass(frozen=True)
class Encoder:
    """Tokenizer state distributed to one Spark application; see :func:`build_encoder`."""

    tokenizer: Broadcast
    classes: Broadcast
    lexicon_file: str


def build_encoder(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = MAX_LEXICON_WORDS
) -> Encoder:
    """Build a lexicon of the most frequent words in ``docs`` and distribute it to the executors.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that must be readable on the driver. Frequency
    ties are broken by word sort order, and an empty DataFrame produces an empty lexicon.
    """
    spark = docs.sparkSession
    config = read_tokenizer(tokenizer_path)
    tokenizer, char_classes = map(
        spark.sparkContext.broadcast, (config, character_classes())
    )
    special_tokens = config["specials"]

    def count_words(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in batches:
            words = split_words(texts, char_classes.value, special_tokens)
            yield {"word": words.distinct, "count": words.counts()}

    word_counts = flat_map_texts(docs, count_words, "word binary, count long")
    word_counts = word_counts.filter(F.length("word") <= MAX_LEXICON_WORD_LENGTH)
    with Scratch(spark) as scratch:
        top_words = _get_most_frequent_words(word_counts, lexicon_words, scratch)
        lexicon = run_in_single_task(
            top_words,
            lambda table: _build_lexicon_bytes(table["word"], tokenizer.value),
        )
    return Encoder(tokenizer, char_classes, _distribute_file(spark, lexicon))


def encode(docs: DataFrame, encoder: Encoder, with_decoded: bool = False) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, optionally adding the ``decoded`` text.

    Existing columns with these names are replaced. No special tokens are added, but any that appear
    literally in a text are mapped to their ids. Null and empty texts produce no ids, and duplicate
    rows are preserved.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        vocabulary = Vocabulary(**encoder.tokenizer.value)
        lexicon = Lexicon.open(SparkFiles.get(encoder.lexicon_file))
        for texts in batches:
            ids, offsets = encode_texts(
                texts, vocabulary, lexicon, encoder.classes.value
            )
            decoded = vocabulary.decode(ids, offsets) if with_decoded else None
            yield {"ids": to_list_array(ids, offsets), "decoded": decoded}

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_task_columns(docs, encode_batches, schema)


def decode(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        vocabulary = Vocabulary(**encoder.tokenizer.value)
        for id_lists in batches:
            offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
            yield {
                "decoded": vocabulary.decode(
                    id_lists.flatten().fill_null(-1).to_numpy(), offsets
                )
            }

    return with_task_columns(
        df, decode_batches, "decoded string", F.coalesce("ids", F.array())
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets for in-memory texts, encoding each distinct word only once."""
    words = split_words(texts, char_classes, vocabulary.specials)
    in_lexicon, word_indices, ids = lexicon.translate(words.distinct)
    miss_indices, miss_ids = vocabulary.merge(words.distinct.filter(~in_lexicon))
    word_indices = np.concatenate(
        [word_indices, np.flatnonzero(~in_lexicon)[miss_indices]]
    )
    ids, offsets = group_ids_by_word(
        word_indices, np.concatenate([ids, miss_ids]).astype(np.int32), len(in_lexicon)
    )
    lengths = np.diff(offsets).take(words.codes)
    return (
        ids.take(concat_ranges(offsets.take(words.codes), lengths)),
        lengths_to_offsets(lengths)[words.offsets],
    )


def _get_most_frequent_words(
    word_counts: DataFrame, limit: int, scratch: Scratch
) -> DataFrame:
    """Return up to ``limit`` top words, filtering out rare ones to keep the ranking task small."""
    totals = save_and_clean_shuffle(
        scratch, word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    threshold = (totals.agg(F.sum("count")).first()[0] or 0) // (
        _CANDIDATES_PER_WORD * limit + 1
    )
    return (
        totals.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
    )


def _build_lexicon_bytes(words: pa.ChunkedArray, config: dict) -> bytes:
    """Compile and serialize a lexicon of the given words and the special tokens."""
    ids = to_list_array(
        *group_ids_by_word(
            *Vocabulary(**config).merge(words.combine_chunks()), len(words)
        )
    )
    entries = dict(zip(words.to_pylist(), ids.to_pylist()))
    entries |= {token: [token_id] for token, token_id in config["specials"].items()}
    return compile_lexicon(entries).tobytes()


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to shared storage for current and future executors, and return its name."""
    folder = Folder(spark, make_temp_path(spark, "lexicon"))
    name = f"{uuid4().hex}.lexicon"
    folder.create(name, content)
    spark.sparkContext.addFile(
        f"{folder.file_system.makeQualified(folder.hadoop_path)}/{name}"
    )
    return name
