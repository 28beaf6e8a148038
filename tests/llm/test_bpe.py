"""Test BPE encoding against the tokenizers library, and the lexicon transducer against a dict."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roamledger.llm import bpe
from roamledger.llm.arrays import to_list_array
from roamledger.llm.bpe_vocabulary import Vocabulary, group_ids_by_word, read_tokenizer
from roamledger.llm.bpe_words import character_classes
from roamledger.llm.lexicon import Lexicon, compile_lexicon
from roamledger.llm.queries import tokenizer_path
from roamledger.operators.reshape import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, has_same_rows

EDGE_CASE_FRAGMENTS = [
    *"'''   \n\t\x1c\x85 　stdmS1½!é漢😀",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encode():
    vocabulary = Vocabulary(**read_tokenizer(tokenizer_path()))
    char_classes = character_classes()
    lexicon = Lexicon(
        compile_lexicon({b"<|endoftext|>": [50256], b"'s": [338], b" ": [220]})
    )
    return lambda texts: to_list_array(
        *bpe.encode_texts(pa.array(texts), vocabulary, lexicon, char_classes)
    ).to_pylist()


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encodes_contractions_whitespace_special_tokens_and_long_words(encode, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    texts += [
        "a" * 999,
        " " * 300,
        "".join(rng.choices("etaoin", k=5000)),
        "<|endof",
        "text|>",
    ]
    assert encode(texts) == encode_with_reference(library, texts)


def test_character_classes_match_reference_tokenizer(encode, library):
    char_classes = character_classes()
    boundaries = np.flatnonzero(np.diff(char_classes))
    code_points = {*boundaries, *(boundaries + 1), *range(0, sys.maxunicode, 97)} - set(
        range(0xD800, 0xE000)
    )
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)}'s"
        for code_point in sorted(code_points)
    ]
    assert encode(texts) == encode_with_reference(library, texts)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab\0", max_size=5), st.lists(st.integers(0, 2), max_size=3)
    )
)
def test_transducer_lookup_matches_dict(entries):
    words = [
        *entries,
        *(word + "a" for word in entries),
        *(word[1:] for word in entries),
        "c",
    ]
    lexicon = Lexicon(
        compile_lexicon({word.encode(): ids for word, ids in entries.items()})
    )
    is_known, word_indices, ids = lexicon.translate(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    ids_by_word = to_list_array(
        *group_ids_by_word(word_indices, ids, len(words))
    ).to_pylist()
    assert ids_by_word == [entries.get(word, []) for word in words]


def test_memory_mapped_lexicon_shares_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ing": 4, b"ed": 5}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    compile_lexicon(entries).tofile(tmp_path / "lexicon")
    arc_labels = [*"wt", *"alk", *"jump", *"ing", *"ed", "end of word"]
    assert Lexicon.open(tmp_path / "lexicon").n_arcs == len(arc_labels)


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "words.json").write_text('{"model": {"type": "WordPiece"}}')
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_tokenizer(tmp_path / "words.json")


def test_edge_case_rows_round_trip_with_small_lexicon(spark, library):
    rows = [*EDGE_CASE_ROWS, (1, "Hello<|endoftext|> it's me")]
    docs = make_documents_df(spark, rows)
    encoder = bpe.build_encoder(docs, tokenizer_path(), lexicon_words=50)
    actual = bpe.decode(bpe.encode(docs, encoder), encoder)
    actual = actual.select("doc_id", "ids", "decoded", "name")
    expected_ids = encode_with_reference(library, [text or "" for _, text in rows])
    expected = [
        (doc_id, ids, text or "", "extra")
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert has_same_rows(actual.collect(), expected)

    malformed_ids = [[127], [15496, 99_999, 127, 50256], []]
    ids_df = create_literal_df(
        spark, zip([*malformed_ids, None, [None]]), "ids array<int>"
    )
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in malformed_ids
    ]
    assert [row.decoded for row in bpe.decode(ids_df, encoder).collect()] == [
        *expected_texts,
        "",
        "",
    ]
