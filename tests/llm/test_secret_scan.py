"""Validate secret patterns against Python regexes and the Markov models on held-out strings.

All keys and passwords are synthetic test data.
"""

import random
import re
import string

import pytest

from roamledger.llm import secret_scan
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    has_same_rows,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_spans_with_regex(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def models(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS[:8], *((n, generate_text(n, 200)) for n in range(100))]
    )
    return secret_scan.train(secret_scan.build_corpus_samples(docs_df))


def test_pattern_spans_use_character_offsets(spark, models):
    fragments = [
        "Token",
        "api_KEY",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "abc",
        "0f" * 6,
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, "Q7" * 4], k=rng.randint(0, 60)))
        for _ in range(400)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "token=token: abcdefg", f"é{'ab' * 12} " * 3000]),
    ]
    result_df = secret_scan.scan(make_documents_df(spark, rows), models)
    pattern_spans = [
        (i, [tuple(s) for s in spans if s.kind != "random"])
        for i, spans in result_df.collect()
    ]
    assert has_same_rows(
        pattern_spans, [(doc_id, find_spans_with_regex(text)) for doc_id, text in rows]
    )
    assert {kind for _, spans in pattern_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_distinguishes_held_out_keys_from_identifiers(spark, models):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(200)
    ]
    identifiers = [
        generate_text(-n, 6).title().replace(" ", rng.choice(["", "_"]))
        for n in range(200)
    ]
    rows = list(
        enumerate(f"é {token}." for token in [*keys, *identifiers, f"secret={keys[0]}"])
    )
    spans_by_doc = dict(
        secret_scan.scan(make_documents_df(spark, rows), models).collect()
    )
    assert sum(spans_by_doc[n] == [("random", 2, 26)] for n in range(200)) >= 196
    assert sum(bool(spans_by_doc[n]) for n in range(200, 400)) <= 4
    assert spans_by_doc[400] == [("assign", len("é "), len(rows[400][1]))]


def test_models_trained_on_empty_input_detect_nothing(spark):
    empty_df = make_documents_df(spark, [])
    models = secret_scan.train(secret_scan.build_corpus_samples(empty_df))
    assert secret_scan.scan(empty_df, models).isEmpty()
    secret_df = make_documents_df(spark, [(1, "q8Zr2LmX0vT5yKd7Wn3B")])
    assert secret_scan.scan(secret_df, models).collect() == [(1, [])]
