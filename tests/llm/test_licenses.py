"""Test the containment join against a brute-force comparison of all blocks and templates."""

import random
import re

import pytest

from roamledger.llm import licenses
from roamledger.llm.license_templates import TEMPLATES
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    has_same_rows,
)


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(25)]

    def random_text(size):
        return " ".join(rng.choices(vocabulary, range(25, 0, -1), k=size))

    templates = [(f"t{size}", random_text(size)) for size in (2, 4, 5, 7, 10)]
    rows = [(n, random_text(rng.randint(0, 70))) for n in range(80)]
    expected = [
        (doc_id, start, label, overlap / len(template_words))
        for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows)
        for start in range(0, max(len(words) - 10, 1), 10)
        for label, template_words in (
            (label, set(tokenize_words(text))) for label, text in templates
        )
        if 100 * (overlap := len(template_words & set(words[start : start + 20])))
        >= percent * len(template_words)
    ]
    actual = licenses.find_matching_blocks(
        make_documents_df(spark, rows), templates, percent
    )
    assert expected
    assert has_same_rows(
        actual.select("row_key.doc_id", *actual.columns[1:]).collect(), expected
    )


def test_scan_handles_phrases_notices_and_edge_case_rows(spark):
    reworded_bsd = dict(TEMPLATES)["bsd"].replace("permitted", "allowed\n").upper()
    cases = {
        "Under the MIT-License; cc by nc, CC_BY_NC": (
            3,
            0,
            7,
            "cc-by-nc,mit",
            "cc-by-nc,mit",
            1.0,
        ),
        "apache license version 2. All rights reserved": (
            *(1, 0, 0, "apache-2"),
            *("all-rights-reserved,apache-2", 1.0),
        ),
        f"{generate_text(1, 30_000)} {reworded_bsd}": (
            0,
            None,
            None,
            "",
            "bsd",
            18 / 19,
        ),
        "cc by ncé, under the mİt license, cc by": (0, None, None, "", "", 0.0),
    }
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(cases),
        (9004, next(iter(cases))),
        (None, next(iter(cases))),
    ]
    no_match = 0, None, None, "", "", 0.0
    actual = licenses.scan(make_documents_df(spark, rows))
    expected = [
        (doc_id, len(tokenize_words(text)), *cases.get(text, no_match))
        for doc_id, text in rows
    ]
    assert has_same_rows(actual.collect(), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(actual))


def test_handles_empty_input(spark):
    assert licenses.scan(make_documents_df(spark, [])).isEmpty()
