"""Synthetic test documents and related helpers."""

import random

from roamledger.operators.reshape import create_literal_df

SYLLABLES = "ka lo mi ne su ta ri vo pe du an el".split()

# Names that collide with the operators' own columns, plus some that need quoting.
CLASHING_COLUMNS = (
    """score predicted ids decoded kept row_key serial name block words spans label
    set_id count identity edits lang_pred document a.b c`d""".split()
)


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate deterministic text of ``n_words`` synthetic words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


# Null and duplicate IDs; null, empty and very long texts; duplicate rows; unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, None),
    (None, generate_text(-1, 30)),
    (9004, generate_text(-2, 30)),
    (9004, generate_text(-2, 30)),
    (9004, generate_text(-3, 30)),
    (9005, generate_text(-4, 40_000)),
    (9006, "x" * 20_000),
    (9007, "Ünï çode 漢字 😀 \x00 İ K"),
    (-(2**63), "12 34 !?"),
]


def make_documents_df(spark, rows):
    """Build a two-partition DataFrame of (doc_id, text) with extra columns to test name collisions."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(2)
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS
    )
    return docs.selectExpr("*", *extra_columns)


def has_same_rows(actual, expected):
    """Return whether two collections hold the same rows, including duplicates, in any order."""
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )


def split_on_whitespace(text):
    return (text or "").encode().lower().split()


def apply_random_edits(rng, items, n_edits, alphabet):
    """Return ``items`` as a new list with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randint(0, len(items)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[position : position + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return items
