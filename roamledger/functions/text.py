"""Cleaning, parsing and hashing of text columns."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim only removes U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Fast path: most values start and end with an ASCII alphanumeric, a much cheaper check.
    ends_with_alnum = f"contains('{digits}{ascii_letters}', substr({text}, -1))"
    is_trimmed = f"{text} > '!' AND {text} < '~' AND {ends_with_alnum}"
    return F.expr(f"IF({is_trimmed}, {text}, btrim({text}, '{WHITESPACE}'))")


def normalize_code(text: str) -> Column:
    """Normalize a currency or country code: ``' eur '`` becomes ``'EUR'``."""
    return F.upper(strip(text))


def normalize_category(text: str) -> Column:
    """Normalize a one-word category: ``' Web '`` becomes ``'web'``."""
    return F.lower(strip(text))


def normalize_label(text: str) -> Column:
    """Convert a label to snake case: ``'Paid Search'`` becomes ``'paid_search'``.

    Spaces are replaced before trimming, so leading and trailing spaces become underscores.
    """
    return normalize_category(f"replace({text}, ' ', '_')")


def extract_digits_before(text: str, unit: str) -> Column:
    """Extract the first sequence of ASCII digits directly before ``unit``; null if not found."""
    # Matching only from the start of a digit sequence keeps the search linear on long sequences.
    return F.regexp_substr(text, F.lit(rf"(?<![0-9])[0-9]++(?=\Q{unit}\E)"))


def extract_number_before(text: str, unit: str) -> Column:
    """Extract the number directly before ``unit`` as a bigint; null if not found or on overflow."""
    return extract_digits_before(text, unit).try_cast("bigint")


def surrogate_key(*columns: str) -> Column:
    """Hash columns into a non-null surrogate key, treating null as a distinct value.

    Each value is length-prefixed so that the concatenation is unambiguous.
    """
    parts = (
        f"nvl(length(string({name})) || ':' || string({name}), '-')" for name in columns
    )
    return F.expr(f"md5(concat({', '.join(parts)}))")
