"""Functions for cleaning and normalising names, identifiers and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    trim,
    upper,
)

# The 25 characters with the Unicode White_Space property. By default, Spark's trim() removes only ASCII spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Strip the text and convert blanks to null. Preserves case and inner whitespace, as identifiers require."""
    return nullif(strip(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text. The result is never null."""
    return coalesce(ltrim(text, lit(WHITESPACE)) == "", lit(True))


def collapse_whitespace(text: Column | str) -> Column:
    """Apply ``clean_text`` and collapse each run of inner whitespace to a single space."""
    return regexp_replace(clean_text(text), r"(?U)\s{2,}|[\s&&[^ ]]", " ")


def clean_name(text: Column | str) -> Column:
    """Normalise a name for comparison: collapse whitespace and convert to uppercase, preserving accents."""
    return upper(collapse_whitespace(text))


def clean_label(text: Column | str) -> Column:
    """Strip and lowercase a categorical value such as a segment or status. Return null if it is blank."""
    return lower(clean_text(text))


def normalize_code(text: Column | str) -> Column:
    """Normalise a source-system code for lookups: trim spaces and convert to uppercase."""
    return upper(trim(text))
