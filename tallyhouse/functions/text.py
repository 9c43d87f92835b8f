"""String predicates and normalization helpers. Trimming removes only spaces (U+0020)."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
    translate,
    trim,
    when,
)

COMBINING_MARKS = r"[\u0300-\u036f]"

# Spark has no function for Unicode normalization, but it ships ICU for its collations.
UNICODE_NORMALIZER = "com.ibm.icu.text.Normalizer"


def is_blank(text: Column) -> Column:
    """Return whether the string is null or empty. A string of only spaces is not blank."""
    return text.isNull() | (text == "")


def null_if_spaces(text: Column) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return when(trim(text) != "", text)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike `$`, a trailing newline is not ignored."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def equals_ignoring_case(text: Column, word: str) -> Column:
    """Return whether the string equals `word`, ignoring case for ASCII letters only."""
    return matches_fully(text, "(?i)" + re.escape(word))


def lowercase_for_search(text: Column) -> Column:
    """Lowercase the string for matching against lowercase keywords.

    This is several times faster than `ascii_lower` or a regex. The two non-ASCII letters that
    lowercase to ASCII are masked, so an ASCII keyword still matches only ASCII letters.
    """
    for letter in ("\N{KELVIN SIGN}", "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"):
        text = replace(text, lit(letter), lit("\N{REPLACEMENT CHARACTER}"))
    return lower(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without_digits(text: Column) -> Column:
    """Remove all ASCII digits."""
    return regexp_replace(text, "[0-9]+", "")


def split_literal(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty items."""
    return split(text, re.escape(separator))


def split_distinct(text: Column, separator: str) -> Column:
    """Split a delimited string into distinct, trimmed, non-empty items."""
    items = transform(split_literal(text, separator), lambda item: trim(item))
    return array_remove(array_distinct(items), "")


def normalize_nfd(text: Column) -> Column:
    """Apply Unicode canonical decomposition (NFD), separating accents into combining marks."""
    decomposed = java_method(
        lit(UNICODE_NORMALIZER), lit("decompose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), decomposed).otherwise(text)


def normalize_label(text: Column) -> Column:
    """Normalize a label by trimming spaces, stripping accents and lowercasing."""
    return lower(regexp_replace(normalize_nfd(trim(text)), COMBINING_MARKS, ""))
