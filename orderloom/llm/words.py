"""Whitespace tokenization. A word is a sequence of characters other than ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, regexp_replace, split

WHITE_SPACE = " \t\n\x0b\x0c\r"


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def split_words(text: Column) -> Column:
    """Split ``text`` into words, preserving order. Null text yields an empty array."""
    normalized = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    # Splitting on a single literal character avoids a regex match per word.
    return array_remove(split(normalized, " "), "")
