"""Text expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
"""ASCII white space between words."""

NOT_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""What parts words of digits, lower-case ASCII letters and non-ASCII characters, in text in lower case."""


def whole(text: Column) -> Column:
    """The text, a null one being empty."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(whole(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_between(text: Column, gap: str) -> Column:
    """The words of a text, parted by matches of `gap`. Splitting is far faster than extracting matches."""
    return F.array_remove(F.split(text, gap), "")


def count_spaced_words(text: Column) -> Column:
    return F.size(words_between(whole(text), SPACES)).cast("long")


def plain_words(text: Column) -> Column:
    """Words of digits, letters (A-Z in lower case) and non-ASCII characters."""
    return words_between(lower_ascii(text), NOT_PLAIN)
