"""Column expressions over whole texts that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but space and tab to carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_words(text: Column) -> Column:
    """Array of the words of a text; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def words_in(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.size(text_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Text with A to Z, and no other letter, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
