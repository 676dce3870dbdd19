"""Column expressions for text processing."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst inlines a named column into filters and into the lambdas of array functions, where
    it would be re-evaluated for every element. It cannot inline a lambda's own argument.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into the words matching ``WORD_PATTERN``. Splitting on a single literal character
    is three times as fast as using the regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def count_words(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in ``text`` that match the regex character class ``[char_class]``."""
    return length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")
