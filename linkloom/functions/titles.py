"""Normalisation of page titles, anchor text and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_page_name(title: Column | str) -> Column:
    """Convert a title to the form used in links by replacing spaces with underscores."""
    return F.replace(title, F.lit(" "), F.lit("_"))


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name, collapse repeated underscores and trim leading and trailing ones."""
    return F.btrim(F.regexp_replace(F.lower(name), "_+", "_"), F.lit("_"))


def normalise_anchor(anchor: Column | str) -> Column:
    """Lowercase and trim anchor text, collapsing whitespace to single spaces."""
    return F.lower(F.trim(F.regexp_replace(anchor, r"[ \t\r\n]+", " ")))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words in a text, where a word is a sequence of letters."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))
