"""Normalisation of free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def is_blank(text: Column | str) -> Column:
    """Return true if the text is empty or contains only Unicode whitespace."""
    return ~F.rlike(text, F.lit(r"(?U)\S"))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return F.regexp_replace(F.lower(F.trim(text)), " {2,}", " ")


def _tokenize(text: Column | str) -> Column:
    """Split text into words. Do this before lowercasing, whose combining marks can split a word."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased words in the text, or an empty array for null."""
    return F.array_distinct(F.transform(_tokenize(text), lambda word: F.lower(word)))


def word_hashes(text: Column | str, scope_cols: Sequence[str]) -> Column:
    """Return 64-bit hashes of :func:`distinct_words`, namespaced by the ``scope_cols`` values."""
    hashes = F.transform(
        _tokenize(text), lambda word: F.xxhash64(*scope_cols, F.lower(word))
    )
    return F.array_distinct(hashes)
