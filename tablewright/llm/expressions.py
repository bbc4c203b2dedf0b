"""Column expressions for text processing and deterministic random sampling."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

# Markup and decorative characters that are rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on whitespace. Java's ``\\s`` matches only ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(r"\S+"), 0)


def normalize_tokens(text: Column | str, char_class: str, max_length: int) -> Column:
    """Lowercase the text, extract tokens matching ``char_class`` and join them with single spaces.

    Tokens longer than ``max_length`` are split rather than truncated.
    """
    pattern = lit(f"[{char_class}]{{1,{max_length}}}")
    return concat_ws(" ", regexp_extract_all(lower(null_to_empty(text)), pattern, 0))


def symbol_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(SYMBOL_PATTERN))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Fast path: for pure ASCII text, lower() is equivalent and many times faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def word_shingles(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. A non-empty array shorter than ``n`` gives one shingle."""

    def build_shingles(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - n, lit(0)))
        shingles = transform(
            starts,
            lambda start: concat_ws(" ", *(get(tokens, start + k) for k in range(n))),
        )
        return when(size(tokens) > 0, shingles).otherwise(tokens)

    return let(words, build_shingles)


def hash_uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key_cols), 12) + 0.5) / float(1 << 52)


def hash_exponential(rate: Column, *key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic exponential variate.

    Among several variates, each is the minimum with probability proportional to its ``rate``.
    """
    return -log(hash_uniform(*key_cols)) / rate
