"""String trimming, splitting and conversion. Malformed input returns null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

LIST_SEPARATORS = ("/", ",")
ITEM_SEPARATOR = "//"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_any(text: Column, literals: Sequence[str]) -> Column:
    """Check whether the string contains any of the literals."""
    return reduce(or_, (text.contains(literal) for literal in literals))


def composite_key(*parts: Column, separator: str = "|") -> Column:
    """Concatenate values into a string key. Nulls become empty strings and keep their separator."""
    return concat_ws(
        separator, *(coalesce(part.cast("string"), lit("")) for part in parts)
    )


def extract_before_unit(text: Column, unit: str) -> Column:
    """Return the trimmed text before the first ``unit``, if any: ``122 g (4.3 oz)`` -> 122."""
    return strip(substring_index(text, unit, 1))


def extract_variant_label(text: Column, unit: str) -> Column:
    """Return the first text in parentheses after ``unit``, or null: ``126 g (WLAN)`` -> WLAN."""
    after_paren = _substring_after(_substring_after(text, unit), "(")
    return when(after_paren.contains(")"), substring_index(after_paren, ")", 1))


def normalize_separators(text: Column) -> Column:
    """Replace list separators with ``//``.

    A comma or slash is a separator only when followed by a space, so ``3G/LTE`` stays one item.
    """
    slash_separated = replace(text, lit(","), lit("/"))
    return replace(slash_separated, lit("/ "), lit(ITEM_SEPARATOR))


def split_list_items(text: Column) -> Column:
    """Split a comma- or slash-separated list into an array, keeping empty items."""
    return split(normalize_separators(text), ITEM_SEPARATOR)


def split_dimensions(text: Column, unit: str = "mm", count: int = 3) -> list[Column]:
    """Split ``141 x 67 x 7.6 mm`` into its first ``count`` values as strings; all null if fewer."""
    sizes = split(substring_index(text, unit, 1), " x ")
    return [
        when(size(sizes) >= count, strip(get(sizes, index))) for index in range(count)
    ]


def extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if it is unmatched or empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def to_decimal(text: Column, whole_digits: int, scale: int) -> Column:
    """Parse a plain unsigned decimal, rounding half up. The type reserves a digit for the carry."""
    # Only one digit past the scale can affect rounding, and a cast rejects very long fractions.
    pattern = rf"\A([0-9]{{1,{whole_digits}}}(?:\.[0-9]{{1,{scale + 1}}}|\z))[0-9]*+\z"
    digits = regexp_extract(text, pattern, 1)
    return digits.try_cast(f"decimal({whole_digits + scale + 1},{scale})")


def _substring_after(text: Column, delimiter: str) -> Column:
    return get(split(text, rf"\Q{delimiter}\E", 2), 1)
