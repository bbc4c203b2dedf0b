"""Strict parsing of raw JSON and CSV records, for feeds that must reject malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.text import full_match

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a quoted field (inner quotes escaped by doubling) or an unquoted field. The quantifiers
# are possessive so that matching a field of any length needs no backtracking stack.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, however often downstream filters and columns reference it.

    Predicate pushdown inlines an ordinary expression into every filter on its result, which would
    parse each record many times. The optimizer does not push these filters below a generator.
    """
    return explode(array(value))


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into the declared fields, or return null unless it is exactly one JSON object.

    A field that does not match its declared type is null.
    """
    # from_json ignores trailing content after the first value. To detect it, wrap the text in an
    # array followed by a sentinel element, which is only reached if the text ends where the object
    # does. The sentinel holds the text's hash, so the input cannot forge one.
    text_hash = xxhash64(text)
    wrapped = concat(lit("["), text, lit(',{"_seal":'), text_hash, lit("}]"))
    items = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )

    def has_valid_sentinel(parsed: Column) -> Column:
        return (size(parsed) == 2) & (get(parsed, 1)["_seal"] == text_hash)

    return get(F.filter(array(items), has_valid_sentinel), 0)[0]


def parse_csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields, or null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = full_match(
        line, f"(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+"
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
