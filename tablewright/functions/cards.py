"""Luhn checksum validation of payment card numbers, for the DataFrame API and Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, trim, when

from tablewright.functions.text import full_match


def luhn_valid_sql(card_expr: str) -> str:
    """Build SQL that validates the string expression ``card_expr``; see :func:`luhn_valid`."""
    digits = f"trim({card_expr})"
    # The array is a lookup table from each digit d to the digit sum of 2 * d.
    return f"""CASE WHEN {digits} RLIKE r'\\A[0-9]++\\z' THEN aggregate(
        transform(
            split(reverse({digits}), ''),
            (digit, place) -> IF(
                place % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])),
        0L,
        (total, term) -> total + term) % 10 = 0 END"""


def luhn_valid(card_col: str) -> Column:
    """Check whether the card number in ``card_col`` passes the Luhn checksum.

    Any length is accepted, and leading and trailing spaces are ignored. Anything other than ASCII
    digits returns null, so a missing or masked card number is neither valid nor invalid.
    """
    return expr(luhn_valid_sql(card_col))


def clean_card_number(card_number: Column) -> Column:
    """Trim spaces from a card number, returning null unless the result is all ASCII digits."""
    return when(full_match(trim(card_number), "[0-9]++"), trim(card_number))


def register_luhn_valid(spark: SparkSession) -> None:
    """Register ``luhn_valid(card)`` as a temporary SQL function in the session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION luhn_valid(card STRING) RETURNS BOOLEAN "
        f"RETURN {luhn_valid_sql('card')}"
    )
