"""Tests for column expressions. All card numbers and malformed records are synthetic."""

import csv
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, transform

from tablewright.functions import cards, numbers, records, text, times


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a function that evaluates an expression on input rows, preserving their order."""

    def evaluate_expression(schema, inputs, expression):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return frame(schema, rows).select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_luhn_check_distinguishes_valid_invalid_and_malformed(evaluate):
    expected = {
        "79927398713": True,
        "0018": True,
        "0": True,
        " 18 ": True,
        "18" * 200: True,
        "79927398710": False,
        None: None,
        "": None,
        "12-3": None,
        "1 8": None,
        "18\n": None,
        "١٨": None,
    }
    assert evaluate("card string", expected, cards.luhn_valid("card")) == list(
        expected.values()
    )


def test_luhn_check_detects_single_digit_errors(evaluate):
    valid_card = "79927398713"
    mutated_cards = [
        valid_card[:i] + digit + valid_card[i + 1 :]
        for i in range(len(valid_card))
        for digit in "0123456789"
        if digit != valid_card[i]
    ]
    assert set(evaluate("card string", mutated_cards, cards.luhn_valid("card"))) == {
        False
    }


def test_luhn_check_can_be_called_from_sql(spark):
    cards.register_luhn_valid(spark)
    result_df = spark.sql(
        "SELECT luhn_valid(card) FROM VALUES ('18'), ('19'), ('x') AS t(card)"
    )
    assert [row[0] for row in result_df.collect()] == [True, False, None]


def test_percent_avoids_double_rounding(evaluate):
    def exact_percent(numerator, denominator):
        per_mille = Fraction(1000 * numerator, denominator)
        return (
            Decimal(int(abs(per_mille) + Fraction(1, 2)) * (1 if per_mille > 0 else -1))
            / 10
        )

    pairs = [
        (1, 3),
        (1, 2000),
        (-1, 2000),
        (1, -2000),
        (10**15 - 1, 2 * 10**18),
        (2**63 - 1, 1),
    ]
    undefined_pairs = [(1, 0), (None, 1)]
    actual = evaluate(
        "a bigint, b bigint", [*pairs, *undefined_pairs], numbers.percent_of("a", "b")
    )
    assert actual == [*(exact_percent(*pair) for pair in pairs), None, None]


def test_strip_removes_only_unicode_whitespace(evaluate):
    padded = [
        f"{text.WHITESPACE}a b{text.WHITESPACE}",
        "\x1fa",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]
    assert evaluate("t string", padded, text.strip(col("t"))) == ["a b", *padded[1:]]


def test_composite_key_keeps_separator_for_null_parts(evaluate):
    key = text.composite_key(col("a"), col("b"))
    assert evaluate("a int, b string", [(1, None), (None, "x")], key) == ["1|", "|x"]


def test_weight_lists_split_between_items_but_not_inside_labels(evaluate):
    def parse_item(item):
        return array(
            text.extract_before_unit(item, "g"), text.extract_variant_label(item, "g")
        )

    weight_lists = [
        "126 g (WLAN) / 131 g (4G/5G) (4.44 oz);",
        "140 g (glass), 160 g",
        "1 g (), (a) 2 g (b",
    ]
    assert evaluate(
        "t string", weight_lists, transform(text.split_list_items(col("t")), parse_item)
    ) == [
        [["126", "WLAN"], ["131", "4G/5G"]],
        [["140", "glass"], ["160", None]],
        [["1", ""], ["(a) 2", None]],
    ]


def test_dimensions_are_all_null_unless_there_are_three(evaluate):
    dimensions = array(*text.split_dimensions(col("t")))
    texts = ["146.7 x 71.5 x 7.4 mm (5 x 2 x 1 in)", "1 x 2 mm x 3", None]
    actual = evaluate("t string", texts, dimensions)
    assert actual == [["146.7", "71.5", "7.4"], [None] * 3, [None] * 3]


def test_to_decimal_accepts_only_plain_decimals(evaluate):
    expected = {
        "1.005": Decimal("1.01"),
        "999999.995": Decimal("1000000.00"),
        "007": Decimal(7),
    }
    expected |= dict.fromkeys(
        ["1234567", "1.", ".5", "1,5", "-1", "1e2", "1\n", "", None]
    )
    decimal_col = text.to_decimal(col("t"), whole_digits=6, scale=2)
    assert evaluate("t string", expected, decimal_col) == list(expected.values())


def test_age_increments_on_birthday_at_time_of_birth(evaluate):
    def expected_age(born_at, as_of):
        before_birthday = (as_of.month, as_of.day, as_of.time()) < (
            born_at.month,
            born_at.day,
            born_at.time(),
        )
        return as_of.year - born_at.year - before_birthday

    birth_times = [
        datetime(2000, 2, 29, 12),
        datetime(1999, 3, 1),
        datetime(1960, 2, 28, 23, 59, 59),
    ]
    as_of_times = [
        datetime(year, 2, 28) + timedelta(hours=hours, microseconds=offset)
        for year in (2023, 2024)
        for hours in range(0, 72, 12)
        for offset in (-1, 0)
    ]
    pairs = [(born_at, as_of) for born_at in birth_times for as_of in as_of_times]
    age_col = times.age_in_years(col("born"), col("at"))
    actual = evaluate("born timestamp_ntz, at timestamp_ntz", pairs, age_col)
    assert actual == [expected_age(*pair) for pair in pairs]


def test_parse_instant_accepts_only_valid_timestamps_in_exact_format(evaluate):
    invalid = [
        "0000-01-01T00:00:00.000Z",
        "2001-02-29T00:00:00.000Z",
        "2001-01-01T24:00:00.000Z",
        "2001-01-01T23:59:60.000Z",
        "2001-01-01T00:00:00Z",
        "2001-01-01T00:00:00.000Z\n",
    ]
    texts = ["2024-03-10T02:30:00.120Z", *invalid]
    parsed = evaluate("t string", texts, times.parse_instant(col("t")))
    assert parsed == [datetime(2024, 3, 10, 2, 30, 0, 120_000), *[None] * len(invalid)]


def test_parse_json_object_matches_strict_parser(evaluate):
    def parse_strict(payload):
        try:
            parsed = json.loads(payload)
        except ValueError:
            return None
        value = parsed.get("n") if isinstance(parsed, dict) else None
        return value if type(value) is int else None

    valid = '{"m": "ok", "n": 12, "x": [1, {"y": null}]}'
    offsets = range(len(valid) + 1)
    payloads = [valid[:i] for i in offsets] + [
        valid[:i] + valid[i + 1 :] for i in offsets
    ]
    payloads += [valid[:i] + char + valid[i:] for i in offsets for char in ',"]}{ x']
    payloads += [
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
    ]
    payloads += [
        valid + suffix
        for suffix in (',{"a":1}] junk', ",null]", ',{"_seal":0}]', ',{"a":[1')
    ]
    actual = evaluate(
        "t string", payloads, records.parse_json_object(col("t"), "n bigint")["n"]
    )
    assert dict(zip(payloads, actual)) == {
        payload: parse_strict(payload) for payload in payloads
    }


def test_parse_csv_fields_matches_strict_reader(evaluate):
    def parse_strict(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    rng = random.Random(1)
    lines = ["".join(rng.choices('a ,,""', k=rng.randint(1, 9))) for _ in range(3000)]
    lines.append('"' + 'x,""' * 20_000 + '",b')
    assert evaluate("t string", lines, records.parse_csv_fields(col("t"))) == list(
        map(parse_strict, lines)
    )
