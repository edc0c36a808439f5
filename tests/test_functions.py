"""Test column expressions against Python reference results."""

import datetime
import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, transform

from tests.support import frame_of, collect_sorted_rows
from tradeloom.functions import codes, csv_text, money, periods


def evaluate(spark, data_type, inputs, expression) -> dict:
    """Apply a column expression to the inputs and return a mapping from input to result."""
    df = frame_of(spark, [(value,) for value in inputs], f"x {data_type}")
    return {row.x: row.y for row in df.withColumn("y", expression(col("x"))).collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_period_returns_day_30_or_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_periods = {
        202003: (2020, 3),
        202005: (2020, 5),
        20201215: (2020, 12),
        2020061501: (2020, 6),
        100001: (1000, 1),
    }
    invalid_periods = [
        None,
        202002,
        202013,
        202000,
        2020,
        20203,
        99912,
        0,
        -202003,
        2**31 - 1,
        -(2**31),
    ]
    expected = {
        period: datetime.date(*year_month, 30)
        for period, year_month in valid_periods.items()
    } | dict.fromkeys(invalid_periods)
    assert evaluate(spark, "int", expected, periods.parse_period) == expected


def test_parse_period_accepts_strings_and_custom_day(spark):
    parsed = evaluate(
        spark, "string", ["202002", "2020Q1"], lambda x: periods.parse_period(x, day=1)
    )
    assert parsed == {"202002": datetime.date(2020, 2, 1), "2020Q1": None}
    with pytest.raises(ValueError):
        periods.parse_period(lit(202003), day=31)


def test_year_filter_matches_periods_of_any_length(spark):
    in_range = [202001, 202012, 2020031, 20201231, 2020123199]
    out_of_range = [201912, 202101, 20210101, 2020]
    matched = evaluate(
        spark,
        "int",
        in_range + out_of_range,
        lambda x: periods.period_starts_with_year(x, 2020),
    )
    assert [period for period in in_range + out_of_range if matched[period]] == in_range


def test_only_goods_headings_are_rolled_up(spark):
    expected = {
        "0401": "04",
        "401": "4",
        "04": "04",
        "04011": "04011",
        "😀😀😀": "😀",
        " 401": " 4",
        "": "",
        None: None,
    }
    assert (
        evaluate(
            spark,
            "string",
            expected,
            lambda x: codes.rollup_goods_code(x, lit("Goods")),
        )
        == expected
    )
    for product_type in ("Services", "goods", None):
        product_type_col = lit(product_type).cast("string")
        assert evaluate(
            spark,
            "string",
            ["0401"],
            lambda x: codes.rollup_goods_code(x, product_type_col),
        ) == {"0401": "0401"}


def test_code_number_returns_integer_or_null(spark):
    valid_codes = {
        "04": 4,
        " 4\t": 4,
        "+4": 4,
        "-4": -4,
        "-0": 0,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
    }
    expected = valid_codes | dict.fromkeys(
        [None, "", "4.0", "4 4", "1e2", "X4", "٤", "2147483648", "+"]
    )
    assert evaluate(spark, "string", expected, codes.code_number) == expected


def test_quotients_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-3000, 3000)) / 100, Decimal(rng.randint(-8, 8)))
        for _ in range(500)
    ]
    # The first quotient is just under half a cent, so rounding at any intermediate scale would round it up.
    pairs += [
        (Decimal("49999999999999.99"), Decimal(10**16)),
        (Decimal("9999999999999999.99") * 200, Decimal("0.01")),
    ]

    def reference_quotient(numerator, denominator):
        if denominator:
            quotient = Fraction(numerator) / Fraction(denominator)
            return (
                Decimal(
                    int(abs(quotient) * 100 + Fraction(1, 2))
                    * (1 if quotient > 0 else -1)
                )
                / 100
            )

    df = frame_of(spark, pairs, "a decimal(28,2), b decimal(20,2)")
    for a, b, quotient in collect_sorted_rows(
        df.withColumn("q", money.rounded_quotient(col("a"), col("b")))
    ):
        assert quotient == reference_quotient(a, b)


def test_zero_change_is_labelled_as_decrease(spark):
    assert evaluate(spark, "int", [1, 0, -1], money.trend_label) == {
        1: "Increase",
        0: "Decrease",
        -1: "Decrease",
    }


def reference_split_fields(line: str) -> list[str | None] | None:
    """Split a CSV line character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in line.removesuffix("\r"):
        if character == '"':
            if state == "plain":
                return None
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else [field or None for field in fields]


def fields_of(line):
    return transform(csv_text.split_fields(line), csv_text.field_text)


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in itertools.product('a,"\r', repeat=length)
    ]
    assert evaluate(spark, "string", lines, fields_of) == {
        line: reference_split_fields(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 50_000 + '",b', '"a",' * 50_000, '"' + "a," * 50_000]
    assert evaluate(spark, "string", lines, fields_of) == {
        line: reference_split_fields(line) for line in lines
    }


def test_infers_narrowest_field_type(spark):
    examples = {
        "int": ["0", "+007", "-2147483648", "2147483647"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.5", "-1e5", "2.5E-3"],
        "string": ["1.", ".5", " 1", "NaN", "1e", "1,000", "1\n"],
    }
    expected = {
        text: csv_text.TYPES_BY_WIDTH.index(data_type)
        for data_type, texts in examples.items()
        for text in texts
    }
    assert evaluate(
        spark, "string", [*expected, ""], csv_text.field_width
    ) == expected | {"": None}
