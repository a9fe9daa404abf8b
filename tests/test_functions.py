"""Edge case tests for column expressions."""

import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trastienda.functions import aggregates, draws, money, rules, text, times
from trastienda.functions.casts import cast_text
from trastienda.schemas.codes import COLOR_CODE_PATTERN, GENDERS
from trastienda.schemas.model import DATE, ID, MONEY


@pytest.fixture
def expect(spark):
    """Return a helper that checks an expression against (*inputs, expected) cases.

    Inputs are bound to columns a, b and c, in that order.
    """

    def assert_expression(expression, input_types: str, cases: list[tuple]) -> None:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip("abc", input_types.split())
        )
        input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
        result_df = input_df.select("*", expression(*map(F.col, input_df.columns)))
        assert list(map(tuple, result_df.collect())) == cases

    return assert_expression


def test_whitespace_matches_unicode_definition():
    whitespace = {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_is_filled_is_false_when_empty_after_trim(expect):
    cases = [
        (text.WHITE_SPACE, False),
        ("", False),
        ("\x1f", True),
        ("\u200b", True),
        (None, None),
    ]
    expect(text.is_filled, "string", cases)


def test_normalize_sku(expect):
    cases = [
        ("\t abc-índ-unico\xa0", "ABC-ÍND-UNICO"),
        ("a b", "A B"),
        (" ", None),
        (None, None),
    ]
    expect(text.normalize_sku, "string", cases)


def test_normalize_dni(expect):
    valid_cases = [
        ("123.0", "123"),
        (" 0120\u3000", "120"),
        ("000", "0"),
        ("9" * 18, "9" * 18),
    ]
    invalid_values = [
        "0" + "9" * 18,
        "1.00",
        "1.",
        ".0",
        "1.234",
        "-1",
        "1 2",
        "١٢",
        "nan",
        "",
        None,
    ]
    expect(
        text.normalize_dni,
        "string",
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_map_codes_requires_exact_match(expect):
    cases = [("X", "otro"), ("x", None), ("F ", None), (None, None)]
    expect(lambda code: text.map_codes(code, GENDERS), "string", cases)


def test_build_sku(expect):
    cases = [
        ("Remera", "índigo", "unico", "REM-ÍND-unico"),
        ("😀", " a", "", "😀- A-"),
        ("Remera", None, "M", None),
    ]
    expect(text.build_sku, "string string string", cases)


def test_parse_timestamp_with_default_formats(expect):
    valid_cases = [
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2025-03-09T02:30:00", datetime(2025, 3, 9, 2, 30)),
    ]
    invalid_values = [
        "2025-02-29",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00",
        "2025-01-01\n",
        "0000-01-01",
    ]
    expect(
        times.parse_timestamp,
        "string",
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_parse_timestamp_with_custom_formats(expect):
    cases = [
        ("09/03/2025 02:30", datetime(2025, 3, 9, 2, 30)),
        ("31/02/2025 10:00", None),
    ]
    expect(
        lambda value: times.parse_timestamp(value, ["dd/MM/yyyy HH:mm"]),
        "string",
        cases,
    )


def test_shift_time_ignores_daylight_saving(expect):
    cases = [
        (datetime(2025, 3, 8, 5, 30, 0, 7), datetime(2025, 3, 9, 2, 30, 0, 7)),
        (None, None),
    ]
    expect(
        lambda timestamp: times.shift_time(timestamp, 1, -180), "timestamp_ntz", cases
    )


def test_completed_years_handles_leap_day_birthdays(expect):
    birth_date = date(2000, 2, 29)
    age_by_date = {
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        date(2024, 2, 29): 24,
        date(2000, 1, 1): -1,
    }
    expect(
        times.completed_years,
        "date date",
        [(birth_date, *case) for case in age_by_date.items()],
    )


def test_round_money_rounds_half_away_from_zero(expect):
    pairs = [("2.675", "2.68"), ("-2.675", "-2.68"), ("0.0049", "0"), ("2.665", "2.67")]
    expect(
        money.round_money,
        "decimal(16,4)",
        [tuple(map(Decimal, pair)) for pair in pairs],
    )


def test_overflow_is_checked_after_rounding(expect):
    cases = [
        (Decimal("9999999999.9949"), False),
        (Decimal("-9999999999.995"), True),
        (None, None),
    ]
    expect(lambda amount: money.overflows(amount, MONEY), "decimal(16,4)", cases)


def test_fill_int_truncates_toward_zero(expect):
    cases = [
        (Decimal("-0.5"), 0),
        (Decimal("2.99"), 2),
        (Decimal("-1.5"), -1),
        (None, 0),
    ]
    expect(money.fill_int, "decimal(8,2)", cases)


def test_only_fixed_discounts_clamp_price_at_zero(expect):
    price = Decimal(100)
    small_discount = Decimal(15)
    large_discount = Decimal(150)
    cases = [
        (price, "Porcentaje", small_discount, 85),
        (price, "Porcentaje", large_discount, -50),
        (price, "Monto Fijo", large_discount, 0),
        (price, None, small_discount, 85),
        (None, "Monto Fijo", small_discount, None),
        (price, "Monto Fijo", None, None),
    ]
    expect(money.discount_price, "decimal(16,4) string decimal(12,2)", cases)


def test_regex_rule_rejects_trailing_newline(expect):
    cases = [("#00aAfF", True), ("#00AAFF\n", False), ("x#00AAFF", False), (None, None)]
    expect(rules.matches(COLOR_CODE_PATTERN), "string", cases)


def test_cast_text_to_integer(expect):
    valid_cases = [
        ("3.0", 3),
        ("1.2E+7", 12_000_000),
        (f"{2**63 - 1}.0", 2**63 - 1),
        ("-4", -4),
    ]
    invalid_values = ["3.5", "tres", str(2**63), f"{2**63}.0"]
    expect(
        lambda value: cast_text(value, ID),
        "string",
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_cast_text_to_date_requires_complete_date(expect):
    cases = [
        ("2024-05-06 00:00:00", date(2024, 5, 6)),
        ("2024", None),
        ("2024-13-01", None),
    ]
    expect(lambda value: cast_text(value, DATE), "string", cases)


def test_mean_money_avoids_double_rounding_on_large_groups(spark):
    amounts_df = spark.range(30_000).selectExpr(
        "CAST(IF(id = 0, 0.0049, 0.005) AS DECIMAL(16, 4)) AS a"
    )
    assert amounts_df.agg(aggregates.mean_money("a")).first()[0] == 0
    assert amounts_df.filter("a = 0.005").agg(
        aggregates.mean_money(-F.col("a"))
    ).first()[0] == Decimal("-0.01")


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_assign_weighted_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        draws.assign_weighted("id", weights, 1, "test")
