from datetime import date, datetime
from decimal import Decimal

import pytest

from tillbook.functions import money, parsing, periods, text
from tillbook.functions.literals import classify, literal, is_in_ignore_case
from tillbook.functions.periods import Period


def evaluate(spark, expression):
    return spark.sql(f"SELECT {expression}").first()[0]


@pytest.mark.parametrize(
    "value",
    [
        "",
        "it's",
        "back\\slash\n",
        "' OR 1=1 --",
        -7,
        None,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ],
)
def test_literal_round_trips_value(spark, value):
    assert evaluate(spark, literal(value)) == value


def test_literal_escapes_variable_substitution(spark):
    assert evaluate(spark, literal("\\${spark.master}")) == "\\${spark.master}"


@pytest.mark.parametrize(
    ("data_type", "readings"),
    [
        (
            "int",
            {
                "007": 7,
                "-1": -1,
                "1.0": None,
                " 1": None,
                "1\n": None,
                "3000000000": None,
                "": None,
            },
        ),
        (
            parsing.MONEY_TYPE,
            {
                "-12.5": Decimal("-12.50"),
                "3": Decimal(3),
                "1.239": None,
                "1e3": None,
                "9" * 17: None,
            },
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
                "2024-01-31 x": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-01-31 24:00:00": None,
            },
        ),
        ("boolean", {"1": True, "FALSE": False, "yes": None}),
    ],
)
def test_parse_accepts_only_expected_format(spark, data_type, readings):
    assert {
        raw: evaluate(spark, parsing.parse(literal(raw), data_type)) for raw in readings
    } == readings


@pytest.mark.parametrize(
    ("reader", "readings"),
    [
        (
            parsing.parse_compact_date,
            {"991231": date(2099, 12, 31), "240230": None, "24 101": None},
        ),
        (
            parsing.parse_compact_time,
            {"240131235959": datetime(2024, 1, 31, 23, 59, 59), "240131235960": None},
        ),
        (
            parsing.parse_slashed_date,
            {"2024/01/31": date(2024, 1, 31), "2024-01-31": None},
        ),
        (
            parsing.parse_named_month_date,
            {"05May70": date(2070, 5, 5), "31APR24": None, "05XYZ24": None},
        ),
        (
            parsing.parse_digits,
            {"0" * 30 + "5": 5, str(2**63): None, "+5": None, "٣": None},
        ),
        (text.squeeze, {" a \t b  ": "a b", " ": ""}),
        (text.indent, {"a b": 0, " \t 商": 3}),
        (text.printed_columns, {"  a b   c\t\td ": ["a b", "c", "d"]}),
    ],
)
def test_text_parsers(spark, reader, readings):
    assert {raw: evaluate(spark, reader(literal(raw))) for raw in readings} == readings


def test_is_in_ignore_case_ignores_case_but_not_whitespace(spark):
    matches = [
        evaluate(spark, is_in_ignore_case(literal(status), ["Paid"]))
        for status in ("PAID", "Paid ", None)
    ]
    assert matches == [True, False, None]


def test_classify_returns_first_matching_category(spark):
    categories = {"low": [1, 2], "high": [2, 3]}
    assert [
        evaluate(spark, classify(value, categories, "other"))
        for value in ("2", "3", "NULL")
    ] == ["low", "high", "other"]


def test_safe_divide_rounds_half_up_without_double_rounding(spark):
    assert evaluate(spark, money.safe_divide("0.00000149", "3")) == 0
    assert evaluate(spark, money.safe_divide("-0.0000015", "3")) == Decimal("-0.000001")
    assert evaluate(spark, money.safe_divide("1", "0")) is None


def test_from_minor_units_scales_by_currency_exponent(spark):
    amounts = [
        evaluate(spark, money.from_minor_units("-1005L", exponent))
        for exponent in (0, 2, 3, "int(NULL)")
    ]
    assert amounts == [Decimal(-1005), Decimal("-10.05"), Decimal("-1.01"), None]


def test_days_between_counts_calendar_days(spark):
    evening = literal(datetime(2024, 1, 1, 23))
    morning = literal(datetime(2024, 1, 2, 1))
    assert evaluate(spark, periods.days_between(evening, morning)) == 1


def test_period_includes_entire_last_day(spark):
    period = periods.calendar_month(date(2024, 2, 10))
    assert evaluate(
        spark, period.holds(literal(datetime(2024, 2, 29, 23, 59, 59, 999999)))
    )
    assert not evaluate(spark, period.holds(literal(datetime(2024, 3, 1))))


def test_periods_handle_year_boundary():
    assert periods.previous_quarter(date(2024, 3, 31)) == Period(
        date(2023, 10, 1), date(2023, 12, 31)
    )
    assert periods.previous_quarter(date(2024, 4, 1)) == Period(
        date(2024, 1, 1), date(2024, 3, 31)
    )
    assert periods.previous_month(date(2024, 1, 1)) == Period(
        date(2023, 12, 1), date(2023, 12, 31)
    )
    assert periods.days_before(date(2024, 1, 2), 2).days() == [
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    assert periods.previous_year(date(2024, 1, 1)) == Period(
        date(2023, 1, 1), date(2023, 12, 31)
    )
