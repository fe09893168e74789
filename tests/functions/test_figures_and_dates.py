from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import evaluate_column_function
from titlemart.functions import dates, numbers
from titlemart.operators.sets import create_literal_df

INVALID_NUMBERS = dict.fromkeys(
    [None, "", "12abc", "1,200", "1e3", "nan", "inf", "5d", "٣", "\x0b5", "+"]
)
MARCH_7 = date(2019, 3, 7)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (numbers.as_integer, {" -5\r\n": -5, "+007": 7}),
        (numbers.as_integer, {str(2**63 - 1): 2**63 - 1, str(2**63): None}),
        (numbers.as_count, {"42": 42, "-0": 0, "-5": None, "12.7": None, "12.0": None}),
        (
            numbers.as_number,
            {"-1.50": -1.5, "9" * 23: float("9" * 23), "5.": None, ".5": None},
        ),
        (
            numbers.as_id,
            {"007": 7, " 7": None, "7\n": None, "+7": None, "8" * 20: None},
        ),
        (numbers.as_score, {"0": None, "1": 1, " 0100 ": 100, "101": None, "-1": None}),
        (
            lambda price: numbers.as_decimal(price, 8, 2),
            {"4.995": Decimal("5.00"), "-1.005": Decimal("-1.01"), "999999.995": None},
        ),
        (
            numbers.as_range,
            {
                " 0 - 20 ": (0, 20),
                "9  -  3": (9, 3),
                "5": None,
                "1-2": None,
                "1 - 2 - 3": None,
            },
        ),
    ],
)
def test_numeric_parsing(spark, function, cases):
    cases = cases | INVALID_NUMBERS
    assert evaluate_column_function(spark, function, list(cases)) == list(
        cases.values()
    )


def test_as_count_uses_default_only_for_null_or_invalid_values(spark):
    assert evaluate_column_function(
        spark, lambda text: numbers.as_count(text, 9), ["0", "x", None]
    ) == [0, 9, 9]


def test_date_parsing(spark):
    valid_dates = ["Mar 7, 2019", "07 MAR, 2019", " march 07, 2019\n", "2019-03-07"]
    invalid_dates = [
        "Feb 30, 2020",
        "2023",
        "Mar 2019",
        "2019-3-7",
        "7 March, 2019",
        "Mar 7, 19",
        "Mar 7 2019",
        "Mar 7, 2019 (beta)",
        "Sept 7, 2019",
        "0000-01-01",
        "Coming soon",
        "",
        None,
    ]
    assert evaluate_column_function(spark, dates.as_date, valid_dates) == [
        MARCH_7
    ] * len(valid_dates)
    assert evaluate_column_function(spark, dates.as_date, invalid_dates) == [
        None
    ] * len(invalid_dates)


def test_parses_date_skipped_by_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert evaluate_column_function(spark, dates.as_date, ["Dec 30, 2011"]) == [
        date(2011, 12, 30)
    ]


def test_period_validation_and_formatting(spark):
    cases = {
        ("2000", "1"): "2000-01",
        (" +02100", "012\r"): "2100-12",
        ("1999", "12"): None,
        ("2101", "1"): None,
        ("2020", "0"): None,
        ("2020", "13"): None,
        ("2020", "1.0"): None,
        (None, "1"): None,
    }
    valid_df = create_literal_df(spark, cases, "year string, month string").where(
        dates.has_period()
    )
    actual = valid_df.select(dates.period_text(dates.month_index())).collect()
    assert [row[0] for row in actual] == [period for period in cases.values() if period]
