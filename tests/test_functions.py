"""Edge-case tests for column functions. All values are synthetic, and many are deliberately malformed."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from musterbook.functions import dates, lenient, numbers, text
from musterbook.functions.bands import (
    STANDARD_BANDS,
    WIDE_JUNIOR_BANDS,
    Band,
    BandScale,
)
from musterbook.functions.json_text import record_from_json
from tests.support import evaluate, settings, table

AS_OF = date(2026, 3, 24)

PARSING_CASES = {
    numbers.to_id: {
        "01": 1,
        "+1": 1,
        "\t-4 \n": -4,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["2147483648", "5.0", "1e1", "X9", "1 1", "7\x01", "１", "", None]
        ),
    },
    numbers.to_money: {
        "$75,000": Decimal(75000),
        "-500": Decimal(500),
        "75k": Decimal(75),
        "Rs. 500": Decimal("0.50"),
        "1.005": Decimal("1.01"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "1.2.3", "NULL", ".", "５", "", None]),
    },
    dates.to_day: {
        "2020-02-29": date(2020, 2, 29),
        "9999-12-31": date.max,
        **dict.fromkeys(
            ["2021-02-29", "2020-1-5", " 2020-01-05", "2020-01-05\n", "0000-01-01"]
        ),
    },
    text.proper_case: {
        " mary-JANE ": "Mary-jane",
        "o'NEIL": "O'neil",
        "de  la cruz": "De  La Cruz",
        "\tTAB": "\ttab",
        "éLOÏSE": "Éloïse",
        "ßETA xßeta _ßeta": "ßeta Xßeta _ßeta",
        "ǆuro ǄURO": "ǅuro ǅuro",
        "ﬁona": "ﬁona",
        "İLKE": "I\N{COMBINING DOT ABOVE}lke",
        "ნინო ᲜᲘᲜᲝ": "ნინო ნინო",
        "  ": "",
        None: None,
    },
    text.is_email: {
        "A+b_%@F-1.EXAMPLE": True,
        None: None,
        **dict.fromkeys(
            [" a@firm.example", "a@firm.example\n", "a@host", "é@firm.example"], False
        ),
    },
    text.email_defect: {
        " a@firm.example": "padded",
        "nobody": "no @",
        "a@b@firm.example": "several @",
        "a.b@host": "no dot in the domain",
        "é@firm.example": "other characters or form",
    },
    text.domain_of: {"a@firm.example": "firm.example", "a@b@c": "b@c", "nobody": ""},
    text.shape_of: {"$75,000": "$99,999", "Éb-Z ": "Éa-A ", None: None},
    lenient.lenient_day: {
        **dict.fromkeys(
            [" 2020-01-05", "2020-01-05 00:00:00", "20200105", "2020-1-5", "1/05/2020"],
            date(2020, 1, 5),
        ),
        **dict.fromkeys(["13/01/2020", "2020-02-30", "unknown", None]),
    },
    lenient.lenient_id: {"123.0": 123, "123.5": None, "T123": None},
    lenient.lenient_money: {
        "$75.5K": Decimal(75500),
        "10.500,25": Decimal("10500.25"),
        "1.250.000": Decimal(1250000),
        "５２０００": Decimal(52000),
        **dict.fromkeys(["10.500", "-500", "999999k", "tbc", None]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_parsing_is_independent_of_ansi_mode(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate(spark, function, PARSING_CASES[function])
            == PARSING_CASES[function]
        )


@pytest.mark.parametrize(
    ("scale", "labels"),
    [
        (STANDARD_BANDS, ["Junior", "Mid", "Mid", "Mid", "Senior", "Senior"]),
        (WIDE_JUNIOR_BANDS, ["Junior", "Junior", "Mid", "Mid", "Senior", "Unknown"]),
    ],
)
def test_salary_band_boundaries(spark, scale, labels):
    amounts = [*map(Decimal, ["49999.99", "50000", "60000", "80000", "80000.01"]), None]
    assert evaluate(spark, scale.label, amounts, "decimal(10,2)") == dict(
        zip(amounts, labels)
    )


def test_band_scale_requires_ascending_bounds():
    with pytest.raises(ValueError, match="must rise"):
        BandScale((Band("Mid", 80_000), Band("Junior", 50_000)), "Senior", "Unknown")


def test_age_can_be_one_year_low_on_birthday_and_is_negative_before_birth(spark):
    ages = {
        date(2000, 3, 24): 25,
        date(2000, 3, 23): 26,
        date(2026, 3, 25): -1,
        None: None,
    }
    assert (
        evaluate(
            spark,
            lambda birth_date: dates.whole_years_since(birth_date, AS_OF),
            ages,
            "date",
        )
        == ages
    )


def test_tenure_rounds_half_up_and_is_null_on_overflow(spark):
    def compute_tenure(days):
        years = (days / Decimal("365.25")).quantize(Decimal("0.1"), ROUND_HALF_UP)
        return years if years < 100 else None

    expected = {
        AS_OF - timedelta(days): compute_tenure(days) for days in range(-400, 36_600)
    }
    assert (
        evaluate(
            spark,
            lambda hire_date: dates.tenure_since(hire_date, AS_OF),
            expected,
            "date",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        (["0.01", "0.02"], Decimal("0.02")),
        (["-0.01", "-0.02", None], Decimal("-0.02")),
        (["99999999.99"] * 3, Decimal("99999999.99")),
        # 0.00499975 would become 0.005000 and then 0.01 if it were rounded twice.
        (["100.00"] + ["0"] * 20_000, Decimal(0)),
        ([None], None),
    ],
)
def test_mean_is_rounded_once(spark, amounts, mean):
    pay_df = table(
        spark,
        [(amount and Decimal(amount),) for amount in amounts],
        "pay decimal(10,2)",
    )
    assert pay_df.agg(numbers.exact_mean("pay")).first()[0] == mean


def test_record_from_json_requires_single_well_formed_object(spark):
    valid_cases = {'{"a":"x"}': "x", ' {"b":[1],"a":7}\n': "7", "{}": None}
    invalid_cases = [
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"},{"a":"y"}',
        '[{"a":"x"}]',
        "{'a':'x'}",
        "null",
    ]
    actual = evaluate(
        spark,
        lambda json_col: record_from_json(json_col, ["a"]),
        [*valid_cases, *invalid_cases, "", None],
    )
    assert {
        payload: parsed.a for payload, parsed in actual.items() if parsed is not None
    } == valid_cases
