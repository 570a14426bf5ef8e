"""Tests for field parsers and currency aggregation. The malformed strings are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from orderloom.functions.measures import sum_rupees
from orderloom.functions.parsing import (
    DateFormat,
    date_form,
    parse_date,
    parse_money,
    parse_quantity,
)
from orderloom.functions.text import match_key, name_core, standard_area
from tests.support import create_df


def parse_texts(spark, parser, texts):
    return dict(
        create_df(spark, "text string", [(text,) for text in texts])
        .select("text", parser("text"))
        .collect()
    )


def test_parses_all_three_date_formats(spark):
    expected_formats = {
        "2026-03-07": "iso",
        " 2026-3-7 ": "iso",
        "07/03/2026": "day_first",
        "7/3/2026": "day_first",
        "Mar 07 2026": "month_name",
        "MAR 7 2026": "month_name",
    }
    assert parse_texts(spark, date_form, expected_formats) == expected_formats
    assert set(parse_texts(spark, parse_date, expected_formats).values()) == {
        date(2026, 3, 7)
    }


def test_invalid_dates_parse_to_null(spark):
    texts = [
        None,
        "",
        "2026",
        "2026-03",
        "29/02/2026",
        "03/13/2026",
        "2026-03-07T00",
        "2026-03-07\n",
        "0000-01-01",
    ]
    assert set(parse_texts(spark, parse_date, texts).values()) == {None}
    assert set(parse_texts(spark, date_form, texts).values()) == {None}


def test_parse_date_accepts_custom_formats(spark):
    custom_formats = [DateFormat("dotted", r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy")]
    expected = {"07.03.2026": date(2026, 3, 7), "2026-03-07": None}
    assert (
        parse_texts(spark, lambda text: parse_date(text, custom_formats), expected)
        == expected
    )


def test_parse_money(spark):
    expected = {
        "₹340": 340,
        "₹ 340": 340,
        "340.00": 340,
        "-12.5": -12.5,
        ".5": 0.5,
        "+7.": 7,
        "3₹4": 34,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "₹",
            ".",
            "₹1,250",
            "Rs 340",
            "NaN",
            "inf",
            "1e3",
            "12d",
            "1.2.3",
            "\t5",
        ]
    )
    assert parse_texts(spark, parse_money, expected) == expected


def test_parse_quantity(spark):
    expected = {
        "27": 27,
        "27min": 27,
        " 27 min ": 27,
        "-1": -1,
        "+0": 0,
        "2147483647": 2**31 - 1,
    }
    expected |= dict.fromkeys(
        [None, "", "min", "27 mins", "27 MIN", "00:27", "27.0", "2147483648", "27\n"]
    )
    assert parse_texts(spark, parse_quantity, expected) == expected


def test_only_ascii_spaces_are_trimmed(spark):
    assert parse_texts(spark, match_key, [" É a ", "A\t"]) == {
        " É a ": "é a",
        "A\t": "a\t",
    }
    assert parse_texts(spark, standard_area, [" é  a ", "a\xa0"]) == {
        " é  a ": "É  A",
        "a\xa0": "A\xa0",
    }


def test_name_core_keeps_letters_marks_and_numbers(spark):
    expected = {
        "Noa's Café 24 - Pier - East": "noascafé24",
        "Well-Fed": "wellfed",
        "द\u093eल घर": "द\u093eलघर",
        "&!": "",
    }
    assert parse_texts(spark, name_core, expected) == expected


def test_sum_rupees_avoids_floating_point_error(spark):
    amounts_df = create_df(spark, "amount double", [(0.1,)] * 1005).coalesce(1)
    exact_sum, float_sum = amounts_df.agg(sum_rupees("amount"), F.sum("amount")).first()
    assert float_sum < exact_sum == 100.5
