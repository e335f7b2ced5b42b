"""Test column functions on explicit cases, and against a Python reference on generated inputs."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from indexframe.functions.codes import normalize_code
from indexframe.functions.months import (
    date_format_to_regex,
    month_end,
    month_label,
    month_start,
    parse_month,
    parse_month_as,
)
from indexframe.functions.names import extract_distinct_words, fold_case, strip_accents
from indexframe.functions.numbers import to_number
from tests import by_hand
from tests.helpers import make_df, settings

fast_settings = trials(max_examples=8, deadline=None, database=None, derandomize=True)

MONTH_CASES = {
    date(2022, 12, 1): [
        "Dec.2022",
        " 2022-12-31 ",
        "2022-12-15T08:00\nx",
        "2022 december",
    ],
    date(2023, 9, 1): [
        "Sept. 2023*",
        "SEPTEMBER  2023",
        "Index Sep\n2023",
        "9/2023",
        "09/4/2023",
    ],
    None: [
        *(
            "Index",
            "%",
            "",
            None,
            "Average 2023",
            "Market 2023",
            "March",
            "12.2022",
            "13/2025",
        ),
        *(
            "2/30/2025",
            "2023-02-30 March",
            "Dec 2024/Dec 2023",
            "May 1899",
            "May 20234",
        ),
        "5/2023\n",
    ],
}
NUMBER_CASES = {
    12.5: ["12.5", " 12.5 ", "+1.25E1", ".125e+2"],
    7.0: ["7.", "007"],
    99.99999999999999: ["99.99999999999999"],
    None: [
        "-",
        "",
        None,
        ".",
        "1,234",
        "5%",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
        "٣",
    ],
}
CODE_CASES = {
    "10": ["10.0", "10"],
    "1.0": ["1.0.0"],
    **{code: [code] for code in ("0999", "1.00", " 01 ", "1.0\n")},
}


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def text_lists_strategy(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=6).map("".join), min_size=100
    )


@pytest.mark.parametrize("is_ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (parse_month, MONTH_CASES),
        (to_number, NUMBER_CASES),
        (normalize_code, CODE_CASES),
    ],
)
def test_column_functions_return_expected_values(spark, function, cases, is_ansi):
    expected = {text: result for result, texts in cases.items() for text in texts}
    with settings(spark, {"spark.sql.ansi.enabled": is_ansi}):
        assert (
            dict(zip(expected, apply_column_function(spark, function, expected)))
            == expected
        )


def test_parse_month_as_supports_custom_formats(spark):
    valid = {
        " 2023-05 ": date(2023, 5, 1),
        "dEC-99": date(2099, 12, 1),
        "5.2023": date(2023, 5, 1),
    }
    invalid = [
        "2023-5",
        "2023-13",
        "1899-12",
        "+02023-05",
        "December-22",
        "005.2023",
        "x",
        None,
    ]
    formats = ["yyyy-MM", "MMM-yy", "M.yyyy"]
    parsed = apply_column_function(
        spark, lambda col: parse_month_as(col, formats), [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]
    with pytest.raises(ValueError, match="needs a year and a month"):
        date_format_to_regex("MMM")


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_month_bounds_and_labels_ignore_session_time_zone(spark, zone):
    def build_month_struct(date_col):
        return struct(month_start(date_col), month_end(date_col), month_label(date_col))

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        [result] = apply_column_function(
            spark, build_month_struct, [date(2024, 2, 1)], "date"
        )
    assert result == (date(2024, 2, 1), date(2024, 2, 29), "February 2024")


@fast_settings
@given(
    text_lists_strategy(
        "May", "sept", "Ju", "ne", "2023", "1/", "31/", "-02", "-30", ".", " ", "T", "é"
    )
)
def test_parse_month_matches_python_reference(spark, texts):
    assert apply_column_function(spark, parse_month, texts) == list(
        map(by_hand.month_of, texts)
    )


@fast_settings
@given(text_lists_strategy("1", "90", ".", "e", "-", "+", " ", "f", "\t"))
def test_to_number_matches_python_reference(spark, texts):
    assert apply_column_function(spark, to_number, texts) == list(
        map(by_hand.number_of, texts)
    )


def test_word_extraction_ignores_case_accents_and_unicode_form(spark):
    names = ["Maté, STRASSE 1 maté", "MATÉ (straße)"]
    words = apply_column_function(
        spark,
        lambda name: extract_distinct_words(strip_accents(fold_case(name))),
        names,
    )
    assert words == [["mate", "strasse"]] * 2
