"""Tests for text column expressions. The malformed values are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quadrille.functions.csv_fields import split_fields, unquoted
from quadrille.functions.markup import (
    canonical_name,
    is_redirect,
    extract_link_targets,
    namespace_of,
)
from quadrille.functions.ordering import decimal_key, significant_key
from quadrille.functions.text import (
    all_finite,
    parse_decimal_fields,
    parse_finite_number,
    trimmed,
    parse_timestamp,
)
from tests.awkward_tables import INVALID_NUMBERS


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, expected):
        df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(df.select("text", expression).collect()) == expected

    return assert_expression_results


def test_trimming_strips_control_characters_but_preserves_non_ascii_whitespace(check):
    expected = {
        "a": "a",
        "\0\t a  b\r\n": "a  b",
        "\u00a0é\u00a0": "\u00a0é\u00a0",
        "a\u2028": "a\u2028",
    }
    check(trimmed("text"), {**expected, " ": "", "": "", "𐌰 ": "𐌰", None: None})


def test_parses_only_finite_numbers(check):
    valid_cases = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1E+2": 100.0,
        "1e-999": 0.0,
    }
    check(
        parse_finite_number("text"),
        {**valid_cases, **dict.fromkeys([*INVALID_NUMBERS, "١", "1e", None])},
    )


def test_validates_numeric_lines(check):
    wide_line = ",".join(["1.5"] * 50_000)
    invalid_cases = dict.fromkeys(
        ["", "1,", ",1", "1;2", "1,NaN", "1,1e999", "1,2 3"], False
    )
    check(
        all_finite(parse_decimal_fields("text")),
        {"1": True, " 1 ,+2e0": True, wide_line: True, **invalid_cases},
    )


def test_parses_only_valid_timestamps(check):
    invalid_cases = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01",
    ]
    check(
        parse_timestamp("text"),
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            **dict.fromkeys(invalid_cases),
        },
    )


def test_extracts_link_targets(check):
    expected = {
        "[[B]] [[B]] [[ D ]] [[A|alias]]": ["B", "B", "D", "A|alias"],
        "[[File:x|see [[C]] too]]": ["File:x|see [[C"],
        "[[]] [[ ]] [[open": [],
        "[[a####b]] [[[c]]]": ["a####b", "[c"],
        **{
            f"[[cut{line_break}off]] [[E]]": ["E"]
            for line_break in "\n\r\x85\u2028\u2029"
        },
    }
    check(extract_link_targets("text"), expected)


def test_long_runs_of_brackets_and_spaces_parse_in_linear_time(check):
    long_target = f"a{' ' * 500_000}b"
    check(
        extract_link_targets("text"),
        {"[" * 1_000_000 + "\n[[end]]": ["end"], f"[[ {long_target} ]]": [long_target]},
    )


def test_canonicalizes_page_names(check):
    expected = {
        "a_b|x#y": "A b",
        " _c#x|y": "C",
        "élan": "élan",
        "#top": "",
        "iPod": "IPod",
    }
    check(canonical_name("text"), expected)


def test_detects_redirects(check):
    check(
        is_redirect("text"),
        {"#ReDirect[[A]]": True, " #REDIRECT [[A]]": False, "x\n#REDIRECT": False},
    )


def test_extracts_namespaces(check):
    expected = {
        "Help:": "Help",
        "File:a:b": "File",
        "Help": "Main",
        "help:a": "Main",
        "Talk:a": "Main",
    }
    check(namespace_of("text"), expected)


def test_splits_and_unquotes_csv_fields(check):
    long_field = 'a""' * 100_000
    expected = {
        'a, b ,,""': ["a", " b ", None, None],
        '"a,""b""",c\\': ['a,"b"', "c\\"],
        f'"{long_field}"': ['a"' * 100_000],
    }
    check(
        F.transform(split_fields("text"), unquoted),
        {**expected, **dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"'])},
    )


@pytest.mark.parametrize(
    ("key", "groups"),
    [
        (significant_key, [[0.0], [5e-324], [3.5e-323], [1e-310], [1e308]]),
        (significant_key, [[1.234567891e-20, 1.2345678912e-20], [1.234567892e-20]]),
        (
            significant_key,
            [
                [0.9999999999],
                [0.99999999999, 1.0],
                [1.0000000005 - 2e-16, 1.0000000005 + 2e-16],
            ],
        ),
        (
            decimal_key,
            [
                [0.001992187],
                [0.0019921875 - 1e-18, 0.0019921875 + 1e-18],
                [3.0, 3.0000000001],
                [1e12],
            ],
        ),
    ],
)
def test_sort_keys_tie_only_within_rounding_groups(spark, key, groups):
    rows = [
        (group_index, value)
        for group_index, group in enumerate(groups)
        for value in group
    ]
    df = spark.createDataFrame(rows, "at int, v double")
    sorted_rows = sorted(df.select(key("v"), "at").distinct().collect())
    assert [row.at for row in sorted_rows] == list(range(len(groups)))
    assert len({row[0] for row in sorted_rows}) == len(groups)
