import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from linemill.functions.dates import parse_day
from linemill.functions.numbers import parse_int
from linemill.functions.paths import base_name, decode_uri, parent_folder, stem
from linemill.functions.text import identifiers, format_key_value_line, words
from linemill.operators.aggregates import group_average, table_average
from linemill.operators.tokens import identifier_count
from tests.helpers import INT_MAX, INT_MIN, to_multiset, frame, settings

texts = st.lists(
    st.text("aZ_9$ \t\n\r\f\x0b\x85\xa0é李😀", max_size=12), min_size=20, max_size=40
)


def evaluate(spark, column_func, values):
    df = frame(spark, [(value,) for value in values], "text string")
    return [row[0] for row in df.select(column_func("text")).collect()]


@hypothesis_settings(max_examples=10, deadline=None)
@given(texts)
def test_words_split_only_on_the_five_whitespace_delimiters(spark, values):
    assert evaluate(spark, words, values) == [
        re.findall("[^ \t\n\r\f]+", v) for v in values
    ]


@hypothesis_settings(max_examples=10, deadline=None)
@given(texts)
def test_identifiers_are_whole_ascii_tokens_starting_with_uppercase(spark, values):
    token_lists = [re.findall("[A-Za-z0-9_]+", value) for value in values]
    expected = [
        [token for token in tokens if token[0].isupper()] for tokens in token_lists
    ]
    assert evaluate(spark, identifiers, values) == expected


def test_identifier_count_accepts_custom_pattern(spark):
    lines_df = frame(spark, [("MAX_SIZE = Max(MAX_SIZE, xMIN)",)], "line string")
    assert to_multiset(identifier_count(lines_df, pattern="[A-Z_]+")) == to_multiset(
        [("MAX_SIZE", 2)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_is_strict_regardless_of_ansi_mode(spark, ansi):
    valid = {
        "+007": 7,
        "-0": 0,
        str(INT_MAX): INT_MAX,
        str(INT_MIN): INT_MIN,
        "0" * 40: 0,
    }
    invalid = [
        None,
        "",
        " 5",
        "5\n",
        "8.0",
        "1e1",
        "-",
        "５",
        str(INT_MAX + 1),
        str(INT_MIN - 1),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_int, [*valid, *invalid]) == [*valid.values()] + [
            None
        ] * len(invalid)


def test_parse_day_returns_null_for_invalid_or_incomplete_dates(spark):
    invalid = [
        "2023-2-29",
        "2024-1",
        "24-1-5",
        "2024-1-5T00",
        "2024-001-5",
        "0000-1-1",
        None,
    ]
    actual = evaluate(spark, parse_day, ["2024-2-29", "2024-01-05", *invalid])
    assert actual == [date(2024, 2, 29), date(2024, 1, 5)] + [None] * len(invalid)


def test_path_parsing_functions(spark):
    paths = ["/a/b.txt/c.txt.txt", "bare", "/top.txt\n"]
    assert evaluate(spark, base_name, paths) == ["c.txt.txt", "bare", "top.txt\n"]
    assert evaluate(spark, lambda p: stem(p, ".txt"), paths) == [
        "c.txt",
        "bare",
        "top.txt\n",
    ]
    assert evaluate(spark, parent_folder, paths) == ["/a/b.txt", "", ""]
    assert evaluate(spark, decode_uri, ["a+b%20c%25"]) == ["a+b c%"]


def test_key_value_line_omits_tab_only_for_null_value(spark):
    df = frame(
        spark, [("k", '"v"'), ("k", ""), ("k", None), (None, "v")], "k string, v string"
    )
    lines = [row[0] for row in df.select(format_key_value_line("k", "v")).collect()]
    assert lines == ['k\t"v"', "k\t", "k", "\tv"]


def test_group_average_truncates_toward_zero_and_ignores_nulls(spark):
    rows = [("low", -3), ("low", -4), ("big", None), ("no", None)] + [
        ("big", INT_MAX)
    ] * 2
    averages_df = group_average(
        frame(spark, rows, "name string, score int"), ["name"], "score"
    )
    assert to_multiset(averages_df) == to_multiset(
        [("low", -3), ("big", INT_MAX), ("no", None)]
    )


def test_table_average_returns_no_rows_for_all_null_input(spark):
    assert (
        table_average(frame(spark, [(None,)], "age int"), "age", "all").collect() == []
    )
