"""Test the column functions on hand-picked values. The malformed text is synthetic."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftwell.functions import literals, numbers, payloads, text, times
from siftwell.retail.cleaning import normalize_description
from tests.support import collect_rows, settings, utc

EXAMPLES = {
    text.empty_to_null: {"": None, " ": " "},
    text.strip_symbols: {
        "a+$5 #x @y 😀": "a5 #x @y ",
        "a\tb\nc": "abc",
        "e\u0301\u00a0é": "e\u00a0é",
    },
    text.strip_apostrophes: {"it's ’so’": "its ’so’"},
    text.collapse_whitespace: {" a \t\x0b\r\nb\u00a0\u00a0": " a b\u00a0\u00a0"},
    text.strip_trailing_punctuation: {
        "a..": "a.",
        "a,": "a",
        "a.\n": "a.\n",
        "a!": "a!",
    },
    text.flatten_newlines: {"a\n\nb\r\n": "a  b\r "},
    text.tokenize: {
        " a  b\ta ": ("a", "b", "a"),
        "a\u00a0b|c": ("a\u00a0b|c",),
        " ": (),
    },
    text.extract_hashtags: {
        "#café and x#a_1": ("café", "a_1"),
        "#e\u0301x # ##b": ("e", "b"),
    },
    text.extract_account_names: {"@Ana, a@b_1é @": ("Ana", "b_1")},
    literals.wrap_bytes_literal: {"it's": "b'it's'", "": "b''"},
    literals.unwrap_bytes_literal: {
        "b'bob'": "bob",
        "bob": "bob",
        "b''": "",
        "b'": "b'",
        "b'a\n😀'": "a\n😀",
        "b'a'\n": "b'a'\n",
    },
    literals.unwrap_list_literal: {
        "['a', 'b']": "a, b",
        "[]": "",
        '["d\'E [x]"]': '"dE x"',
    },
    literals.quoted_items: {
        """['A, B', "d'E", '', '[x]']""": ("A, B", "d'E", "[x]"),
        """it's "so" """: ("so",),
        "plain": (),
    },
    numbers.parse_count: {
        "12.7": 12,
        "-3.5": -3,
        "007": 7,
        "9223372036854775807.9": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "1 204", " 1", "1\n", "1e3", "+1", "1.", "١", ""]
        ),
    },
    numbers.parse_decimal: {
        "-3.5": -3.5,
        "2": 2.0,
        **dict.fromkeys(["NaN", "Infinity", ".5", "1d"]),
    },
    times.parse_date: {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2020-2-9", "2020-02-29 ", "2020", "0000-01-01"]
        ),
    },
    times.leading_date: {
        "2020-08-24 junk": date(2020, 8, 24),
        "24/08/2020 08:00": None,
    },
    times.parse_utc: {
        "2020-03-08 02:30:00": utc("2020-03-08 02:30"),
        "1969-12-31 23:59:59": utc("1969-12-31 23:59:59"),
        **dict.fromkeys(["2020-03-08", "2020-03-08T02:30:00", "2020-03-08 23:59:60"]),
    },
    times.parse_month_first: {
        "3/7/2011 9:05": utc("2011-03-07 09:05"),
        "03/07/2011 09:05": utc("2011-03-07 09:05"),
        **dict.fromkeys(["junk", "25/11/2020 10:00", "2/30/2020 9:05", "3/7/2011 9:5"]),
    },
    payloads.split_fields: {"a||c|": ("a", "", "c", ""), "": ("",)},
    payloads.extract_track_id: {
        "https://m.example/track/Ab1?s=2": "Ab1",
        "/track/? /track/Z9 /track/Y": "Z9",
        "https://m.example/album/Ab1": "",
        "/TRACK/Ab1": "",
    },
    normalize_description: {
        "  red   mug. ": "RED MUG",
        "mug..": "MUG.",
        "mug ,": "MUG ",
        "\tweiß": " WEISS",
        ".": "",
    },
}


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        result
        for _, result in sorted(collect_rows(df.select("n", function(F.col("value")))))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_matches_examples_and_propagates_null(spark, function, ansi):
    examples = {**EXAMPLES[function], None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function, examples) == list(examples.values())


def test_split_field_distinguishes_missing_from_empty(spark):
    messages = ["a|b", "a|b|", "a|b|c|d"]
    third_fields = evaluate(
        spark, lambda column: payloads.split_field(column, 2), messages
    )
    assert third_fields == [None, "", "c"]


def test_join_fields_preserves_field_positions(spark):
    def build_payload(column):
        return payloads.join_fields(column, F.lit("x"), column)

    assert evaluate(spark, build_payload, [None, "a|b"]) == ["|x|", "ab|x|ab"]


def test_list_literals_skip_null_items(spark):
    lists = [["a", None, "a"], [None], [], None]
    actual = evaluate(spark, literals.wrap_list_literal, lists, "array<string>")
    assert actual == ["['a', 'a']", "[]", "[]", None]


def test_contains_all_requires_every_word_ignoring_case(spark):
    def contains_keywords(column):
        return text.contains_all(column, ["Com", "a.b"])

    assert evaluate(spark, contains_keywords, ["A.B welCOMe", "com axb", None]) == [
        True,
        False,
        None,
    ]
    with pytest.raises(ValueError, match="at least one word"):
        text.contains_all(F.lit(""), [])


def test_day_week_and_month_truncation_uses_utc(spark):
    def build_date_parts(timestamp):
        truncate_functions = (times.utc_day, times.utc_week, times.utc_month)
        return F.struct(
            times.format_utc(timestamp),
            *(truncate(timestamp) for truncate in truncate_functions),
        )

    timestamps = [utc("2020-11-01 00:00:00.9"), utc("1969-12-31 23:59:59.5")]
    assert evaluate(spark, build_date_parts, timestamps, "timestamp") == [
        (
            "2020-11-01 00:00:00",
            date(2020, 11, 1),
            date(2020, 10, 26),
            date(2020, 11, 1),
        ),
        (
            "1969-12-31 23:59:59",
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ),
    ]


@given(st.lists(st.binary(max_size=6), min_size=100, max_size=200))
@hypothesis_settings(max_examples=5, deadline=None, derandomize=True, database=None)
def test_decode_payload_matches_python_for_arbitrary_bytes(session, values):
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(session, payloads.decode_payload, values, "binary") == expected
