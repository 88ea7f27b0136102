import sys
from datetime import UTC, datetime
from math import inf, nan

import pytest
from hypothesis import given, settings, strategies

from reelwright.functions.columns import literal
from reelwright.functions.documents import extract_field, parse_json_object
from reelwright.functions.list_literals import is_list_literal, parse_list_literal
from reelwright.functions.numbers import round_half_even, is_finite
from reelwright.functions.text import bigrams, tokenize_letters, strip
from reelwright.functions.times import as_utc, utc_hour, utc_month
from reelwright.plans.loading import parse_list_literals
from tests.support import make_df, rows_of


def evaluate(spark, expression: str, values: list, data_type: str = "string") -> list:
    """Evaluate a SQL expression for each value, exposed as column ``x``."""
    df = make_df(spark, f"id int, x {data_type}", enumerate(values))
    return [result for _, result in rows_of(df.selectExpr("id", expression))]


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's \\ ${env:HOME} \n é",
        -(2**63),
        0.1,
        -inf,
        True,
        None,
        [1, 2],
        datetime(1969, 1, 2, tzinfo=UTC),
    ]
    columns = [
        f"{literal(value)} AS value_{index}" for index, value in enumerate(values)
    ]
    assert rows_of(spark.range(1).selectExpr(*columns)) == [tuple(values)]


def test_round_half_even_rounds_ties_to_even_digit(spark):
    values = [2.125, 2.375, 2.345, -0.125, 1e308, None]
    assert evaluate(spark, round_half_even("x", 2), values, "double") == [
        2.12,
        2.38,
        2.35,
        -0.12,
        1e308,
        None,
    ]


def test_is_finite_rejects_nan_infinity_and_null(spark):
    assert (
        evaluate(spark, is_finite("x"), [1e308, nan, inf, -inf, None], "double")
        == [True] + [False] * 4
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and chr(code) not in separators
    )
    values = [f"{spaces}a b{spaces}", spaces, "\u200ba\x1f"]
    assert evaluate(spark, strip("x"), values) == ["a b", "", "\u200ba\x1f"]


def test_tokenize_letters_drops_unsupported_characters_without_splitting_words(spark):
    tokens = evaluate(
        spark, tokenize_letters("x", 3), ["Don't\u00a0STOP—now, naïve r2d2 of 1999", ""]
    )
    assert tokens == [["dont", "stopnow", "nave"], []]


def test_bigrams_pair_adjacent_tokens(spark):
    pairs = evaluate(spark, bigrams("x"), [[], ["a"], ["a", "b", "a"]], "array<string>")
    assert pairs == [[], [], ["a b", "b a"]]


def test_calendar_fields_are_in_utc_even_before_1970(spark):
    timestamps = [as_utc("1969-12-31T23:59:59"), as_utc("2024-03-01T00:30+01:00")]
    assert evaluate(spark, utc_hour("x"), timestamps, "timestamp") == [23, 23]
    assert evaluate(spark, f"string({utc_month('x')})", timestamps, "timestamp") == [
        "1969-12-01",
        "2024-02-01",
    ]


def test_parse_json_object_accepts_only_well_formed_non_empty_objects(spark):
    # Synthetic payloads; all but the first two are deliberately invalid.
    valid = ['{"a": null}', ' \n{ "a": [1, {"b": "}"}]}\t']
    invalid = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},5',
        '{"a":1}]',
        '{"a":[1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ["{}", '[{"a":1}]', "null", "", None]
    assert evaluate(
        spark, f"{parse_json_object('x')} IS NOT NULL", valid + invalid
    ) == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("shape", "wanted"),
    [
        ("string", [None, None, "7", None, None, None]),
        ("int", [7, None, None, None, None, None]),
        ("double", [7.0, 7.5, None, None, 2.0**40, None]),
        ("boolean", [None, None, None, True, None, None]),
        ([{"n": "int"}], [[], [], [], [], [], [{"n": 1}, {"n": None}, {"n": None}]]),
    ],
)
def test_extract_field_treats_type_mismatch_as_missing(spark, shape, wanted):
    values = ["7", "7.5", '"7"', "true", str(2**40), '[{"n": 1}, {"n": "1"}, 3]']
    documents = [f'{{"a": {{"b": {value}}}}}' for value in values]
    assert (
        evaluate(spark, extract_field("parse_json(x)", "a.b", shape), documents)
        == wanted
    )


def test_extract_field_parses_integers_in_any_notation(spark):
    values = ["120.0", "1.5e7", "-0.0", "9007199254740993", "120.5", "1e-3", "1e19"]
    parsed = evaluate(
        spark,
        extract_field("parse_json(x)", "a", "bigint"),
        [f'{{"a": {value}}}' for value in values],
    )
    assert parsed == [120, 15_000_000, 0, 9007199254740993, None, None, None]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text(), max_size=3), min_size=10, max_size=30
    )
)
def test_parse_list_literal_round_trips_repr(spark, lists):
    assert evaluate(spark, parse_list_literal("x"), list(map(repr, lists))) == lists


def test_parse_list_literal_handles_escapes(spark):
    text = r""" [ 'a\'b' ,"c\"d, [e]",'\\n\n', '\xe9\ufeff\U0001F600', '\q\x4😀\\U00110000', '' ] """
    expected = ["a'b", 'c"d, [e]', "\\n\n", "é\ufeff😀", r"\q\x4😀\U00110000", ""]
    assert evaluate(spark, parse_list_literal("x"), [text]) == [expected]


def test_invalid_list_literals_are_rejected(spark):
    # Synthetic inputs; the function call must be rejected, not executed.
    texts = [
        None,
        "nan",
        "'a'",
        "['a'",
        "['a',]",
        "['a' 'b']",
        "[1]",
        r"['a\']",
        "['a']\n",
        "[print('a')]",
    ]
    texts += [r"['\U00110000']", r"['a', '\UFFFFFFFF']"]
    assert not any(evaluate(spark, is_list_literal("x"), texts))
    assert evaluate(spark, parse_list_literal("x"), texts) == [[]] * len(texts)


def test_long_list_literals_are_not_truncated(spark):
    strings = ["it's\t" * 20_000, *map(str, range(20_000))]
    assert evaluate(spark, parse_list_literal("x"), [repr(strings)]) == [strings]


def test_parses_new_movie_keywords(spark, odd_dir):
    expected = [(-3, [], False), (-2, [], False), (-1, [], False), (1, ["a"], True)]
    assert rows_of(parse_list_literals(spark, odd_dir)) == expected
