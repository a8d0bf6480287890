"""Tests for strictly typed JSON parsing. The malformed inputs are synthetic."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType

from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, struct
from tests.support import make_df, get_physical_plan, collect_sorted


def parse(spark, texts, as_type):
    df = make_df(spark, "number int, text string", enumerate(texts))
    parsed_df = with_parsed_json(df, "value", "text", as_type)
    return [value for _, value in collect_sorted(parsed_df, "number", "value")]


@pytest.mark.parametrize(
    ("as_type", "expected"),
    [
        (
            BIGINT,
            {"7": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(2**63): None, "7.0": None},
        ),
        (
            INT,
            {"7.0": 7, "2.5": 3, "-2.5": -3, "0.49999999999999999999": 0, "1e2": 100},
        ),
        (INT, {"2147483647.4": 2**31 - 1, "2147483647.5": None, "-2147483648.5": None}),
        (
            DOUBLE,
            {"5": 5.0, "12.50": 12.5, "1e-3": 0.001, '"NaN"': None, '"1.5"': None},
        ),
        (STRING, {'"7"': "7", "7": None, '""': "", r'"a\né\"😀"': 'a\né"😀'}),
        (BOOLEAN, {"false": False, "1": None, '"true"': None}),
    ],
)
def test_value_is_null_unless_json_type_matches_schema(spark, as_type, expected):
    expected = {**expected, "null": None, "[1]": None, "{}": None}
    if as_type in (BIGINT, INT, DOUBLE):
        expected |= {'"7"': None, '""': None, "true": None}
    texts = [f'{{"x": {text}, "after": 1}}' for text in expected]
    values = parse(spark, texts, struct(x=as_type, after=BIGINT))
    assert values == [(value, 1) for value in expected.values()]


@pytest.mark.parametrize("as_type", [struct(x=BIGINT), struct(x=STRING)])
def test_malformed_or_non_object_json_parses_to_null(spark, as_type):
    invalid_texts = [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '[{"x": 1}]',
            '{"x": 1',
            '{"x": 1} tail',
            '{"x": 1}{"x": 2}',
        ],
        *[
            '{"x": 1},{"x": 2}',
            '{"x": 1}]',
            '{"x": 1}],"seal":0}',
            '{"x": 1,}',
            "{'x': 1}",
        ],
        *[
            '{"x": 01}',
            '{"x": 1, "y": NaN}',
            '{"x": 1, "y": "raw\nbreak"}',
            '{"x": 1} // note',
        ],
    ]
    assert parse(spark, invalid_texts, as_type) == [None] * len(invalid_texts)


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    texts = [
        '{"X": 1}',
        '{"x": 1, "x": 2}',
        '{"x": "a", "x": 2}',
        '{"y": {"x": 1}}',
        " {} \n",
    ]
    assert parse(spark, texts, struct(x=BIGINT)) == [
        (None,),
        (2,),
        (2,),
        (None,),
        (None,),
    ]


def test_invalid_array_element_becomes_null_without_affecting_others(spark):
    texts = [
        '[{"x": 1}, 5, null, {"x": "2"}, [], {"x": 3}]',
        "[]",
        '{"x": 1}',
        '[{"x": 1}, {',
    ]
    assert parse(spark, texts, ArrayType(struct(x=BIGINT))) == [
        ((1,), None, None, (None,), None, (3,)),
        (),
        None,
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(2**32), 2**32, places=1), min_size=30))
def test_integers_are_rounded_half_away_from_zero(spark, numbers):
    rounded = [int(number.quantize(Decimal(1), ROUND_HALF_UP)) for number in numbers]
    expected = [(n if -(2**31) <= n < 2**31 else None,) for n in rounded]
    assert (
        parse(spark, [f'{{"x": {number}}}' for number in numbers], struct(x=INT))
        == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=30), st.booleans())
def test_strings_round_trip_through_json_escaping(spark, values, ensure_ascii):
    texts = [json.dumps({"x": value}, ensure_ascii=ensure_ascii) for value in values]
    assert parse(spark, texts, struct(x=STRING)) == [(value,) for value in values]


def test_filters_do_not_reparse_json(spark):
    json_df = spark.range(3).selectExpr("to_json(struct(id AS a, id AS b)) AS text")
    parsed_df = with_parsed_json(json_df, "value", "text", struct(a=BIGINT, b=BIGINT))
    filtered_df = parsed_df.where("value.a > 0 AND value.b > 1").select("value.*")
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(parsed_df).count("from_json")
        > 0
    )
