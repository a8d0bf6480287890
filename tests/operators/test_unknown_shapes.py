"""Tests for flattening and profiling JSON with an unknown schema."""

from snapshotlake.operators.census import count_json_values
from snapshotlake.operators.flatten import conform_to_schema, flatten_json
from snapshotlake.schemas import BIGINT, STRING, struct
from tests.support import make_df, collect_sorted


def documents(spark, *json_strings):
    df = make_df(spark, "id int, text string", enumerate(json_strings))
    return df.selectExpr("id", "parse_json(text) AS data")


def test_flattens_nested_objects_and_preserves_arrays(spark):
    df = documents(
        spark,
        '{"total": 1, "a": {"total": 2, "b": {"c.d": "x"}}, "flags": [3, 1], "scores": [1]}',
        '{"a": null, "flags": []}',
        "7",
    )
    flat_df = flatten_json(df, "data", drop=["scores"])
    assert flat_df.dtypes == [
        ("id", "int"),
        ("a_b_c.d", "string"),
        ("a_total", "bigint"),
        ("flags", "array<bigint>"),
        ("total", "bigint"),
    ]
    assert collect_sorted(flat_df) == [
        (0, "x", 2, (3, 1), 1),
        (1, None, None, (), None),
        (2, *[None] * 4),
    ]


def test_mixed_type_field_preserves_all_values(spark):
    flat_df = flatten_json(
        documents(spark, '{"n": 12}', '{"n": "?"}', '{"n": 1.5}'), "data"
    )
    assert collect_sorted(flat_df.selectExpr("to_json(n)")) == [
        ('"?"',),
        ("1.5",),
        ("12",),
    ]
    typed_df = conform_to_schema(flat_df, struct(id=BIGINT, n=BIGINT, absent=STRING))
    assert collect_sorted(typed_df) == [(0, 12, None), (1, None, None), (2, None, None)]


def test_colliding_column_names_get_a_suffix(spark):
    flat_df = flatten_json(
        documents(spark, '{"id": 5, "total": 1, "Total": 2}'), "data"
    )
    assert flat_df.first().asDict() == {"id": 0, "id_2": 5, "total": 1, "Total_2": 2}


def test_paths_with_same_flattened_name_get_separate_columns(spark):
    df = documents(spark, '{"a": {"b": 1}, "a_b": 2}', '{"a": {"b": null}, "a_b": 9}')
    assert collect_sorted(flatten_json(df, "data"), "id", "a_b", "a_b_2") == [
        (0, 1, 2),
        (1, None, 9),
    ]


def test_number_exceeding_double_precision_is_not_rounded(spark):
    flat_df = flatten_json(
        documents(spark, '{"n": 123456789012345678901, "x": 0.5}'), "data"
    )
    assert collect_sorted(flat_df.selectExpr("to_json(n)", "x")) == [
        ("123456789012345678901", 0.5)
    ]


def test_count_json_values_handles_arbitrary_length_integers(spark):
    arrays_df = make_df(spark, "text string", [('[{"a": ' + "9" * 10_000 + "}]",)])
    assert collect_sorted(count_json_values(arrays_df, "text", [])) == [
        ("a", "integer", 1)
    ]


def test_count_json_values_groups_by_path_and_type(spark):
    texts = [
        '[{"a": [[1, 2.0], {"b": null}]}, 3, {"a": 1e2}]',
        '[{"a": NaN}]',
        '[{"a": 1}',
        None,
    ]
    arrays_df = make_df(spark, "source int, text string", [(1, text) for text in texts])
    assert collect_sorted(
        count_json_values(arrays_df, "text", ["source"]).drop("source")
    ) == [
        ("a", "array", 1),
        ("a", "float", 1),
        ("a[]", "array", 1),
        ("a[]", "object", 1),
        ("a[].b", "null", 1),
        ("a[][]", "float", 1),
        ("a[][]", "integer", 1),
    ]
