"""Tests for per-key row selection, rule validation and table diffs."""

import pytest
from pyspark.sql.functions import col, count

from snapshotlake.operators.changes import diff_rows, classify_upsert_actions
from snapshotlake.operators.picks import (
    find_rows_to_insert,
    first_per_key,
    last_per_key,
    top_n_per_key,
)
from snapshotlake.operators.rules import (
    ConstraintViolation,
    first_violated_rule,
    require_key,
    explode_violations,
)
from tests.support import make_df, get_physical_plan, collect_sorted

SCHEMA = "key int, at int, name string"


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = make_df(
        spark, SCHEMA, [(1, None, "a"), (1, 2, "b"), (1, 3, None), (None, 1, "c")]
    )
    assert collect_sorted(first_per_key(df, ["key"], ["at"])) == [
        (None, 1, "c"),
        (1, None, "a"),
    ]
    latest_df = last_per_key(df, ["key"], ["at"], rows=count("*"))
    assert collect_sorted(latest_df) == [(None, 1, "c", 1), (1, 3, None, 3)]


def test_per_key_selection_reduces_rows_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id AS at")
    assert "partial_max_by" in get_physical_plan(last_per_key(df, ["key"], ["at"]))
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_key(df, ["key"], ["at"], 3)
    )


def test_find_rows_to_insert_skips_existing_keys_and_keeps_earliest_candidate(spark):
    existing_df = make_df(spark, SCHEMA, [(1, 9, "stored")])
    candidates = [
        (1, 0, "earlier"),
        (2, None, "a"),
        (2, 5, None),
        (2, 5, "z"),
        (3, None, None),
    ]
    inserts_df = find_rows_to_insert(
        existing_df, make_df(spark, SCHEMA, candidates * 2), ["key"], ["at", "name"]
    )
    assert collect_sorted(inserts_df) == [(2, 5, "z"), (3, None, None)]


def test_null_condition_is_not_a_violation(spark):
    df = make_df(spark, "n int", [(None,), (1,), (-3,), (2,)])
    rules = {"negative": col("n") < 0, "odd": col("n") % 2 != 0}
    assert collect_sorted(explode_violations(df, rules)) == [
        (-3, "negative"),
        (-3, "odd"),
        (1, "odd"),
    ]
    reasons = collect_sorted(df.select("n", first_violated_rule(rules)))
    assert reasons == [(None, None), (-3, "negative"), (1, "odd"), (2, None)]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_require_key_rejects_null_or_duplicate_keys(spark, keys):
    with pytest.raises(ConstraintViolation, match="things has 1 null or repeated keys"):
        require_key(
            make_df(spark, "key int", [(key,) for key in keys]), ["key"], "things"
        )


def test_change_detection_counts_duplicates_and_is_null_safe(spark):
    old_df = make_df(spark, "n int", [(None,), (1,), (1,), (2,)])
    new_df = make_df(spark, "n int", [(None,), (1,), (3,), (3,)])
    assert collect_sorted(diff_rows(old_df, new_df)) == [(1, -1), (2, -1), (3, 2)]
    actions = collect_sorted(
        classify_upsert_actions(old_df.dropna(), new_df.dropna(), ["n"])
    )
    assert actions == [(1, "updated"), (2, "kept"), (3, "inserted")]
