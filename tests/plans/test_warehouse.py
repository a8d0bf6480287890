"""Tests for the warehouse, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from snapshotlake import schemas
from snapshotlake.operators.picks import find_rows_to_insert
from snapshotlake.operators.rules import ConstraintViolation
from snapshotlake.plans.atomic_loads import REJECTED_DOCUMENTS, apply_load
from snapshotlake.plans.warehouse import Warehouse
from snapshotlake.sources.catalog import CatalogTable
from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_10,
    noon,
    make_staged_document,
    make_staged_title,
    statistics,
)
from tests.support import (
    make_df,
    simulate_uncommitted_append,
    get_physical_plan,
    collect_sorted,
    stopped_at,
)

TITLES = [
    make_staged_title(
        DAY_1, 1, "Alpha", airing=True, aired_from="2020-04-03T00:00:00+09:00"
    ),
    make_staged_title(DAY_2, 1, "Alpha"),
    make_staged_title(DAY_2, 2, "Beta", favorites=99),
    make_staged_title(DAY_1, 2, "Beta", favorites=20),
    make_staged_title(DAY_1, 4, None),
    make_staged_title(DAY_1, 5, "Undated", aired_to="unknown"),
]
DOCUMENTS = [
    make_staged_document(DAY_1, 1, 10, {9: 1, 10: 3}),
    make_staged_document(DAY_2, 1, 10.5, {8: 1, 9: 1, 10: 2}),
    make_staged_document(DAY_10, 1, 10, {9: 2, 10: 4}),
    make_staged_document(DAY_1, 2, 2),
    make_staged_document(DAY_1, 3, "1", {7: 1, 8: True}),
    (6, "{cut off on purpose", None),
]

# Title 1 has two versions and no new counters on day 10. Title 2 has no votes; title 3 has no name.
REPORT = [(1, DAY_1, 10, None, 1, 3)] * 2 + [(1, DAY_2, 11, 1, None, 2)] * 2
COUNTS = {"titles": 3, "counters": 3, "scores": 7, "report": 4}


def stage_samples(warehouse):
    for table, rows in zip(warehouse.staging_tables, (TITLES, DOCUMENTS), strict=True):
        table.append(make_df(warehouse.spark, table.spec.schema, rows))
    return warehouse


def report_rows(warehouse):
    report_df = warehouse.spark.table(warehouse.report.table.name)
    return collect_sorted(report_df, "anime_id", "load_date", "total", "8", "9", "10")


def sizes(warehouse):
    return [table.read().count() for table in warehouse.tables]


def test_load_promotes_new_rows_and_records_rejection_reasons(warehouse):
    assert stage_samples(warehouse).load() == COUNTS
    assert report_rows(warehouse) == REPORT
    assert collect_sorted(warehouse.titles.read(), "id", "favorites", "aired_from") == [
        (1, None, None),
        (1, None, date(2020, 4, 3)),
        (2, 20, None),
    ]
    reasons = {
        kind: [
            reason
            for (reason,) in collect_sorted(warehouse.quarantine.read(kind), "reason")
        ]
        for kind in ("refused_titles", "refused_counters", "refused_scores")
    }
    assert reasons == {
        "refused_titles": ["aired_to is not a date", "title is null"],
        "refused_counters": ["not a JSON object", "total is not a number in range"],
        "refused_scores": ["not a JSON object", "votes is not a number in range"],
    }
    assert warehouse.load() == {"titles": 0, "counters": 0, "scores": 0, "report": 4}
    assert sizes(warehouse) == [0, 0, 3, 3, 7]


@pytest.mark.parametrize(
    ("owner", "step"),
    [(CatalogTable, "append"), (Warehouse, "refresh_report"), (CatalogTable, "clear")],
)
def test_interrupted_load_completes_on_restart(warehouse, owner, step):
    stage_samples(warehouse)
    with stopped_at(owner, step, after=True):
        warehouse.load()
    if step != "clear":
        assert sizes(warehouse)[:2] == [len(TITLES), len(DOCUMENTS)]
    warehouse.load()
    assert sizes(warehouse) == [0, 0, 3, 3, 7]
    assert report_rows(warehouse) == REPORT
    assert warehouse.quarantine.read("refused_titles").count() == 2


def test_load_after_uncommitted_append_does_not_duplicate_rows(spark, warehouse):
    uncommitted_df = make_df(
        spark, schemas.SCORE_HISTORY, [(1, 9, 1, 50.0, noon(DAY_1))]
    )
    simulate_uncommitted_append(uncommitted_df, warehouse.scores.path)
    stage_samples(warehouse).load()
    assert sizes(warehouse) == [0, 0, 3, 3, 7]


def test_title_grain_report_uses_latest_votes_and_earliest_date(spark, folder, prefix):
    warehouse = Warehouse(spark, folder, prefix, grain="title").create()
    stage_samples(warehouse).load()
    assert report_rows(warehouse) == [(1, DAY_1, 10, 1, 2, 4)] * 2


def test_existing_key_check_uses_bucketed_history_scan(spark, folder, prefix):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, folder, prefix, buckets=8).create()
    assert stage_samples(warehouse).load() == COUNTS
    for history in warehouse.history_tables:
        candidates_df = history.snapshot()
        plan = get_physical_plan(
            find_rows_to_insert(
                history.read(), candidates_df, history.spec.key, ["load_date"]
            )
        )
        assert "Bucketed: true" in plan


def test_tables_have_comments_and_reset_clears_only_own_warehouse(
    spark, warehouse, folder
):
    for table in warehouse.tables:
        assert spark.table(table.name).dtypes == table.snapshot().dtypes
        assert spark.catalog.getTable(table.name).description
        assert all(
            field.metadata["comment"] for field in spark.table(table.name).schema
        )
    assert spark.catalog.getDatabase(f"{warehouse.prefix}anime").description

    other_warehouse = stage_samples(
        Warehouse(spark, f"{folder}/other", f"other_{warehouse.prefix}").create()
    )
    stage_samples(warehouse).load(clear_staging=False)
    assert sizes(warehouse.create()) == [6, 6, 3, 3, 7]
    assert sizes(warehouse.reset()) == [0] * 5
    assert report_rows(warehouse) == []
    assert other_warehouse.staged_titles.read().count() == 6


def test_reset_rejects_externally_created_namespace(spark, folder, prefix):
    spark.sql(f"CREATE NAMESPACE {prefix}anime")
    with pytest.raises(PermissionError):
        Warehouse(spark, folder, prefix).reset()


def test_check_keys_raises_for_duplicate_keys(spark, warehouse):
    warehouse.titles.append(make_df(spark, schemas.TITLE_HISTORY, [TITLES[1]] * 2))
    with pytest.raises(
        ConstraintViolation, match="all_anime has 1 null or repeated keys"
    ):
        warehouse.check_keys()


def test_apply_load_is_atomic_across_restarts(spark, warehouse):
    def load_stats(documents, run_id):
        return apply_load(
            warehouse, "stats", make_df(spark, schemas.STAGED_STATS, documents), run_id
        )

    with pytest.raises(ConstraintViolation, match="1 bad rows"):
        load_stats([DOCUMENTS[0], DOCUMENTS[4]], "bad")
    assert sizes(warehouse) == [0] * 5
    assert warehouse.quarantine.read(REJECTED_DOCUMENTS).count() == 1

    # The first two appends write to staging; the next three write to the history tables.
    with stopped_at(CatalogTable, "append", call=5):
        load_stats(DOCUMENTS[:1], "good")
    assert load_stats(DOCUMENTS[:1], "good") == {
        "new_titles": 0,
        "new_counters": 1,
        "new_buckets": 2,
    }
    assert sizes(warehouse) == [0, 1, 0, 1, 2]
