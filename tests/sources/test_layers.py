"""A layered table returns the latest rows per key and limits rewrites on small upserts."""

from snapshotlake.schemas import INT, struct
from snapshotlake.sources import layers
from snapshotlake.sources.layers import LayeredTable
from snapshotlake.sources.storage import Storage
from tests.support import list_data_files, make_df, collect_sorted, stopped_at

SCHEMA = struct(key=INT, value=INT)


def test_small_upserts_are_compacted_without_rewriting_base_layer(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    table = LayeredTable(spark, folder, SCHEMA, ["key"])
    expected = dict.fromkeys(range(5_000), 0)
    assert collect_sorted(table.read()) == []
    table.replace(make_df(spark, SCHEMA, expected.items()))
    base_files = list_data_files(folder)
    for step in range(1, 5):
        changes = {step: step, step + 1: None, -step: step}
        table.upsert(make_df(spark, SCHEMA, changes.items()))
        expected |= changes
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert base_files < list_data_files(folder) and len(table.layers()) <= 3


def test_interrupted_write_is_ignored_and_multiple_rows_per_key_are_kept(spark, folder):
    table = LayeredTable(spark, folder, SCHEMA, ["key"])
    table.upsert(make_df(spark, SCHEMA, [(1, 1), (1, 1), (2, 1)]))
    with stopped_at(Storage, "write_marker"):
        table.replace(make_df(spark, SCHEMA, [(9, 9)]))
    table.upsert(make_df(spark, SCHEMA, [(2, 2), (2, 3)]))
    assert collect_sorted(table.read()) == [(1, 1), (1, 1), (2, 2), (2, 3)]
