"""A keyed merge-on-read table for frequent small upserts that write only the incoming rows."""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapshotlake.sources.storage import Storage

MAX_LAYERS = 6

Layer = dict
"""Layer metadata: its ``slot`` (directory number) and any fields added by its writer."""


class LayeredTable:
    """A table of Parquet layers, where newer layers supersede older rows with the same key.

    Each write goes to an unused slot and becomes visible only once a version marker lists it, so
    an interrupted write leaves the table unchanged. Keys must not be null. Concurrent writers are
    not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._storage = Storage(spark)

    def layers(self) -> list[Layer]:
        """Return the current layers, oldest first, or an empty list if nothing was ever written."""
        versions = self._storage.numbered_markers(f"{self.path}/_versions")
        return json.loads(self._storage.read_marker(versions[-1])) if versions else []

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._newest([self._scan(layer) for layer in self.layers()])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._commit([self._added(rows, beside=self.layers())])

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing all existing rows with the same keys.

        When there are more than ``MAX_LAYERS`` layers, the small, recent ones are compacted. A
        large layer is included only once the newer layers together match its size, so each row
        is rewritten a logarithmic number of times.
        """
        layers = self.layers()
        layers.append(self._added(rows, beside=layers))
        if len(layers) > MAX_LAYERS:
            sizes = [self._storage.size(self._folder(layer)) for layer in layers]
            compactable_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start = min(next(compactable_indices, len(layers)), len(layers) - 2)
            compacted_df = self._newest([self._scan(layer) for layer in layers[start:]])
            layers[start:] = [self._added(compacted_df, beside=layers)]
        self._commit(layers)

    def _write(self, rows: DataFrame, folder: str) -> dict:
        """Write a layer's data files and return any additional layer metadata."""
        rows.hint("rebalance").sortWithinPartitions(*self.keys).write.parquet(
            folder, "overwrite"
        )
        return {}

    def _scan(self, layer: Layer) -> DataFrame:
        layer_df = self.spark.read.schema(self.schema).parquet(self._folder(layer))
        return layer_df.select(*self.schema.names)

    def _newest(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        visible_dfs = [self.spark.read.schema(self.schema).parquet()]
        for i, df in enumerate(layer_dfs):
            if newer_keys := [
                newer_df.select(*self.keys) for newer_df in layer_dfs[i + 1 :]
            ]:
                df = df.join(
                    reduce(DataFrame.union, newer_keys), self.keys, "left_anti"
                )
            visible_dfs.append(df.select(*self.schema.names))
        return reduce(DataFrame.union, visible_dfs[1:] or visible_dfs)

    def _added(self, rows: DataFrame, beside: Sequence[Layer]) -> Layer:
        used_slots = {layer["slot"] for layer in beside}
        layer = {"slot": next(slot for slot in count() if slot not in used_slots)}
        return layer | self._write(rows.select(*self.schema.names), self._folder(layer))

    def _commit(self, layers: Sequence[Layer]) -> None:
        self._storage.add_numbered_marker(f"{self.path}/_versions", json.dumps(layers))

    def _folder(self, layer: Layer) -> str:
        return f"{self.path}/layer-{layer['slot']}"
