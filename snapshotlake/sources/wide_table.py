"""A partitioned table with schema evolution: each new JSON field becomes a column."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructField, StructType

from snapshotlake.operators.flatten import (
    FlattenedField,
    infer_new_fields,
    with_field_columns,
)
from snapshotlake.sources.table import MERGED_ROWS, Table, WriteReport

# Shredding would store a variant column's integer and fractional values as one numeric type.
NO_SHREDDING_CONF = {"spark.sql.variant.inferShreddingSchema": "false"}


class WideTable(Table):
    """A table whose ``declared_columns``, and any added later, each map to one JSON field.

    Added fields are recorded in the table's directory. Columns never change name or type, so older
    files need no rewrite and return null for columns added after they were written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        declared_columns: Collection[str],
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by, sort_by)
        self.fields = [
            FlattenedField((name,), name, schema[name].dataType)
            for name in declared_columns
        ]
        self._declared = set(schema.names)
        for marker in self._storage.numbered_markers(f"{path}/_fields"):
            field_specs = json.loads(self._storage.read_marker(marker))
            self._add(
                [
                    FlattenedField(tuple(field_path), name, DataType.fromDDL(ddl))
                    for field_path, name, ddl in field_specs
                ]
            )

    def flattened(
        self, df: DataFrame, column: str, drop: Collection[str] = ()
    ) -> DataFrame:
        """Flatten a JSON object column into the table's columns, adding new fields to the schema."""
        if new_fields := infer_new_fields(
            df, column, drop, self.fields, [*self.schema.names, MERGED_ROWS]
        ):
            field_specs = [
                (field.path, field.column, field.type.simpleString())
                for field in new_fields
            ]
            self._storage.add_numbered_marker(
                f"{self.path}/_fields", json.dumps(field_specs)
            )
            self._add(new_fields)
            self._announce_columns()
        return with_field_columns(df, column, self.fields)

    def register(self, name: str, comment: str) -> None:
        """Register the table in the Spark catalog, including existing and future columns."""
        super().register(name, comment)
        self._announce_columns()

    def _save(
        self, df: DataFrame, path: str, regroup: bool = True, append: bool = False
    ) -> WriteReport:
        """Write a DataFrame, filling any inferred columns that it lacks with nulls."""
        provided_columns = self._declared | set(df.columns)
        missing_fields = (
            field for field in self.schema if field.name not in provided_columns
        )
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        return super()._save(df.withColumns(null_columns), path, regroup, append)

    def _add(self, fields: Sequence[FlattenedField]) -> None:
        self.fields += fields
        self.schema = StructType(
            [*self.schema, *(StructField(f.column, f.type) for f in fields)]
        )

    def _announce_columns(self) -> None:
        if self.name and len(self.schema) > len(self._declared):
            registered_columns = self.spark.table(self.name).columns
            if missing := StructType(
                [f for f in self.schema if f.name not in registered_columns]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toDDL()})"
                )
