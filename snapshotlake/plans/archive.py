"""Compact an archive of many small JSON arrays into one snapshot per dataset and day.

Snapshots are JSON Lines. Each line contains a record's ``position``, the ``source_key`` of its
source object, and the verbatim ``record``.
"""

import json
import re
from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    format_string,
    from_json,
    isnotnull,
    length,
    lit,
    rtrim,
    substring,
    substring_index,
    to_json,
    when,
)

from snapshotlake.operators.census import build_shape_decoder
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.operators.ordering import number_rows
from snapshotlake.schemas import BIGINT, INT, STRING, struct
from snapshotlake.session import run_concurrently, pickle_package_by_value
from snapshotlake.sources.objects import with_key_parts
from snapshotlake.sources.quarantine import Quarantine
from snapshotlake.sources.scratch import materialized
from snapshotlake.sources.table import Table

pickle_package_by_value(__name__)

# Quarantine category for objects that were not republished.
SKIPPED_OBJECTS = "skipped_objects"

_DATE_PARTS = ("year", "month", "day")
_LINE_SCHEMA = struct(value=STRING, **dict.fromkeys(_DATE_PARTS, INT))
_RECORD_FIELD = ',"record":'
_SEPARATOR_PATTERN = re.compile(r"[\s,]*")


class Archive:
    """Snapshots under ``root``, with each dataset partitioned as ``PREFIX/year=Y/month=M/day=D``."""

    def __init__(self, spark: SparkSession, root: str, prefixes: Mapping[str, str]):
        self.prefixes = {
            dataset: prefix.strip("/") for dataset, prefix in prefixes.items()
        }
        for prefix in self.prefixes.values():
            parts = prefix.split("/")
            if {"", ".", ".."} & set(parts) or parts[1:2] == ["raw"]:
                raise ValueError(
                    f"{prefix!r} leaves the root or lies among the source objects"
                )
        if len(set(self.prefixes.values())) < len(self.prefixes):
            raise ValueError("each dataset needs a prefix of its own")
        self.spark = spark
        self.root = root
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def republish(self, objects: DataFrame, run_id: str) -> dict[str, int]:
        """Overwrite the date partitions with records in ``objects``; return counts per dataset.

        An object is listed in the quarantine under ``run_id`` if its key format is unrecognized,
        its dataset has no prefix, or its content is not a single JSON array.
        """
        is_eligible = isnotnull("snapshot_date") & col("dataset").isin(*self.prefixes)
        raw_records = arrow_udf(_extract_raw_records, "array<string>")(
            when(is_eligible, col("content"))
        )
        extracted = (
            with_key_parts(objects).withColumn("records", raw_records).drop("content")
        )
        with materialized(extracted) as parsed:
            reason = when(is_eligible, "content is not a JSON array").otherwise(
                "key is ignored"
            )
            skipped = parsed.where("records IS NULL").select(
                "object_key", reason.alias("reason")
            )
            self.quarantine.put(SKIPPED_OBJECTS, skipped, run_id)
            keys = ["dataset", "snapshot_date"]
            records = parsed.selectExpr(
                *keys, "object_key", "posexplode(records) AS (pos, record)"
            )
            numbered = number_rows(records, keys, ["object_key", "pos"], "position")

        header = to_json(F.struct("position", col("object_key").alias("source_key")))
        line = concat(rtrim(header, lit("}")), lit(_RECORD_FIELD), "record", lit("}"))
        partition_cols = {part: expr(f"{part}(snapshot_date)") for part in _DATE_PARTS}
        lines = numbered.withColumns({"value": line, **partition_cols})

        def write(dataset: str) -> tuple[str, int]:
            table = self._table(self.prefixes[dataset])
            in_dataset = col("dataset") == dataset
            return (
                dataset,
                table.write(lines.where(in_dataset), regroup=False).rows_written,
            )

        return dict(
            run_concurrently(
                self.spark, *(partial(write, name) for name in self.prefixes)
            )
        )

    def read(self) -> DataFrame:
        """Read all rows as ``folder``, ``position``, ``source_key``, ``mal_id`` and ``record``."""

        def read_lines(prefix: str, partitions: list | None = None) -> DataFrame:
            folder = format_string(
                "%s/year=%s/month=%s/day=%s", lit(prefix), *_DATE_PARTS
            )
            return (
                self._table(prefix)
                .read(partitions)
                .select(folder.alias("folder"), "value")
            )

        lines = reduce(
            DataFrame.union, map(read_lines, self.prefixes.values()), read_lines("", [])
        )
        header = substring_index("value", _RECORD_FIELD, 1)
        metadata = from_json(
            concat(header, lit("}")), "position bigint, source_key string"
        )
        record_start = length(header) + len(_RECORD_FIELD) + 1
        record = substring("value", record_start, length("value") - record_start)
        extracted = lines.select(
            "folder", metadata.alias("head"), record.alias("record")
        )
        parsed = with_parsed_json(extracted, "parsed", "record", struct(mal_id=BIGINT))
        return parsed.select("folder", "head.*", "parsed.mal_id", "record")

    def _table(self, prefix: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{prefix}",
            _LINE_SCHEMA,
            _DATE_PARTS,
            file_format="text",
        )


def _extract_raw_records(contents: pa.Array) -> pa.Array:
    """Extract records as raw text, since a Spark JSON round trip would lose numeric precision."""
    return pa.array(
        (_split_json_array(content.as_py()) for content in contents),
        pa.list_(pa.string()),
    )


def _split_json_array(content: str | None) -> list[str] | None:
    """Return each object in a JSON array as single-line text, or ``None`` if it is not an array."""
    decoder = build_shape_decoder()
    try:
        if not isinstance(decoder.decode(content or ""), list):
            return None
    except json.JSONDecodeError:
        return None
    body = content.strip()[1:-1].replace("\n", " ").replace("\r", " ")
    records = []
    end = 0
    while (start := _SEPARATOR_PATTERN.match(body, end).end()) < len(body):
        element, end = decoder.raw_decode(body, start)
        if isinstance(element, dict):
            records.append(body[start:end])
    return records
