"""Arrival ordering for rows from a file stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, unix_micros
from pyspark.sql.types import StructType

from snapshotlake.schemas import BIGINT, STRING, struct
from snapshotlake.sources.scratch import create_local_dataframe

ARRIVAL_FIELDS = ["file_modification_time", "file_name", "row_index"]

_FILE_OFFSETS_SCHEMA = struct(_modified=BIGINT, _file=STRING, _first_row=BIGINT)


def with_arrival_sequence(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an increasing sequence number if it is an ``ARRIVAL_FIELDS`` struct.

    Expects stored rows. A number is far cheaper than a file name to compare and shuffle. Collects
    one row per file to the driver.
    """
    data_type = df.schema[column].dataType if column in df.columns else None
    if not isinstance(data_type, StructType) or data_type.names != ARRIVAL_FIELDS:
        return df
    modified_at, file_name, row_index = (col(column)[field] for field in ARRIVAL_FIELDS)
    keys = {"_modified": unix_micros(modified_at), "_file": file_name}
    keyed_df = df.withColumns(keys)
    file_offsets = []
    offset = 0
    for *key, max_row_index in sorted(
        keyed_df.groupBy(*keys).agg(F.max(row_index)).collect()
    ):
        file_offsets.append((*key, offset))
        offset += max_row_index + 1
    joined_df = keyed_df.join(
        broadcast(
            create_local_dataframe(df.sparkSession, file_offsets, _FILE_OFFSETS_SCHEMA)
        ),
        list(keys),
    )
    return joined_df.withColumn(column, col("_first_row") + row_index).select(
        df.columns
    )
