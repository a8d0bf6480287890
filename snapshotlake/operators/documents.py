"""Parse JSON string columns once per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import DataType

from snapshotlake.functions.json_values import parse_strict_json


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: DataType
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` using the strict rules in ``json_values``.

    The optimizer inlines an ordinary expression into every filter that references it, which would
    parse each string several times. Wrapping it in a generator acts as an optimization barrier.
    """
    return df.withColumn(
        output_col, explode(array(parse_strict_json(col(json_col), schema)))
    )
