"""Strict JSON parsing: a value is kept only if its JSON type matches the column type.

Spark's built-in conversions are either too lenient (``"7"`` and ``true`` are coerced to numbers,
trailing text is ignored) or drop valid values along with an invalid one. This module nulls out each
mismatched value individually. Accepted values, by Spark type:

- ``bigint``: a JSON integer that fits in 64 bits; ``7.0`` is rejected.
- ``int``: any JSON number that fits in 32 bits after rounding half away from zero.
- ``double``: any JSON number.
- ``string``, ``boolean``, ``struct``, ``array``: a JSON value of the corresponding type.
- ``map<string, variant>``: any JSON object, regardless of its fields.
- ``variant``: any JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from snapshotlake.functions.columns import any_of
from snapshotlake.schemas import BIGINT, STRING, VARIANT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Matches the output of ``from_json`` when it coerces a non-string value to a string.
_NON_STRING_JSON_PATTERN = (
    r'(?s)^(\[.*\]|\{.*\}|true|false|"-?Infinity"|-?\d+(\.\d+)?([eE][-+]?\d+)?)$'
)


def parse_strict_json(text: Column, data_type: DataType) -> Column:
    """Parse JSON with strict typing, returning null unless the text is exactly one JSON value.

    Most documents already match the schema, and ``from_json`` parses those several times faster
    than validating each value. Only documents that fail this fast path are reparsed as variants.
    ``from_json`` silently coerces any value to a string, so a string that looks like another JSON
    type also triggers the fallback.
    """
    if data_type == VARIANT:
        return _parse_complete_json(text, VARIANT)
    # Use one variant per element so long arrays don't exceed the variant size limit.
    variant_type = ArrayType(VARIANT) if isinstance(data_type, ArrayType) else VARIANT
    fallback = cast_variant(_parse_complete_json(text, variant_type), data_type)
    return coalesce(_parse_complete_json(text, data_type), fallback)


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type`` using the strict typing rules."""
    # Casts must never throw, even when guarded: Spark pushes variant casts down into Parquet scans.
    match data_type:
        case ArrayType(elementType=element_type):
            elements = value.try_cast(ArrayType(VARIANT))
            return transform(
                elements, lambda element: cast_variant(element, element_type)
            )
        case StructType():
            variant_fields = value.try_cast(
                struct(**dict.fromkeys(data_type.names, VARIANT))
            )
            return _evaluate_once(
                variant_fields, lambda obj: _cast_object_fields(obj, data_type)
            )
        case IntegerType():
            return when(
                _may_be_number(value), value.try_cast("decimal(10, 0)").try_cast("int")
            )
        case DoubleType():
            return when(_may_be_number(value), value.try_cast("double"))
        case LongType() | StringType() | BooleanType():
            type_name = data_type.simpleString().upper()
            return when(
                schema_of_variant(value) == type_name, value.try_cast(type_name)
            )
        case MapType(valueType=VariantType()) | VariantType():
            return value.try_cast(data_type)
    raise TypeError(f"JSON has no rule for {data_type.simpleString()}")


def _cast_object_fields(obj: Column, schema: StructType) -> Column:
    fields = (
        cast_variant(obj[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return when(obj.isNotNull(), F.struct(*fields))


def _may_be_number(value: Column) -> Column:
    """Exclude string and boolean variants, which Spark would otherwise cast to numbers."""
    return ~schema_of_variant(value).isin("STRING", "BOOLEAN")


def _parse_complete_json(text: Column, data_type: DataType) -> Column:
    """Parse with ``from_json``, returning null unless the entire text parses cleanly.

    ``from_json`` stops after the first complete value, so the text is wrapped in an envelope that
    ends with a checksum of the text. The parser reaches the checksum after exactly one value only
    if the text is not truncated and has no trailing content.
    """
    checksum = xxhash64(text)
    suffix = concat(lit('],"seal":'), checksum.cast("string"), lit("}"))
    envelope = concat(lit('{"items":['), text, suffix)
    schema = struct(items=ArrayType(data_type), seal=BIGINT, fault=STRING)

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["fault"].isNull() & (size(items) == 1) & (parsed["seal"] == checksum)
        )
        value = items[0]
        if _contains_string_type(data_type):
            value = when(_has_ambiguous_string(value, data_type), None).otherwise(value)
        return when(is_valid, value)

    return _evaluate_once(
        from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def _has_ambiguous_string(value: Column, data_type: DataType) -> Column:
    match data_type:
        case ArrayType(elementType=element_type):
            return exists(
                value, lambda element: _has_ambiguous_string(element, element_type)
            )
        case StructType():
            fields = (
                field for field in data_type if _contains_string_type(field.dataType)
            )
            return any_of(
                _has_ambiguous_string(value[field.name], field.dataType)
                for field in fields
            )
    return value.rlike(_NON_STRING_JSON_PATTERN)


def _contains_string_type(data_type: DataType) -> bool:
    match data_type:
        case ArrayType(elementType=element_type):
            return _contains_string_type(element_type)
        case StructType():
            return any(_contains_string_type(field.dataType) for field in data_type)
    return data_type == STRING


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
