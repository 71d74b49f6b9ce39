"""Parse text columns once per row, in both batch and streaming queries."""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Random field names prevent JSON injection: input text cannot reopen or close its envelope.
_ITEMS = f"i{secrets.token_hex(8)}"
_END = f"e{secrets.token_hex(8)}"

_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent the optimizer from inlining its expression.

    Spark pushes a filter through a projection by inlining the expression, which would repeat an
    expensive parse for every reference. Generators are not inlined, so the value is wrapped in one.
    """
    return df.withColumn(name, explode_outer(array(value)))


def with_json_object(
    df: DataFrame, name: str, text: Column | str, schema: StructType
) -> DataFrame:
    """Parse ``text`` into a struct, which is null unless the text is exactly one JSON object.

    A field that does not match the schema becomes null without affecting the other fields.
    """
    # Spark's parsers stop after the first value and silently ignore trailing text. Inside an
    # envelope, trailing text causes a syntax error, an extra item or a missing end sentinel.
    wrapped_json = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":true}}]}}'))
    item_schema = StructType(list(schema)).add(_END, "boolean")
    envelope_schema = (
        StructType().add(_ITEMS, ArrayType(item_schema)).add("error", "string")
    )

    # from_json is faster, but reports syntax errors and schema mismatches the same way. The few
    # records it flags as corrupt are reparsed as variants, which distinguishes the two cases.
    fast_path_df = df.withColumn(
        "_parsed", from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    parsed = col("_parsed")
    fallback = try_parse_json(wrapped_json).try_cast(envelope_schema)
    parsed_df = fast_path_df.withColumn(
        "_parsed", when(parsed.error.isNull(), parsed).otherwise(fallback)
    )
    items = parsed[_ITEMS]
    value = get(items, 0)
    is_single_object = (
        (array_size(items) == 2) & get(items, 1)[_END] & value.isNotNull()
    )
    fields = struct(
        *[value[field_name].alias(field_name) for field_name in schema.names]
    )
    return with_column_no_inline(parsed_df, name, when(is_single_object, fields)).drop(
        "_parsed"
    )


def quote_numbers(text: Column | str, field_names: Sequence[str]) -> Column:
    """Quote the numeric values of the given JSON fields to preserve their original text.

    Spark's parsers would otherwise round-trip them through a double. Invalid JSON stays invalid.
    """
    field_pattern = "|".join(map(re.escape, field_names))
    return regexp_replace(
        text, rf'("(?:{field_pattern})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )
