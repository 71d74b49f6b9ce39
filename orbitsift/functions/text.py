"""Strict parsers for untrusted text. Malformed values return null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, get, schema_of_variant, split, when

# Spark's casts also accept "NaN", "Infinity", "1d" and hexadecimal; these patterns do not.
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def column_named(name: str) -> Column:
    """Reference a column by its literal header name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_decimal_number(text: Column) -> Column:
    """Return whether text is digits with optional sign, point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double."""
    return when(is_decimal_number(text), text.try_cast("double"))


def whole_number(text: Column, kind: str = "int") -> Column:
    """Parse text as the integer type ``kind``, returning null on overflow.

    A sign and surrounding spaces are allowed.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def delimited_field(text: Column, index: int = 2, separator: str = ",") -> Column:
    """Parse the field at zero-based ``index`` of an unquoted, delimited message as a double."""
    return decimal_number(get(split(text, re.escape(separator), index + 2), index))


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
