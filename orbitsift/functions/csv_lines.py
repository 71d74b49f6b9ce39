"""Parse and validate individual CSV lines of a catalog download against a schema.

A line is *valid* if it has one field per column, has an id, and every numeric field is parseable
or empty. Empty fields become null, and strings are not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    concat,
    from_csv,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from orbitsift.functions.text import is_decimal_number, whole_number

# A field may start with a quoted section, in which quotes are escaped by doubling. An unterminated
# section extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted strings, regardless of field count or quoting."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        suffix = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)")
    )
    return transform(
        transform(raw_fields, unquote), lambda text: when(text != "", text)
    )


def is_simple_line(line: Column, schema: StructType) -> Column:
    """Return whether a single regex match proves the line valid. Other lines may also be valid."""

    def get_field_pattern(field: StructField) -> str:
        if field.name == "id":
            return r'\w[^",]*+'
        if isinstance(field.dataType, IntegralType):
            return r"\d{0,9}+"
        if isinstance(field.dataType, NumericType):
            return r"(?:-?+(?:\d++(?:\.\d++)?+|\.\d++)(?:[eE][+-]?+\d++)?+)?+"
        return r'(?:"[^"]*+"|[^",]*+)'

    return line.rlike(rf"\A{','.join(map(get_field_pattern, schema))}\z")


def get_first_validation_error(
    line: Column, fields: Column, schema: StructType
) -> Column:
    """Return a struct of ``reason`` and the leftmost ``bad_column``, or null for a valid line."""

    def is_invalid_number(text: Column, data_type: Column) -> Column:
        is_invalid_int = text.isNotNull() & whole_number(text).isNull()
        return when(data_type == "double", ~is_decimal_number(text)).when(
            data_type == "int", is_invalid_int
        )

    def build_error(reason: str, column: Column | None = None) -> Column:
        bad_column = lit(column).cast("string").alias("bad_column")
        return struct(lit(reason).alias("reason"), bad_column)

    data_types = lit([field.dataType.simpleString() for field in schema])
    bad_position = array_position(
        zip_with(fields, data_types, is_invalid_number), True
    ).cast("int")
    return (
        when(trim(line) == "", build_error("blank"))
        .when(array_size(fields) != len(schema), build_error("field_count"))
        .when(get(fields, schema.names.index("id")).isNull(), build_error("missing_id"))
        .when(
            bad_position > 0,
            build_error("bad_number", get(lit(schema.names), bad_position - 1)),
        )
    )


def parse_line(line: Column, schema: StructType) -> Column:
    """Parse a CSV line into a typed struct, or return null if the line is invalid.

    Only simple lines take the ``from_csv`` fast path, because it accepts tokens like ``NaN`` as
    numbers and fails the job on lines with too many commas.
    """

    def validate_and_cast(fields: Column) -> Column:
        values = struct(*[get(fields, position) for position in range(len(schema))])
        return when(
            get_first_validation_error(line, fields, schema).isNull(),
            values.try_cast(schema),
        )

    # Wrap the fields in a single-element array so the line is split once, not once per reference.
    slow_path = transform(array(split_fields(line)), validate_and_cast)[0]
    fast_path = from_csv(line, schema.toDDL(), {"escape": '"'})
    return when(is_simple_line(line, schema), fast_path).otherwise(slow_path)
