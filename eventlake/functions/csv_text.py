"""Parse and format raw CSV text in string columns, following the same rules as Spark's CSV reader."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def split_lines(text: Column) -> Column:
    """Split file contents into lines, dropping line endings and keeping blank lines."""
    return split(text, r"\r\n|\n|\r")


def has_content(line: Column) -> Column:
    """Return whether a line contains anything other than spaces and control characters."""
    return line.rlike(r"[^\x00-\x20]")


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields. Unlike ``from_csv``, this preserves the field count."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        )

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def fields_to_columns(fields: Column, names: Sequence[str]) -> dict[str, Column]:
    """Map column names to the leading fields by position. Empty and missing fields become null."""
    return {
        name: nullif(get(fields, position), lit(""))
        for position, name in enumerate(names)
    }


def to_csv_line(schema: StructType) -> Column:
    """Serialize a schema's columns as a CSV line. Nulls become empty fields, and strings are quoted as needed."""

    def format_field(field: StructField) -> Column:
        text = coalesce(col(field.name).cast("string"), lit(""))
        if not isinstance(field.dataType, StringType):
            return text
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\x00-\x1F]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, schema))
