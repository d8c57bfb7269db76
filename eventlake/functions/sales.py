"""Parse and normalise the dates, postcodes and addresses of property sales."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    overlay,
    regexp_extract,
    replace,
    right,
    trim,
    upper,
    when,
)

_SALE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){1,2})?\z"
)
_POSTCODE_PATTERN = r"\A([A-Z]{1,2}[0-9][A-Z0-9]?)[0-9][A-Z]{2}\z"


def parse_sale_time(text: Column) -> Column:
    """Parse yyyy-MM-dd with an optional HH:mm or HH:mm:ss as a UTC timestamp. Return null for invalid input."""
    matched_text = when(text.rlike(_SALE_TIME_PATTERN), text)
    padded_text = overlay(lit("yyyy-MM-dd 00:00:00Z"), matched_text, 1)
    return padded_text.try_cast("timestamp_ltz")


def normalise_name(text: Column) -> Column:
    """Trim and upper-case a street, town or house name."""
    return upper(trim(text))


def compact_postcode(postcode: Column) -> Column:
    """Upper-case a postcode and remove its spaces for comparison."""
    return upper(replace(postcode, lit(" ")))


def postcode_district(postcode: Column) -> Column:
    """Extract the district (outward code), ignoring case and spacing. Return null if the postcode is incomplete."""
    return nullif(
        regexp_extract(compact_postcode(postcode), _POSTCODE_PATTERN, 1), lit("")
    )


def standard_postcode(postcode: Column) -> Column:
    """Format a postcode as 'QX12 3AB', or return null if it is incomplete."""
    return concat(
        postcode_district(postcode), lit(" "), right(compact_postcode(postcode), lit(3))
    )
