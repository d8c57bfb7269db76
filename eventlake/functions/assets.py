"""Parse and match asset numbers, which arrive as inconsistently formatted strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, replace, trim

from eventlake.functions.numbers import parse_integer

_ASSET_MENTION_PATTERN = r"(?i)asset: ([0-9]+)"


def whole_number(asset: Column) -> Column:
    """Parse an asset string as an integer: '07' and ' 7' return 7, while '7.0' and '7-b' return null."""
    return parse_integer(trim(asset))


def matches_asset_number(asset: Column, number: Column) -> Column:
    """Return whether an asset string parses to ``number``.

    Any match must contain the number's digits. That cheap substring check runs first so that few rows are parsed,
    and it is pushed down to the Parquet scan when ``number`` is a literal.
    """
    digits = replace(number.cast("string"), lit("-"))
    return asset.contains(digits) & (whole_number(asset) == number)


def mentioned_assets(note: Column) -> Column:
    """Extract the asset numbers written as 'asset: 123' in an operator note, ignoring ASCII case."""
    return regexp_extract_all(note, lit(_ASSET_MENTION_PATTERN), 1)
