"""Strict numeric parsing, and arithmetic that is exact over the full 64-bit range."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DOUBLE_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Uses a range check to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Return null for other input or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)


def parse_double(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent, NaN, Infinity or -Infinity. Return null for other input."""
    return when(text.rlike(_DOUBLE_PATTERN), text).try_cast("double")
