"""Sanitise logins for use as database and directory names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, regexp_replace, translate


def to_identifier(login: Column, *, ascii_only: bool = False) -> Column:
    """Replace each run of non-alphanumeric characters with a single underscore.

    Spark's built-in catalog accepts only ASCII names; ``ascii_only`` treats all other letters as separators.
    """
    separator_pattern = r"[^A-Za-z0-9]+" if ascii_only else r"[^\p{L}\p{N}]+"
    return regexp_replace(login, separator_pattern, "_")


def is_ascii(text: Column) -> Column:
    """Return whether a string contains only ASCII characters."""
    return octet_length(text) == length(text)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
