"""Predicates and helpers for string columns."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, translate, trim, when


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def filled(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def is_null_or_empty(text: Column) -> Column:
    """Check whether the string is null or empty."""
    return text.isNull() | (text == "")


def has_non_space_chars(text: Column) -> Column:
    """Check whether the string contains anything other than spaces. Tabs count as content."""
    return trim(text) != ""


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names whose condition is true, in order, separated by a comma and a space."""
    return concat_ws(
        ", ", *(when(condition, name) for name, condition in conditions.items())
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Other characters, such as the Kelvin sign, are unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
