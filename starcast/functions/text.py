"""Column expressions for parsing delimited text without quoting or escaping."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, replace, size, split, when

SEPARATOR = "::"


def split_fixed(line: Column, n: int, separator: str = SEPARATOR) -> list[Column]:
    """Split into exactly `n` fields, padding with empty strings. The last holds any remainder."""
    fields = split(line, re.escape(separator), n)
    return [coalesce(get(fields, index), lit("")) for index in range(n)]


def count_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Count the fields in a line, matching non-overlapping separators from left to right."""
    return size(split(line, re.escape(separator)))


def replace_separator(
    line: Column, replacement: str, separator: str = SEPARATOR
) -> Column:
    """Replace every separator in the line with `replacement`."""
    return replace(line, lit(separator), lit(replacement))


def matches_padded(text: Column, pattern: str) -> Column:
    """Return true where the text fully matches the pattern, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the text to `data_type` if it matches the pattern, otherwise return null.

    A plain cast is too lenient: it also accepts signs, tabs, exponents and 'NaN'.
    """
    return when(matches_padded(text, pattern), text.try_cast(data_type))
