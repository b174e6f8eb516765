"""Strict casts from strings, and sum helpers.

Surrounding whitespace is ignored. Invalid values become null instead of failing the job.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, get, lit, when

from tenderlake.functions.text import WHITE_SPACE_CLASS, has_visible_ascii_ends, strip

# A plain cast would also accept 'NaN', '1d', hexadecimal and control characters.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_BOOLEAN_PATTERN = "(?i)true|false"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    padding = f"{WHITE_SPACE_CLASS}*+"
    matches_format = text.rlike(rf"\A{padding}(?:{pattern}){padding}\z")
    return when(matches_format, strip(text).try_cast(data_type))


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    # Fast path: for unpadded values the cast is strict enough and much faster than the regex.
    fast_path = when(has_visible_ascii_ends(text), text.try_cast("bigint"))
    return fast_path.otherwise(_cast_if_matches(text, _INTEGER_PATTERN, "bigint"))


def to_amount(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a finite double."""
    # The lambda ensures the text is parsed once. It also makes Spark split the generated code for
    # a projection of all 41 fields into small methods; one method would exceed the JIT size limit.
    parsed = array(_cast_if_matches(text, _DECIMAL_PATTERN, "double"))
    return get(F.filter(parsed, lambda amount: F.abs(amount) < math.inf), 0)


def to_flag(text: Column) -> Column:
    """Parse 'true' or 'false' as a boolean, ignoring case."""
    return _cast_if_matches(text, _BOOLEAN_PATTERN, "boolean")


def total(values: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def array_sum(values: Column | str, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)
