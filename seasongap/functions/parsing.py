"""Strict parsers for numbers and dates stored as strings. Invalid values become null.

A plain cast is too lenient: it ignores control characters and accepts partial dates.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, allowing leading and trailing spaces, tabs and newlines.
INTEGER_PATTERN = r"\A[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*\z"

# Exactly yyyy-MM-dd, excluding the invalid year 0000.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_int(name: str, data_type: str = "INT") -> Column:
    """Parse integers like ``'07'``, ``' 7 '``, ``'+7'``; null for ``''``, ``'7.0'``, ``'7a'``."""
    # Fast path: nearly all keys are one or two digits, and comparisons are much faster than regex.
    is_short_int = F.expr(
        f"octet_length({name}) <= 2 AND {name} >= '0' AND {name} <= '99'"
        f" AND substr({name}, -1) >= '0' AND substr({name}, -1) <= '9'"
    )
    text = F.col(name)
    return F.when(is_short_int | text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def to_long(name: str) -> Column:
    """Parse a 64-bit integer using the same rules as :func:`to_int`."""
    return to_int(name, "BIGINT")


def to_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date; null for ``'2013'``, ``'2019-02-30'`` or padded text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))
