"""Build arrays of episode numbers and format them for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty(numbers: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(numbers, F.array().cast("array<int>"))


def expected_numbers(last: Column, first: Column | int = 1) -> Column:
    """Return the range ``first`` to ``last`` inclusive, or an empty array if ``last < first``."""
    first = F.lit(first).cast("int")
    last = last.cast("int")
    return coalesce_to_empty(F.when(last >= first, F.sequence(first, last)))


def missing_numbers(expected: Column | str, actual: Column | str) -> Column:
    """Return the distinct numbers in ``expected`` but not in ``actual``, preserving order."""
    return F.array_except(coalesce_to_empty(expected), coalesce_to_empty(actual))


def sort_numbers(numbers: Column | str) -> Column:
    """Sort the array in ascending order, keeping duplicates."""
    return F.sort_array(numbers)


def collect_sorted_numbers(numbers: Column | str) -> Column:
    """Aggregate a group's arrays into a single ascending array."""
    return sort_numbers(F.flatten(F.collect_list(numbers)))


def format_numbers(numbers: Column, brackets: bool = True) -> Column:
    """Format the array as ``[2, 5]``, or as ``2, 5`` if ``brackets`` is false."""
    text = F.array_join(numbers.cast("array<string>"), ", ")
    return F.concat(F.lit("["), text, F.lit("]")) if brackets else text


def format_season_label(season_key: str, local_count: str, aired_count: str) -> Column:
    """Format the raw season key with its local and aired episode counts, e.g. ``01 (3/5)``."""
    return F.format_string("%s (%d/%d)", season_key, local_count, aired_count)
