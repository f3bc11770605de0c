"""Column expressions that scale to long strings and large arrays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAGE_CHARS = 1024


def string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it, even in lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in log(n) passes, doubling the stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(initial: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(steps, initial, scan_step)

    return bind_once(values, scan)


def running_total(values: Column) -> Column:
    return running(values, lambda acc, value: acc + value)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, from code point ``start`` to ``end`` (exclusive).

    Locating a code point requires a linear scan, so the text is first split into short pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first, last = (
            (span[field] / _PAGE_CHARS).cast("int") for field in ("start", "end")
        )
        page_text = F.array_join(F.slice(pages, first + 1, last - first + 1), "")
        return F.substr(
            page_text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
        )

    paged = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return bind_once(
        paged, lambda pages: F.transform(spans, lambda span: extract_span(pages, span))
    )
