"""Running aggregates and row numbers that avoid moving a whole group or table to one partition."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seasongap.folders import checkpoint
from seasongap.functions.parsing import all_not_null
from seasongap.functions.times import time_bucket

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding or following the current row."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    """Max over preceding rows: the previous non-null value for a struct led by the sort keys."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Min over following rows: the next non-null value for a struct led by the sort keys."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def number_chunk(number: Column | str) -> Column:
    """Bucket 32-bit integers into at most 65,536 chunks of at most 65,536 values."""
    return F.shiftright(number, 16)


def time_chunk(timestamp_column: str) -> Column:
    """Bucket timestamps by hour. Nulls sort first, so they get a chunk before all others."""
    return F.coalesce(
        time_bucket(F.col(timestamp_column), timedelta(hours=1)), F.lit(-(1 << 62))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of ``keys``. ``order`` must be unique within each group.

    ``chunk`` splits a group into contiguous ranges of ``order``, which are sorted in separate
    tasks. A second window over one summary row per chunk carries values across chunk boundaries.
    Rows with a null key or chunk are dropped.
    """
    chunk_keys = [*keys, "_chunk"]
    chunked = df.withColumn("_chunk", chunk).filter(all_not_null(*chunk_keys))
    chunk_aggs, carry_columns, results = [], {}, {}
    for name, agg in aggregates.items():
        carry_name = f"_carry_{name}"
        chunk_aggs.append(agg.fold(agg.value).alias(carry_name))
        carry_columns[carry_name] = agg.fold(F.col(carry_name)).over(
            _build_window_spec(keys, "_chunk", agg)
        )
        within_chunk = agg.fold(agg.value).over(
            _build_window_spec(chunk_keys, order, agg)
        )
        results[name] = agg.combine(within_chunk, F.col(carry_name))
    summaries = chunked.groupBy(*chunk_keys).agg(*chunk_aggs).withColumns(carry_columns)
    return (
        chunked.join(summaries, chunk_keys)
        .withColumns(results)
        .drop("_chunk", *carry_columns)
    )


def index_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def with_row_numbers(sorted_df: DataFrame, column_name: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame, preserving its order.

    A sort samples its range boundaries, so its partitions are checkpointed first: counting and
    numbering must see the same partitions, even after an executor is lost. Only one count per
    partition is collected to the driver.
    """
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_index": index_in_partition()}
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_part").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=1)
    )
    offset = F.get(F.lit(offsets).cast("array<bigint>"), F.col("_part"))
    return indexed_df.select(
        (offset + F.col("_index")).alias(column_name), *sorted_df.columns
    )


def _build_window_spec(
    keys: Sequence[str], order: str, agg: RunningAggregate
) -> WindowSpec:
    """Build the window. Lookahead reverses the sort, as shrinking frames are quadratic in Spark."""
    direction = F.desc if agg.looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(direction(order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
