"""Represent sets of episode numbers as 64-bit bitmasks.

Number ``n`` maps to bit ``n mod 64`` of block ``floor(n / 64)``. Most seasons fit in one block, and
partial aggregation with ``bit_or`` merges duplicates map-side, so each season is shuffled as a few
fixed-width rows regardless of its file count. Very long seasons span multiple blocks and are
therefore distributed across tasks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS


def block_index(number: Column) -> Column:
    return F.shiftright(number, BLOCK_BITS)


def block_start(block: Column) -> Column:
    return F.shiftleft(block, BLOCK_BITS)


def block_end(block: Column) -> Column:
    return block_start(block) + (BLOCK_SIZE - 1)


def bit_mask(number: Column) -> Column:
    """Return a mask with only the bit for ``number`` set."""
    return _shift_pattern(1, number)


def aggregate_mask(number: Column) -> Column:
    """Aggregate a block's numbers into a mask, or null if all inputs are null."""
    return F.bit_or(bit_mask(number))


def contains(mask: Column, number: Column) -> Column:
    """Check whether ``number`` is set in its block's mask. A null mask is treated as empty."""
    return F.coalesce(mask.bitwiseAND(bit_mask(number)) != 0, F.lit(False))


def without(mask: Column, other: Column) -> Column:
    """Clear the bits of ``mask`` that are set in ``other``. A null ``other`` clears nothing."""
    return mask.bitwiseAND(F.bitwise_not(F.coalesce(other, F.lit(0))))


def bits_below(block: Column, mask: Column, limit: Column) -> Column:
    """Keep only the bits for numbers strictly less than ``limit``."""
    partial_mask = without(mask, _shift_pattern(-1, limit))
    return (
        F.when(block < block_index(limit), mask)
        .when(block == block_index(limit), partial_mask)
        .otherwise(0)
    )


def bits_above(block: Column, mask: Column, limit: Column) -> Column:
    """Keep only the bits for numbers strictly greater than ``limit``."""
    partial_mask = mask.bitwiseAND(_shift_pattern(-2, limit))
    return (
        F.when(block > block_index(limit), mask)
        .when(block == block_index(limit), partial_mask)
        .otherwise(0)
    )


def lowest(block: Column, mask: Column) -> Column:
    """Return the smallest number in the mask, or null if the mask is empty."""
    return F.when(
        mask != 0, block_start(block) + (F.instr(F.reverse(F.bin(mask)), "1") - 1)
    )


def max_number(block: Column, mask: Column) -> Column:
    """Return the largest number in the mask, or null if the mask is empty."""
    return F.when(mask != 0, block_start(block) + (F.length(F.bin(mask)) - 1))


def to_numbers(block: Column, mask: Column) -> Column:
    """Decode the mask into an ascending array of numbers, or null if the mask is empty."""
    candidates = F.sequence(lowest(block, mask), max_number(block, mask))
    return F.filter(candidates, lambda number: contains(mask, number))


def count_numbers(mask: Column | str) -> Column:
    """Aggregate the count of set bits across a group's masks. Expects one mask per block."""
    return F.coalesce(F.sum(F.bit_count(mask)), F.lit(0))


def _shift_pattern(pattern: int, number: Column) -> Column:
    bit_offset = number.bitwiseAND(BLOCK_SIZE - 1).cast("int")
    return F.call_function("shiftleft", F.lit(pattern).cast("bigint"), bit_offset)
