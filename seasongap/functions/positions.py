"""Pack season and episode numbers into a single 64-bit position that sorts in viewing order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps signed episode numbers into the unsigned low 32 bits. A multiple of the bitmask block size.
_OFFSET = 1 << 31


def encode_position(season: Column, episode: Column) -> Column:
    return F.shiftleft(season.cast("bigint"), 32).bitwiseOR(
        episode.cast("bigint") + _OFFSET
    )


def decode_season(position: Column) -> Column:
    return F.shiftright(position, 32).cast("int")


def decode_episode(position: Column) -> Column:
    return (position.bitwiseAND(0xFFFFFFFF) - _OFFSET).cast("int")
