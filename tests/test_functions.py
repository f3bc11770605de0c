"""Tests comparing column expressions with pure Python reference implementations."""

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasongap.functions import masks
from seasongap.functions.numbers import (
    expected_numbers,
    format_numbers,
    missing_numbers,
    coalesce_to_empty,
)
from seasongap.functions.parsing import to_date, to_int, to_long
from seasongap.functions.positions import decode_episode, encode_position, decode_season
from tests.awkward import INVALID_DATES
from tests.support import plain

INT32 = st.integers(-(2**31), 2**31 - 1)
INT64 = st.integers(-(2**63), 2**63 - 1)
few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, rows, schema, *columns):
    return plain(spark.createDataFrame(rows, schema).select(*columns).collect())


def test_integer_parsing_accepts_only_ascii_digits_with_optional_sign_and_whitespace(
    spark,
):
    characters = [chr(code) for code in range(128)] + ["١", "\xa0", ""]
    texts = [first + second for first in characters for second in characters]
    texts += [
        "007",
        " +7\r\n",
        "1 2",
        "1.0",
        "1e3",
        "--1",
        "\x0112",
        "12\x7f",
        "0" * 30 + "5",
    ]
    texts += [
        str(bound - offset)
        for bound in (2**31, 2**63, -(2**31), -(2**63))
        for offset in (0, 1)
    ]

    def parse_int(text, bits):
        if re.fullmatch(r"[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*", text):
            return int(text) if -(2**bits) <= int(text) < 2**bits else None
        return None

    result = evaluate(
        spark, [(text,) for text in texts], "t STRING", to_int("t"), to_long("t")
    )
    assert result == [(parse_int(text, 31), parse_int(text, 63)) for text in texts]


def test_date_parsing_accepts_only_complete_valid_dates(spark):
    texts = ["2020-02-29", *INVALID_DATES]

    result = evaluate(spark, [(text,) for text in texts], "t STRING", to_date("t"))
    assert result == [(date(2020, 2, 29),)] + [(None,)] * len(INVALID_DATES)


def test_number_arrays_are_never_null_or_descending(spark):
    missing = missing_numbers(expected_numbers(F.col("n")), "found")
    rows = [
        (0, [1]),
        (None, None),
        (2, None),
        (11, [1, 1, 3, 4, 5, 6, 7, 8, 9, 11, 99]),
    ]

    result = evaluate(
        spark, rows, "n BIGINT, found ARRAY<INT>", format_numbers(missing)
    )
    assert result == [("[]",), ("[]",), ("[1, 2]",), ("[2, 10]",)]


@few_large_examples
@given(
    st.lists(st.tuples(INT32, INT64, st.integers(-70, 140)), min_size=40, max_size=60)
)
def test_bitmask_operations_match_set_semantics(spark, cases):
    cases += [(0, 0, 5), (-1, -1, 63), (2**31 - 1, -(2**63), 0), (-(2**31), 1, 0)]
    rows = [
        (number >> 6, mask, (number >> 6 << 6) + offset)
        for number, mask, offset in cases
    ]
    block = F.col("block")
    mask = F.col("mask")
    limit = F.col("limit")
    mask_cols = (
        mask,
        masks.bits_below(block, mask, limit),
        masks.bits_above(block, mask, limit),
    )

    def compute_expected(block, mask, limit):
        members = [block * 64 + bit for bit in range(64) if mask >> bit & 1]
        below = [n for n in members if n < limit]
        above = [n for n in members if n > limit]
        return (
            members,
            below,
            above,
            min(members, default=None),
            max(members, default=None),
        )

    result = evaluate(
        spark,
        rows,
        "block INT, mask BIGINT, limit BIGINT",
        *(
            coalesce_to_empty(masks.to_numbers(block, mask_col))
            for mask_col in mask_cols
        ),
        masks.lowest(block, mask),
        masks.max_number(block, mask),
    )
    assert result == plain(compute_expected(*row) for row in rows)


@few_large_examples
@given(st.lists(st.tuples(INT32, INT32), min_size=40, max_size=60))
def test_position_encoding_preserves_order_and_round_trips(spark, pairs):
    pairs += [(-(2**31), -(2**31)), (-(2**31), -1), (2**31 - 1, 2**31 - 1)]
    position = encode_position(F.col("season"), F.col("episode"))

    result = evaluate(
        spark,
        pairs,
        "season INT, episode INT",
        position,
        decode_season(position),
        decode_episode(position),
    )
    assert [row[1:] for row in sorted(result)] == sorted(pairs)
