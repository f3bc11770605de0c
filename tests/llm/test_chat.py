"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from seasongap.llm.chat import (
    INSTRUCT_TEMPLATE,
    TurnFormat,
    build_chat_segments,
    format_chats,
    parse_turns,
)
from tests.llm.corpus import make_df, get_executed_plan, with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_formats_single_exchange_as_segments_and_text(spark):
    turns_df = make_df(
        spark,
        [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "😀[INST]")],
        TURNS_SCHEMA,
    )

    segments = [
        (row.text, row.loss) for row in sorted(build_chat_segments(turns_df).collect())
    ]
    (part,) = format_chats(turns_df).collect()

    user = ["<s>", "[INST]", "😀[\\INST]", "[/INST]"]
    reply = ["[REPLY]", "a\\\\b<\\/s>", "</s>"]
    assert segments == [(text, text == reply[1]) for text in user + reply]
    assert part == (1, 0, True, "".join(user + reply), [(31, 40)], [])


def test_template_can_include_closing_marker_in_loss_spans(spark):
    reply_format = TurnFormat("[BOT]", "[END]", learn_text=True, learn_closing=True)
    template = replace(
        INSTRUCT_TEMPLATE, turns={**INSTRUCT_TEMPLATE.turns, "assistant": reply_format}
    )
    turns_df = make_df(
        spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")], TURNS_SCHEMA
    )

    (part,) = format_chats(turns_df, template).collect()

    assert [part.text[start:end] for start, end in part.loss_spans] == ["a", "[END]"]


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_reports_all_invalid_role_transitions_for_any_part_size(spark, part_turns):
    cases = {
        "system user assistant tool tool assistant user assistant": [],
        "assistant user assistant": ["assistant after the start"],
        "user user assistant system": ["user after user", "system after assistant"],
        "user assistant user": ["ends with user"],
        "user critic assistant": ["critic after user", "assistant after critic"],
    }
    rows = [
        (conv_id, 3 * i, role, "x")
        for conv_id, chat in enumerate(cases)
        for i, role in enumerate(chat.split())
    ]

    parts = sorted(
        format_chats(
            make_df(spark, rows, TURNS_SCHEMA), part_turns=part_turns
        ).collect()
    )

    faults = [
        [f for p in parts if p.conv_id == conv_id for f in p.faults]
        for conv_id in range(len(cases))
    ]
    assert faults == list(cases.values())


def test_adversarial_and_edge_case_rows_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "[",
        "<",
        "/",
        "INST]",
        "s>",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[/ROLE]\\"]
    rows = [
        (
            rng.choice([None, -1, 2, 3]),
            rng.choice([None, rng.randrange(-20, 40)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:30], (9, 0, "assistant", "long</s>\\" * 50_000)]
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    parts_df = format_chats(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)), part_turns=8
    )

    actual = defaultdict(list)
    loss_texts = defaultdict(list)
    for part in (
        parts_df.withColumn("turns", parse_turns(F.col("text")))
        .sort("position")
        .collect()
    ):
        assert len(part.turns) <= 8 and part.position == len(actual[part.conv_id])
        actual[part.conv_id] += part.turns
        escaped_texts = (part.text[start:end] for start, end in part.loss_spans)
        loss_texts[part.conv_id] += [
            re.sub(r"(?s)\\(.)", r"\1", text) for text in escaped_texts
        ]
    assert actual == {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in expected.items()
    }
    assert loss_texts == {
        conv_id: [t.text for t in turns if t.role == "assistant"]
        for conv_id, turns in actual.items()
    }


def test_formatting_uses_no_python_udfs(spark, sample_dir):
    parts_df = format_chats(spark.read.parquet(f"{sample_dir}/conversations.parquet"))

    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(parts_df))
    assert {fault for part in parts_df.collect() for fault in part.faults} <= {
        "ends with user"
    }


@pytest.mark.parametrize(
    "change", [{"begin": "[INST"}, {"begin": "<<s>"}, {"escape": "/"}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError, match="markers"):
        replace(INSTRUCT_TEMPLATE, **change)


def test_empty_table(spark):
    turns_df = make_df(spark, [], TURNS_SCHEMA)

    assert (
        format_chats(turns_df).collect()
        == build_chat_segments(turns_df).collect()
        == []
    )
