"""Render conversations as training text with a loss mask, using a declarative chat template.

A finite-state machine validates the sequence of roles, and each turn is emitted as segments that
are either included in or masked from the loss. Only built-in Spark functions are used.

Conversations are never aggregated whole. Turns are chunked by turn number, each chunk's exit state
becomes the next chunk's entry state, and the text is emitted in parts of bounded size.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasongap.llm.columns import bind_once, string_or_empty, running_total

MAX_TURNS_PER_PART = 256

# Initial state of the state machine. After each turn, the state is that turn's role.
START_STATE = None


class TurnFormat(NamedTuple):
    """A role's turn markers, and whether its text and closing marker contribute to the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the markers for each role, the allowed role transitions and the valid final states.

    Unknown roles use the ``other`` format, with the role name terminated by ``name_end``. Text is
    escaped by doubling ``escape`` and inserting it after the first character of every marker.
    """

    turns: Mapping[str, TurnFormat]
    transitions: Mapping[str | None, tuple[str, ...]]
    final_states: tuple[str, ...]
    begin: str = "<s>"
    other: TurnFormat = TurnFormat("[ROLE]", "[/TURN]")
    name_end: str = "[/ROLE]"
    escape: str = "\\"

    def __post_init__(self):
        """Validate that markers are unambiguous and cannot form by escaping or concatenation."""
        start_chars = {marker[:1] for marker in self.markers} | {self.escape}
        opening_markers = [fmt.opening for fmt in (*self.turns.values(), self.other)]
        if (
            len(self.escape) != 1
            or len(set(opening_markers)) < len(opening_markers)
            or any(
                len(m) < 2 or m[0] == self.escape or start_chars & set(m[1:])
                for m in self.markers
            )
            or any(
                marker.startswith(prefix)
                for marker, prefix in permutations(self.markers, 2)
            )
        ):
            raise ValueError(
                "the template's markers could not be told apart from each other or text"
            )

    @property
    def markers(self) -> list[str]:
        formats = (*self.turns.values(), self.other)
        turn_markers = {
            marker for fmt in formats for marker in (fmt.opening, fmt.closing)
        }
        return sorted({self.begin, self.name_end, *turn_markers})

    def escaped(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no template markers."""
        text = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        for marker in self.markers:
            text = F.replace(
                text, F.lit(marker), F.lit(marker[0] + self.escape + marker[1:])
            )
        return text

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


INSTRUCT_TEMPLATE = ChatTemplate(
    turns={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", learn_text=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_states=("assistant",),
)


def build_chat_segments(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Return rows of ``conv_id``, ``position``, ``segment_no``, ``text``, ``loss`` and ``fault``.

    ``turns_df`` requires ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are sorted by turn number (nulls last), role and text; ``position`` is the zero-based
    index. Duplicate rows are kept. A null role or text is treated as an empty string, and all rows
    with a null ``conv_id`` form one conversation. Empty input produces empty output.

    Turns that fail validation are still emitted, with an error message in ``fault``. The state
    machine resumes from that turn's role, so every error in a conversation is reported.
    """
    validated_df = _run_state_machine(turns_df, template, part_turns)
    exploded_segments = F.posexplode("segments").alias("segment_no", "segment")
    segments_df = validated_df.select(
        "chat.conv_id", "position", exploded_segments, "fault"
    )
    return segments_df.select("conv_id", "position", "segment_no", "segment.*", "fault")


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Concatenate :func:`build_chat_segments` segments into parts of at most ``part_turns`` turns.

    Each row has the ``conv_id``, the first turn's ``position``, an ``is_last`` flag, the ``text``,
    its ``loss_spans`` as code point offsets, and any validation errors in ``faults``. Ordering the
    parts by position reconstructs the conversation, which is valid if no part has errors.
    """
    turn_struct = F.struct("position", "segments", "fault")
    parts_df = (
        _run_state_machine(turns_df, template, part_turns)
        .groupBy("chat", "stretch", F.floor(F.col("position") / part_turns))
        .agg(
            F.min("position").alias("position"),
            F.max("is_last").alias("is_last"),
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        )
    )
    segments = F.flatten("turns.segments")
    return parts_df.select(
        "chat.conv_id",
        "position",
        "is_last",
        F.array_join(segments["text"], "").alias("text"),
        bind_once(segments, _loss_spans).alias("loss_spans"),
        F.array_compact("turns.fault").alias("faults"),
    )


def parse_turns(
    formatted_text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted chat text into the ``role`` and original ``text`` of each turn."""
    formats = (*template.turns.values(), template.other)
    opening, closing = (
        "|".join(map(re.escape, markers)) for markers in list(zip(*formats))[:2]
    )

    def strip_markers(raw_turn: Column, fmt: TurnFormat) -> Column:
        length = F.length(raw_turn) - len(fmt.opening) - len(fmt.closing)
        return F.substr(raw_turn, F.lit(len(fmt.opening) + 1), length)

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = F.split(
            strip_markers(raw_turn, template.other), re.escape(template.name_end)
        )
        parsed = F.array(template.unescaped(role_and_text[0]), role_and_text[1])
        for role, fmt in template.turns.items():
            candidate = F.array(F.lit(role), strip_markers(raw_turn, fmt))
            parsed = F.when(raw_turn.startswith(fmt.opening), candidate).otherwise(
                parsed
            )
        return bind_once(
            parsed,
            lambda p: F.struct(
                p[0].alias("role"), template.unescaped(p[1]).alias("text")
            ),
        )

    raw_turns = F.regexp_extract_all(
        formatted_text, F.lit(f"(?s)(?:{opening}).*?(?:{closing})"), 0
    )
    return F.transform(raw_turns, parse_turn)


def _run_state_machine(
    turns_df: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Add ``position``, ``segments`` and ``fault`` (null if valid) to each turn."""
    turn_no = F.col("turn").cast("bigint")
    chunk_id = F.coalesce(
        F.call_function("div", turn_no, F.lit(part_turns)), F.lit(2**63 - 1)
    )
    chunked_df = turns_df.select(
        # Wrap the ID in a struct to make the join key null-safe.
        F.struct("conv_id").alias("chat"),
        chunk_id.alias("stretch"),
        turn_no.alias("turn"),
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
    )
    chat_window = Window.partitionBy("chat").orderBy("stretch")
    chunk_states_df = (
        chunked_df.groupBy("chat", "stretch")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role"))["role"].alias("exit_state"),
        )
        .withColumns(
            {
                "entry_state": F.lag("exit_state").over(chat_window),
                "offset": F.sum("size").over(chat_window) - F.col("size"),
                "ends_chat": F.lead("stretch").over(chat_window).isNull(),
            }
        )
    )
    chunk_window = Window.partitionBy("chat", "stretch").orderBy("turn", "role", "text")
    row_number = F.row_number().over(chunk_window)
    turn_states_df = chunked_df.join(chunk_states_df, ["chat", "stretch"]).withColumns(
        {
            "position": F.col("offset") + row_number - 1,
            "state": F.coalesce(F.lag("role").over(chunk_window), "entry_state"),
            "is_last": F.col("ends_chat") & (row_number == F.col("size")),
        }
    )
    return turn_states_df.withColumns(
        {"fault": _validation_error(template), "segments": _build_segments(template)}
    )


def _validation_error(template: ChatTemplate) -> Column:
    state, role = F.col("state"), F.col("role")
    is_allowed = F.lit(False)
    for from_state, allowed_roles in template.transitions.items():
        is_allowed |= state.eqNullSafe(F.lit(from_state)) & role.isin(*allowed_roles)
    transition_error = F.concat(
        role, F.lit(" after "), F.coalesce(state, F.lit("the start"))
    )
    is_incomplete = F.col("is_last") & ~role.isin(*template.final_states)
    return F.when(~is_allowed, transition_error).when(
        is_incomplete, F.concat(F.lit("ends with "), role)
    )


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def to_struct(fmt: TurnFormat) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in fmt._asdict().items())
        )

    role = F.col("role")
    turn_format = to_struct(template.other)
    for role_name, role_format in template.turns.items():
        turn_format = F.when(role == role_name, to_struct(role_format)).otherwise(
            turn_format
        )
    role_name = F.concat(template.escaped(role), F.lit(template.name_end))
    segments = F.array(
        F.when(F.col("position") == 0, make_segment(F.lit(template.begin))),
        make_segment(turn_format["opening"]),
        F.when(~role.isin(*template.turns), make_segment(role_name)),
        make_segment(template.escaped(F.col("text")), turn_format["learn_text"]),
        make_segment(turn_format["closing"], turn_format["learn_closing"]),
    )
    return F.array_compact(segments)


def _loss_spans(segments: Column) -> Column:
    def make_span(segment: Column, end: Column) -> Column:
        start = end - F.length(segment["text"])
        return F.when(segment["loss"], F.struct(start.alias("start"), end.alias("end")))

    end_offsets = running_total(
        F.transform(segments, lambda segment: F.length(segment["text"]))
    )
    return F.array_compact(F.zip_with(segments, end_offsets, make_span))
