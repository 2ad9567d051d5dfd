"""Render conversations as training windows that fit a token budget.

Turns use the ChatML format: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
Window boundaries come from prefix sums of the token counts and always fall between turns. Each
subsequent window starts with the active system turn and repeats the last few turns as context.
The loss mask covers each assistant message exactly once, in the first window that contains it.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column, fill_null
from lakewright.llm.tokens import TextTokenizer
from lakewright.operators.ordered import (
    OrderedGroups,
    last_non_null,
    position,
    running_sum,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM = "system"
ASSISTANT = "assistant"

# Per-turn overhead: the start marker, end marker and trailing newline.
_FRAME_TOKENS = 3
# Conversations are planned in independent sections of this many token budgets to bound task memory.
_WINDOWS_PER_SECTION = 64
_SECTIONS_PER_BATCH = 256
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_WINDOW_SCHEMA = (
    "first_turn long, text string, loss_spans array<struct<start: long, end: long>>, "
    "n_repeated long, n_tokens long, over_budget boolean"
)
_WINDOW_FIELDS = {
    "first_turn": pa.int64(),
    "text": pa.string(),
    "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "n_repeated": pa.int64(),
    "n_tokens": pa.int64(),
    "over_budget": pa.bool_(),
}


def escape(text: Column) -> Column:
    """Escape special tokens in the text by inserting an extra backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*+\|)", r"<\1", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a rendered window into (role, unescaped text) pairs."""
    return [
        (unquote_plus(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(window)
    ]


@dataclass(frozen=True)
class ChatBudget:
    """Token limits for a window and for its repeated history. The system turn does not count as history."""

    tokens: int = 2048
    history: int = 512

    def __post_init__(self):
        if not 0 <= self.history < self.tokens:
            raise ValueError(
                "the history must be smaller than the budget, and not negative"
            )


@dataclass(frozen=True)
class Turn:
    """A turn ready to render: one-based position in the conversation, encoded role, escaped text and token count."""

    number: int
    role: str
    body: str
    tokens: int


def plan_windows(
    turns: Sequence[Turn], start: int, system: Turn | None, budget: ChatBudget
) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Split ``turns[start:]`` into windows and yield the context turns and new turns of each.

    ``system`` is the latest system turn up to ``start``. When the remaining turns do not fit, a window
    ends at its last new assistant turn, if any, so that the next prompt stays with its response.
    """
    offsets = list(accumulate((turn.tokens for turn in turns), initial=0))
    while start < len(turns):
        system = turns[start] if turns[start].role == SYSTEM else system
        prefix = [system] if system and system.number < turns[start].number else []
        capacity = budget.tokens - sum(turn.tokens for turn in prefix)
        cutoff = bisect_left(
            offsets,
            offsets[start] - min(budget.history, capacity - turns[start].tokens),
            0,
            start,
        )
        history = [
            turn
            for turn in turns[cutoff:start]
            if not system or turn.number > system.number
        ]

        stop = max(
            start + 1,
            bisect_right(offsets, offsets[start - len(history)] + capacity) - 1,
        )
        if stop < len(turns):
            stop = next(
                (
                    end
                    for end in range(stop, start, -1)
                    if turns[end - 1].role == ASSISTANT
                ),
                stop,
            )
        new_turns = list(turns[start:stop])
        yield [*prefix, *history], new_turns
        system = next(
            (turn for turn in reversed(new_turns) if turn.role == SYSTEM), system
        )
        start = stop


def _render_window(
    context: list[Turn], new_turns: list[Turn], budget: ChatBudget
) -> dict:
    text, loss_spans = "", []
    for turn in [*context, *new_turns]:
        text += f"{TURN_START}{turn.role}\n"
        if turn.role == ASSISTANT and turn.number >= new_turns[0].number:
            loss_spans.append({"start": len(text), "end": len(text) + len(turn.body)})
        text += f"{turn.body}{TURN_END}\n"
    n_tokens = sum(turn.tokens for turn in [*context, *new_turns])
    return {
        "first_turn": new_turns[0].number,
        "text": text,
        "loss_spans": loss_spans,
        "n_repeated": len(context),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
    }


def _split_into_sections(
    turns_df: DataFrame, tokenizer: TextTokenizer, budget: ChatBudget
) -> DataFrame:
    """Return one row per section with its turns (including history), first new turn number and system turn."""
    order_by = ["unplaced", "turn", "role", "opening", "digest"]
    groups = OrderedGroups.of(turns_df, ["conv_id"], order_by)
    n_tokens = tokenizer.count(F.concat("role", F.lit("\n"), "body")) + _FRAME_TOKENS
    measures = {"number": position(), "tokens_so_far": running_sum("tokens")}
    numbered_df = groups.scan(
        turns_df.withColumn("tokens", n_tokens), measures, scan_follows=True
    )
    turn = F.struct("number", "role", "body", "tokens")
    numbered_df = groups.scan(
        numbered_df, {"system": last_non_null(F.when(F.col("role") == SYSTEM, turn))}
    )

    offset = F.col("tokens_so_far") - F.col("tokens")
    size = budget.tokens * _WINDOWS_PER_SECTION
    section_id = F.floor(offset / size)
    new_turn_number = F.when(F.col("section") == section_id, F.col("number"))
    return (
        numbered_df.withColumn(
            "section",
            F.explode(
                F.sequence(section_id, F.floor((offset + budget.history) / size))
            ),
        )
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.min(new_turn_number).alias("first"),
            F.min_by("system", new_turn_number).alias("system"),
        )
        .filter(F.col("first").isNotNull())
    )


def format_chats(
    turns_df: DataFrame,
    tokenizer: TextTokenizer,
    budget: ChatBudget = ChatBudget(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render conversations as training windows, one row per window.

    Output columns are ``conv_id``; ``first_turn``, the one-based position of the first new turn; ``text``;
    ``loss_spans``, the code point ranges of the new assistant messages; ``n_repeated``, the number of leading
    turns repeated from earlier windows; ``n_tokens``, counting each marker as one token; and ``over_budget``.
    Turns are never split. One that does not fit alongside the system turn gets its own ``over_budget`` window.

    Each input row is a turn, and duplicates are kept. Null texts and roles become empty strings, null turn
    numbers sort last, and ties are broken by role and content. Null ids form a single conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    text = fill_null(text_column, "")
    prepared_df = turns_df.select(
        as_column(id_column).alias("conv_id"),
        as_column(turn_column).isNull().alias("unplaced"),
        as_column(turn_column).alias("turn"),
        F.url_encode(fill_null(role_column, "")).alias("role"),
        F.left(text, F.lit(32)).alias("opening"),
        F.xxhash64(text).alias("digest"),
        escape(text).alias("body"),
    )

    def render_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema({"conv_id": batch["conv_id"].type, **_WINDOW_FIELDS})
            for start in range(0, batch.num_rows, _SECTIONS_PER_BATCH):
                windows = []
                for section in batch.slice(start, _SECTIONS_PER_BATCH).to_pylist():
                    turns = [Turn(**turn) for turn in section["turns"]]
                    system = section["system"] and Turn(**section["system"])
                    for context, new_turns in plan_windows(
                        turns, section["first"] - turns[0].number, system, budget
                    ):
                        windows.append(
                            {
                                "conv_id": section["conv_id"],
                                **_render_window(context, new_turns, budget),
                            }
                        )
                yield pa.RecordBatch.from_pylist(windows, schema)

    schema = f"conv_id {prepared_df.dtypes[0][1]}, {_WINDOW_SCHEMA}"
    return _split_into_sections(prepared_df, tokenizer, budget).mapInArrow(
        render_windows, schema
    )
