"""The questions, answers and chat turns in these tests are synthetic."""

from pyspark.sql import functions as F

from lakewright.functions.prompts import (
    INSTRUCT_MARKERS,
    TAG_MARKERS,
    TAG_STYLE,
    ChatStyle,
    chat_messages,
)


def test_training_text_splits_back_into_prompt_and_answer(check):
    rendered = TAG_STYLE.render(F.lit("why?"), "x")
    check(TAG_MARKERS.answer(rendered), {" because\n": "because\n"})
    check(TAG_MARKERS.prompt(rendered), {"because": "<START_Q>why?<END_Q><START_A>"})


def test_missing_marker_does_not_truncate_text(check):
    check(
        TAG_MARKERS.answer("x"),
        {" plain ": "plain", "a<END_A>b": "a", "<START_A>a<END_A><START_A>cut": "cut"},
    )
    check(TAG_MARKERS.prompt("x"), {"plain": "plain"})
    check(
        INSTRUCT_MARKERS.answer("x"),
        {"[/INST]a [/INST] \nOutput: b\nc ": "bc", "output: d": "d"},
    )


def test_chat_markers_are_configurable(check):
    style = ChatStyle({"system": "S:", "user": "U:", "assistant": "A:"}, closer=";")
    check(
        style.render(chat_messages(F.lit("s"), F.col("x"), F.lit("a"))),
        {"u": "S:s;U:u;A:a;"},
    )
    check(
        style.render(chat_messages(F.lit("s"), F.col("x")), ask_assistant=True),
        {"u": "S:s;U:u;A:"},
    )
