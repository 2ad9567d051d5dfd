"""Render training examples and prompts, and extract answers from generated text."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column, map_values


@dataclass(frozen=True)
class QAPromptStyle:
    """Prompt template defining the prefix, separator and suffix of a question-answer pair."""

    before: str
    between: str
    after: str

    def render(self, question: ColumnOrName, answer: ColumnOrName) -> Column:
        parts = [
            F.lit(self.before),
            as_column(question),
            F.lit(self.between),
            as_column(answer),
        ]
        return F.concat(*parts, F.lit(self.after))


# Three templates for formatting a question-answer pair as one training string.
PLAIN_STYLE = QAPromptStyle("Question: ", "\nAnswer: ", "<EOS>")
TAG_STYLE = QAPromptStyle("<START_Q>", "<END_Q><START_A>", "<END_A>")


def instruct_style(system_message: str) -> QAPromptStyle:
    """Build the template for instruction-tuned models, which starts with a system message."""
    return QAPromptStyle(
        f"<s>[INST] <<SYS>>\n{system_message}<</SYS>>\nText: ",
        " [/INST]\nOutput: ",
        " </s>",
    )


@dataclass(frozen=True)
class AnswerMarkers:
    """Start and end markers that delimit an answer, and the labels to strip from it."""

    start: str
    end: str | None = None
    labels: tuple[str, ...] = ()

    def answer(self, text: ColumnOrName) -> Column:
        """Extract the answer after the last start marker. If a marker is missing, that side is not truncated."""
        answer = F.substring_index(as_column(text), self.start, -1)
        answer = F.trim(F.substring_index(answer, self.end, 1) if self.end else answer)
        for label in self.labels:
            answer = F.replace(answer, F.lit(label))
        return answer

    def prompt(self, text: ColumnOrName) -> Column:
        """Extract the generation prompt: the training text up to and including its last start marker."""
        text = as_column(text)
        answer_length = F.length(F.substring_index(text, self.start, -1))
        return F.when(
            text.contains(self.start), F.left(text, F.length(text) - answer_length)
        ).otherwise(text)


TAG_MARKERS = AnswerMarkers("<START_A>", "<END_A>")
INSTRUCT_MARKERS = AnswerMarkers("[/INST]", labels=("Output: ", "output: ", "\n"))


def chat_messages(
    system: Column, user: Column, assistant: Column | None = None
) -> Column:
    """Build an array of (role, content) messages. Omit ``assistant`` when building a generation prompt."""
    turns = {"system": system, "user": user, "assistant": assistant}
    provided_turns = {
        role: content for role, content in turns.items() if content is not None
    }
    return F.array(
        *[
            F.struct(F.lit(role).alias("role"), text.alias("content"))
            for role, text in provided_turns.items()
        ]
    )


@dataclass(frozen=True)
class ChatStyle:
    """Chat template with a start marker per role and a shared end-of-turn marker."""

    openers: Mapping[str, str] = field(
        default_factory=lambda: {
            role: f"<|{role}|>\n" for role in ("system", "user", "assistant")
        }
    )
    closer: str = "</s>\n"

    def render(self, messages: ColumnOrName, ask_assistant: bool = False) -> Column:
        """Render messages as one string. ``ask_assistant`` appends the assistant marker to prompt generation."""
        turns = F.transform(
            as_column(messages),
            lambda turn: F.concat(
                map_values(turn["role"], self.openers),
                turn["content"],
                F.lit(self.closer),
            ),
        )
        return F.concat(
            F.array_join(turns, ""),
            F.lit(self.openers["assistant"] if ask_assistant else ""),
        )
