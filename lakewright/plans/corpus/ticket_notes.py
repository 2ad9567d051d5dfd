"""Training sets and prompts for a language model that converts ticket notes to JSON."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, fill_null
from lakewright.functions.prompts import (
    INSTRUCT_MARKERS,
    TAG_MARKERS,
    TAG_STYLE,
    ChatStyle,
    chat_messages,
    instruct_style,
)
from lakewright.functions.text import clean_notes, truncate_text, redact_serials
from lakewright.functions.times import utc_time
from lakewright.operators.aggregates import latest_per_key
from lakewright.operators.numbering import add_shuffled_row_numbers
from lakewright.operators.reshape import filter_rows
from lakewright.operators.sampling import random_split
from lakewright.session import map_concurrently
from lakewright.sources.scans import load_table
from lakewright.storage.published import publish
from lakewright.storage.scratch import materialize, scratch_folder
from lakewright.storage.sinks import write_jsonl
from lakewright.storage.tables import VersionedFolder

TOP_SCORE = 5
MAX_ANSWER_CHARS = 256
PROMPT_STYLES = ("tag", "instruct")
CORPUS_SHARES = {"train": 0.8, "test": 0.2}

# Task names, their system messages, and the headings used in user and assistant messages.
PREDICTION = "JSON Prediction"
ACCURACY = "JSON Accuracy"
SYSTEM_MESSAGES = {
    PREDICTION: "Describe the repair as JSON.",
    ACCURACY: "Score the JSON against the notes.",
}
NOTES_HEADING = "Ticket Notes:\n"
DATA_HEADING = "\n\nJSON Data:\n"
ANSWER_HEADINGS = {PREDICTION: "JSON Structure:\n", ACCURACY: "Correct Score:\n"}


def load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket revisions. Rows with the same ``ticket_id`` and ``rev`` are duplicates."""
    return load_table(spark, data_dir, "ticket_revisions")


def top_scored_pairs(revisions: DataFrame) -> DataFrame:
    """Return distinct (``notes``, ``answer``) pairs with the top review score, redacting serial numbers in notes."""
    top_scored = filter_rows(
        revisions,
        not_null=["resolution_details", "resolutions_json"],
        equals={"review_score": TOP_SCORE},
    )
    notes = redact_serials("resolution_details").alias("notes")
    return top_scored.select(
        notes, F.col("resolutions_json").alias("answer")
    ).distinct()


def expand_by_task(
    df: DataFrame,
    score: Column | None = None,
    system_messages: Mapping[str, str] = SYSTEM_MESSAGES,
) -> DataFrame:
    """Explode each row of ``notes`` and ``answer`` into one row per ``task``, with its chat ``messages``.

    If the answer's ground-truth ``score`` is given, the messages include the assistant turn for training.
    """
    notes = F.concat(F.lit(NOTES_HEADING), "notes")
    turns = {
        PREDICTION: (notes, F.col("answer")),
        ACCURACY: (F.concat(notes, F.lit(DATA_HEADING), "answer"), score),
    }
    task_structs = []
    for task, (user_message, response) in turns.items():
        assistant_message = (
            None if score is None else F.concat(F.lit(ANSWER_HEADINGS[task]), response)
        )
        messages = chat_messages(
            F.lit(system_messages[task]), user_message, assistant_message
        )
        task_structs.append(
            F.struct(F.lit(task).alias("task"), messages.alias("messages"))
        )
    return df.select("*", F.inline(F.array(*task_structs)))


def resolved_notes(revisions: DataFrame) -> DataFrame:
    """Return cleaned ``notes`` and the ``answer`` from each ticket's latest resolved revision.

    Only revisions with non-empty notes and the device back in production are considered.
    """
    resolved = filter_rows(
        revisions, equals={"ticket_state": "Resolved", "device_state": "Production"}
    )
    latest = latest_per_key(
        resolved.filter(F.col("resolution_details") != ""), ["ticket_id"], ["rev"]
    )
    notes = clean_notes("resolution_details")
    answer = fill_null("resolutions_json", "")
    return latest.select(
        "ticket_id", "rev", notes.alias("notes"), answer.alias("answer")
    )


def build_ticket_prompts(
    revisions: DataFrame,
    style: ChatStyle = ChatStyle(),
    answer_characters: int | None = MAX_ANSWER_CHARS,
) -> DataFrame:
    """Build one ``prompt`` per task from :func:`resolved_notes`, truncating answers to ``answer_characters``."""
    texts = resolved_notes(revisions)
    texts = (
        texts.withColumn("answer", truncate_text("answer", answer_characters))
        if answer_characters
        else texts
    )
    prompt = style.render("messages", ask_assistant=True).alias("prompt")
    return expand_by_task(texts).select(
        "ticket_id", "task", "rev", "notes", "answer", prompt
    )


def write_daily_prompts(
    revisions: DataFrame, output: str, experiment: str, now: datetime, days: int = 14
) -> DataFrame:
    """Publish prompts for work completed in the last ``days`` days to a table named by experiment and timestamp."""
    recent = revisions.filter(
        F.col("work_end_at") > utc_time(now - timedelta(days=days))
    )
    return publish(
        build_ticket_prompts(recent), f"{output}/{experiment}_{now:%Y%m%dT%H%M%S}"
    )


def daily_ticket_prompts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish prompts for tickets resolved in the two weeks up to the latest revision."""
    revisions = load_revisions(spark, data_dir)
    now = revisions.agg(F.max("changed_at")).first()[0] or datetime.now()
    return write_daily_prompts(
        revisions, output or scratch_folder(spark, "prompts"), "daily", now
    )


def _render_examples(pairs: DataFrame, system_message: str, seed: int) -> DataFrame:
    styles = dict(zip(PROMPT_STYLES, (TAG_STYLE, instruct_style(system_message))))
    text_columns = {
        f"{name}_text": style.render("notes", "answer")
        for name, style in styles.items()
    }
    return pairs.withColumns(
        {"split": random_split(CORPUS_SHARES, seed, "notes", "answer"), **text_columns}
    )


def scored_notes_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    system_message: str = SYSTEM_MESSAGES[PREDICTION],
    seed: int = 4,
) -> DataFrame:
    """Build a fine-tuning corpus from the top-scored notes and write it as JSON Lines per prompt style and split."""
    corpus = _render_examples(
        materialize(top_scored_pairs(load_revisions(spark, data_dir))),
        system_message,
        seed,
    )
    with VersionedFolder(
        spark, output or scratch_folder(spark, "notes-corpus")
    ).new_version() as folder:

        def write_split(style_and_split: tuple[str, str]) -> None:
            style, split = style_and_split
            examples = corpus.filter(F.col("split") == split).select(
                F.col(f"{style}_text").alias("input")
            )
            write_jsonl(examples, f"{folder}/{style}/{split}")

        map_concurrently(spark, write_split, product(PROMPT_STYLES, CORPUS_SHARES))
    return corpus


def held_out_prompts(
    spark: SparkSession,
    data_dir: str,
    system_message: str = SYSTEM_MESSAGES[PREDICTION],
    seed: int = 4,
) -> DataFrame:
    """Split each test example of :func:`scored_notes_corpus` into a prompt and its expected answer."""
    markers_by_style = dict(
        zip(PROMPT_STYLES, (TAG_MARKERS, replace(INSTRUCT_MARKERS, end="</s>")))
    )
    prompt_structs = [
        F.struct(
            F.lit(style).alias("prompt_style"),
            markers.prompt(f"{style}_text").alias("prompt"),
            markers.answer(f"{style}_text").alias("expected"),
        )
        for style, markers in markers_by_style.items()
    ]
    corpus = _render_examples(
        top_scored_pairs(load_revisions(spark, data_dir)), system_message, seed
    )
    return corpus.filter(F.col("split") == "test").select(
        F.inline(F.array(*prompt_structs))
    )


def chat_task_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    system_messages: Mapping[str, str] = SYSTEM_MESSAGES,
    style: ChatStyle = ChatStyle(),
    seed: int = 42,
) -> DataFrame:
    """Publish a shuffled multi-task training set covering JSON generation and scoring."""
    renames = {"resolution_details": "notes", "resolutions_json": "answer"}
    scored = (
        load_revisions(spark, data_dir)
        .filter(all_not_null(*renames, "review_score"))
        .withColumnsRenamed(renames)
    )
    deduplicated = scored.select(
        "ticket_id", "rev", "notes", "answer", "review_score"
    ).distinct()
    chats = expand_by_task(
        materialize(deduplicated),
        (F.col("review_score") == TOP_SCORE).cast("int").cast("string"),
        system_messages,
    )
    key_columns = ["ticket_id", "rev", "task"]
    shuffled = add_shuffled_row_numbers(
        chats, key_columns, "shuffle_position", seed, ordered_output=True
    )
    corpus = shuffled.select(
        *key_columns,
        "messages",
        style.render("messages").alias("chat_text"),
        "shuffle_position",
    )
    return publish(corpus, output or scratch_folder(spark, "chat-corpus"))
