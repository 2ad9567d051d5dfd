import json
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest

from lakewright.functions.prompts import ChatStyle
from lakewright.plans.corpus import completions, instructions, ticket_notes
from lakewright.plans.corpus.expected_sql import (
    RENDERED_CHATS_SQL,
    RENDERED_NOTES_SQL,
    TOKEN_BLOCK_PACKING_SQL,
)
from tests.support import (
    assert_same_rows,
    assert_proportions,
    query,
    collect_sorted_rows,
)


def assert_shuffled(positions) -> None:
    """Assert that ``positions``, given in ID order, is a permutation of 1..n uncorrelated with that order."""
    original_positions = np.arange(1, len(positions) + 1)
    assert sorted(positions) == list(original_positions)
    assert (
        abs(np.corrcoef(positions, original_positions)[0, 1])
        <= 5 / len(positions) ** 0.5
    )


def test_instruction_mixture_meets_source_quotas(spark, data_dir, tmp_path):
    mixture = instructions.instruction_mixture(spark, data_dir, str(tmp_path)).toArrow()
    source = query(data_dir, "FROM instruction_examples")
    assert set(collect_sorted_rows(mixture)) <= set(collect_sorted_rows(source))
    pdf = mixture.to_pandas()
    for name, fraction in instructions.PROPORTIONS.items():
        quota = round(fraction * (source.num_rows // 10), 6) // 1
        ids = pdf["example_id"][pdf["task_source"] == name]
        assert abs(len(ids) - quota) <= 4 * quota**0.5 + 1 and (
            name == "reasoning" or ids.is_unique
        )

    shards = list(tmp_path.glob("*/*.jsonl"))
    records = [json.loads(line) for shard in shards for line in shard.open()]
    assert len(shards) == 32 and {tuple(record) for record in records} == {
        tuple(source.column_names)
    }
    assert_same_rows(instructions.instruction_mixture(spark, data_dir), mixture)


def test_mix_folders_combines_sources_and_oversamples_small_ones(spark, tmp_path):
    for name, id_range in {
        "a1": (0, 2000),
        "a2": (2000, 4000),
        "b": (5000, 5020),
    }.items():
        spark.range(*id_range, numPartitions=1).write.parquet(str(tmp_path / name))
    folders = {
        "a": [str(tmp_path / "a1"), str(tmp_path / "a2")],
        "b": [str(tmp_path / "b")],
    }
    options = {
        "proportions": {"a": 0.6, "b": 0.3, "absent": 0.1},
        "size": 1000,
        "thin": True,
    }
    pdf = (
        instructions.mix_folders(spark, folders, str(tmp_path / "out"), **options)
        .toArrow()
        .to_pandas()
    )
    a_ids, b_ids = (pdf["id"][pdf["task_source"] == name] for name in folders)
    assert list(pdf.columns) == ["id", "task_source"]
    assert (
        len(a_ids) == pytest.approx(600, abs=99)
        and a_ids.is_unique
        and a_ids.min() < 2000 < a_ids.max()
    )
    assert len(b_ids) == pytest.approx(300, abs=70) and b_ids.nunique() < 20


def test_instructions_are_rendered_and_shuffled(spark, data_dir):
    result = (
        instructions.instruction_shuffle(spark, data_dir)
        .toArrow()
        .sort_by("example_id")
    )
    sql = r"""
        SELECT example_id, 'Question: ' || inputs || E'\nAnswer: ' || targets || '<EOS>' AS training_text
        FROM instruction_examples WHERE training_text IS NOT NULL
    """
    assert_same_rows(result.drop(["shuffle_position"]), query(data_dir, sql))
    assert_shuffled(result["shuffle_position"].to_pylist())


def test_four_way_split_proportions_hold_across_subsets(spark, data_dir):
    pdf = (
        instructions.four_way_split(spark, data_dir)
        .toArrow()
        .sort_by("example_id")
        .to_pandas()
    )
    for subset in [
        pdf,
        pdf[: len(pdf) // 2],
        *[group for _, group in pdf.groupby("task_source")],
    ]:
        assert_proportions(
            subset["split"],
            {"train": 0.7, "test": 0.15, "valid": 0.075, "calibration": 0.075},
        )


def test_notes_corpus_is_written_per_style_and_split(spark, data_dir, tmp_path):
    corpus = ticket_notes.scored_notes_corpus(spark, data_dir, str(tmp_path)).toArrow()
    assert_same_rows(corpus.drop(["split"]), query(data_dir, RENDERED_NOTES_SQL))
    assert_proportions(corpus["split"].to_pandas(), {"train": 0.8, "test": 0.2})
    for style in ("tag", "instruct"):
        shards = tmp_path.glob(f"*/{style}/*/*.jsonl")
        written_rows = [
            (shard.parent.name, json.loads(line)["input"])
            for shard in shards
            for line in shard.open()
        ]
        assert sorted(written_rows) == collect_sorted_rows(
            corpus, "split", f"{style}_text"
        )


def test_chat_corpus_is_written_in_shuffled_order(spark, data_dir, tmp_path):
    corpus = (
        ticket_notes.chat_task_corpus(spark, data_dir, str(tmp_path))
        .orderBy("task", "ticket_id")
        .toArrow()
    )
    assert_same_rows(
        corpus.drop(["shuffle_position"]), query(data_dir, RENDERED_CHATS_SQL)
    )
    assert_shuffled(corpus["shuffle_position"].to_pylist())
    written_positions = query(
        data_dir, f"SELECT shuffle_position FROM '{tmp_path}/*.parquet'"
    )["shuffle_position"].to_pylist()
    assert written_positions == sorted(written_positions)


def test_daily_runs_do_not_overwrite_previous_output(spark, tiny_data, tmp_path):
    revisions_df = ticket_notes.load_revisions(spark, tiny_data)
    for day in (30, 31):
        ticket_notes.write_daily_prompts(
            revisions_df, str(tmp_path), "trial", datetime(2023, 12, day), days=7
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "trial_20231230T000000",
        "trial_20231231T000000",
    ]


def test_default_model_predicts_json_for_held_out_notes(spark, data_dir):
    pdf = completions.ticket_json_generation(spark, data_dir).toArrow().to_pandas()
    assert not pdf.duplicated(["ticket_id", "task"]).any()
    assert set(pdf["prediction"][pdf["task"] == "JSON Accuracy"]) == {"0", "1"}

    sql = """
        SELECT ticket_id, json(repair_actions)::VARCHAR AS truth FROM repair_tickets
        WHERE json_valid(repair_actions)
          AND ticket_id NOT IN (SELECT ticket_id FROM ticket_revisions WHERE review_score = 5)
    """
    held_out = pdf[pdf["task"] == "JSON Prediction"].merge(
        query(data_dir, sql).to_pandas()
    )
    assert not held_out["used_in_fitting"].any() and pdf["used_in_fitting"].any()
    assert (
        len(held_out) > 100
        and (held_out["prediction"] == held_out["truth"]).mean() > 0.8
    )


def test_baseline_evaluates_long_answers_without_truncation(frame):
    # The notes and answers are synthetic test data.
    step = {"Do": "Swap", "Part": "Fan"}
    long_answer = json.dumps([dict(reversed(step.items()))] * 30)
    rows = [
        (1, "swap fan", json.dumps([step]), 5),
        (2, "Swap fan. " * 30, long_answer, 1),
        (3, "Swap fan. " * 29, long_answer, 1),
    ]
    revisions_df = frame(
        rows,
        "ticket_id int, resolution_details string, resolutions_json string, review_score int",
    )
    revisions_df = revisions_df.selectExpr(
        "*", "1 AS rev", "'Resolved' AS ticket_state", "'Production' AS device_state"
    )
    predictions_df = completions.predict_baseline_answers(revisions_df).where(
        "task = 'JSON Accuracy'"
    )
    assert len(long_answer) > ticket_notes.MAX_ANSWER_CHARS
    assert collect_sorted_rows(predictions_df, "ticket_id", "prediction") == [
        (1, "1"),
        (2, "1"),
        (3, "0"),
    ]


def test_custom_model_receives_full_prompts(spark, tiny_data):
    def load_model():
        return lambda batch: batch["prompt"].str.len().astype(str)

    df = completions.ticket_json_generation(
        spark, tiny_data, load_model=load_model
    ).where("task = 'JSON Accuracy'")
    assert collect_sorted_rows(df.select("model").distinct()) == [("language_model",)]
    assert df.where("int(prediction) < length(notes) + length(answer)").isEmpty()


def test_span_corruption_is_reversible_and_samples_boundaries_uniformly(
    spark, data_dir
):
    block_rows = collect_sorted_rows(
        query(data_dir, TOKEN_BLOCK_PACKING_SQL), "source", "block_number", "tokens"
    )
    blocks = {
        (source, block_number): tokens for source, block_number, tokens in block_rows
    }
    examples = collect_sorted_rows(instructions.span_corruption(spark, data_dir))
    sentinels = [f"<extra_id_{index}>" for index in range(28)]
    unmasked = []
    masked = []
    for source, block_number, inputs, targets in examples:
        assert (len(inputs), len(targets), inputs[-1], targets[-1]) == (
            512,
            114,
            "</s>",
            "</s>",
        )
        unmasked += [
            inputs[start + 1 : stop]
            for start, stop in pairwise([-1, *map(inputs.index, sentinels)])
        ]
        masked += [
            targets[start + 1 : stop]
            for start, stop in pairwise([*map(targets.index, sentinels), 113])
        ]
        assert sum(map(list.__add__, unmasked[-28:], masked[-28:]), []) == blocks.pop(
            (source, block_number)
        )
    assert not blocks and all(unmasked) and all(masked)
    for spans, expected_rate in [(unmasked, 27 / 482), (masked, 27 / 84)]:
        assert np.mean([len(span) == 1 for span in spans]) == pytest.approx(
            expected_rate, abs=0.4 / len(examples) ** 0.5
        )


def test_generate_answers_strips_echoed_prompt(frame):
    # The prompt and model response are synthetic test data.
    prompts_df = frame(
        [(f"<|user|>\nnotes</s>\n{ChatStyle().openers['assistant']}",)], "prompt string"
    )
    answers_df = completions.generate_answers(
        prompts_df, lambda: lambda batch: batch["prompt"] + "JSON Structure:\n[1]</s>"
    )
    assert collect_sorted_rows(answers_df, "prediction") == [("[1]",)]


def test_held_out_texts_split_into_prompts_and_expected_answers(spark, data_dir):
    test_rows = (
        ticket_notes.scored_notes_corpus(spark, data_dir)
        .where("split = 'test'")
        .collect()
    )
    prompts = ticket_notes.held_out_prompts(spark, data_dir).toArrow()
    expected_answers = sorted(
        (style, row.answer.strip(" "))
        for row in test_rows
        for style in ("tag", "instruct")
    )
    assert collect_sorted_rows(prompts, "prompt_style", "expected") == expected_answers
    assert all(
        prompt.endswith(("<START_A>", "[/INST]"))
        for prompt in prompts["prompt"].to_pylist()
    )
