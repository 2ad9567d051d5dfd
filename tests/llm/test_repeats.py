from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import jobs
from lakewright.llm.ragged import lengths_to_bounds
from lakewright.llm.suffixes import loser_tree
from lakewright.llm.suffixes.exchange import suffix_blocks
from lakewright.llm.suffixes.matches import find_repeated_windows
from lakewright.llm.suffixes.records import SortKeyLayout, SuffixPartitioner, Suffixes
from lakewright.llm.suffixes.repeats import (
    SPANS_TYPE,
    bytes_outside_spans,
    remove_repeats,
    with_repeated_spans,
)
from lakewright.llm.suffixes.runs import (
    front_code,
    merge_front_coded_runs,
    deduplicate_suffixes,
    sort_suffixes,
)
from tests.llm.support import random_text, repeated_masks, runs_of
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string"
PASSAGE = random_text(40, seed=1)
NO_SEEDS = np.empty(0, np.uint64)


def build_suffix_blocks(
    texts: list[str], partitioner: SuffixPartitioner, block_size: int
) -> list[Suffixes]:
    batch = pa.record_batch(
        {"id": range(len(texts)), "variant": [0] * len(texts), "text": texts}
    )
    return list(
        suffix_blocks(
            [batch[i : i + 1] for i in range(len(texts))], partitioner, block_size
        )
    )


def expected_spans(rows: list[tuple], min_length: int = 50) -> list[tuple]:
    masks = repeated_masks(rows, min_length)
    return sort_rows((*row, runs_of(masks[row])) for row in rows)


@pytest.mark.parametrize("runs, letters", [(1, 3), (2, 1), (5, 2), (37, 256)])
def test_loser_tree_merges_runs_and_computes_lcp_array(runs, letters):
    rng = np.random.default_rng(runs)
    parts = [
        rng.integers(letters, size=(rng.integers(1, 400), 9), dtype=np.uint8)
        for _ in range(runs)
    ]
    keys = np.concatenate(
        [part[np.argsort(loser_tree.as_strings(part))] for part in parts]
    )
    lcp = np.append(0, loser_tree.common_prefix_lengths(keys[:-1], keys[1:]))
    order, merged_lcp = loser_tree.merge_runs(
        keys, lcp, lengths_to_bounds([len(part) for part in parts])
    )
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())
    assert merged_lcp.tolist() == [
        0,
        *loser_tree.common_prefix_lengths(keys[order[:-1]], keys[order[1:]]),
    ]


def test_merge_skips_known_common_prefixes():
    rng = np.random.default_rng(0)
    parts = [
        np.array(sorted(rng.integers(2, size=(12, 9)).tolist()), np.uint8)
        for _ in range(5)
    ]
    keys = np.concatenate(parts)
    bounds = lengths_to_bounds([12] * 5)
    lcp = np.concatenate(
        [
            np.append(0, loser_tree.common_prefix_lengths(part[:-1], part[1:]))
            for part in parts
        ]
    )
    # Overwrite the known prefixes with random bytes so that reading them would break the sort order.
    corrupted_keys = np.where(
        np.arange(9) < lcp[:, None],
        rng.integers(256, size=keys.shape, dtype=np.uint8),
        keys,
    )
    assert keys[
        loser_tree.merge_runs(corrupted_keys, lcp, bounds)[0]
    ].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize(
    "length, alphabet",
    [(1, "abcdefgh"), (7, "ab\0"), (13, "a\0"), (16, "ab"), (50, "aaaaaaaab")],
)
def test_front_coded_runs_preserve_all_repeats_for_small_alphabets(length, alphabet):
    rng = np.random.default_rng(length)
    layout = SortKeyLayout(length)
    texts = [
        "".join(alphabet[i] for i in rng.integers(len(alphabet), size=size))
        for size in range(0, 400, 11)
    ]
    texts += [
        text[:size] * 6
        for text in texts[-3:]
        for size in (1, 2, length - 1, length, length + 1, 2 * length)
    ]
    masks = [np.zeros(len(text), dtype=bool) for text in texts]
    encoded_runs = []
    local_spans = []
    for block in build_suffix_blocks(
        texts, SuffixPartitioner(layout, 1, NO_SEEDS), 150
    ):
        run, duplicate_spans = deduplicate_suffixes(sort_suffixes(block), layout)
        encoded_runs.extend(front_code(run, np.array([0, len(run.shared)]), layout))
        local_spans.extend(duplicate_spans)
    for doc_id, _, start, end in [
        *local_spans,
        *find_repeated_windows(merge_front_coded_runs(encoded_runs, layout), layout),
    ]:
        masks[doc_id][start:end] = True
    assert list(map(runs_of, masks)) == list(
        map(runs_of, repeated_masks(enumerate(texts), length).values())
    )


@pytest.mark.parametrize("period", ["a", "ab ", PASSAGE[:30]])
def test_periodic_text_deduplicates_to_few_suffixes_per_run(period):
    [block] = build_suffix_blocks(
        [period * 5000], SuffixPartitioner(SortKeyLayout(50), 1, NO_SEEDS), 10**6
    )
    assert (
        len(block) > 4900
        and len(
            deduplicate_suffixes(sort_suffixes(block), SortKeyLayout(50))[0].suffixes
        )
        < 20
    )


def test_hot_seed_is_distributed_across_range_partitions():
    texts = [f"{PASSAGE[:45]}{random_text(2, seed)}" for seed in range(800)]
    base_partitioner = SuffixPartitioner(SortKeyLayout(50), 8, NO_SEEDS)
    [skewed_block] = build_suffix_blocks(texts, base_partitioner, 10**6)
    seeds, counts = np.unique(base_partitioner.seeds(skewed_block), return_counts=True)
    [balanced_block] = build_suffix_blocks(
        texts, SuffixPartitioner(SortKeyLayout(50), 8, seeds[counts > 100]), 10**6
    )
    distinct_suffixes = deduplicate_suffixes(
        sort_suffixes(balanced_block), SortKeyLayout(50)
    )[0].suffixes
    assert np.bincount(skewed_block.range_numbers()).max() > 0.4 * len(skewed_block)
    assert np.bincount(distinct_suffixes.range_numbers()).max() < 0.2 * len(
        distinct_suffixes
    )


@pytest.mark.parametrize("sizes", [{}, {"block_size": 200, "fan_out": 6}])
def test_spans_match_brute_force_with_edge_cases_skew_and_multiple_rounds(frame, sizes):
    long_text = random_text(12_000, seed=2)
    rows = [
        *(
            (
                100 + seed,
                f"{random_text(3, seed + 10)} {PASSAGE} {random_text(3, seed + 500)}",
            )
            for seed in range(150)
        ),
        (-5, long_text),
        (1, long_text[30_000:] + " " + long_text[:200]),
        (2, "x" * 3000),
        (3, "x" * 49),
        (4, "x" * 50),
        (5, None),
        (6, ""),
        (7, "own " * 60),
        *[(8, "own " * 20)] * 2,
        (9, "one id " * 20),
        (9, "one id " * 20 + long_text[:70]),
        (None, PASSAGE),
        (None, "x" * 60),
    ]
    assert collect_sorted_rows(
        with_repeated_spans(frame(rows, SCHEMA).repartition(3), **sizes)
    ) == expected_spans(rows)


def test_remove_repeats_preserves_character_boundaries_and_all_columns(frame):
    # "é" and "ñ" share their first UTF-8 byte, so the match ends inside a character.
    rows = [
        (1, PASSAGE + "é", "a", 1),
        (2, f"Start {PASSAGE}ñ end", "b", 2),
        (3, PASSAGE, "c", 3),
        (4, None, None, 4),
    ]
    docs = frame(rows, "key long, body string, _spans string, _repeated_spans int")
    assert collect_sorted_rows(remove_repeats(docs, "key", "body")) == [
        rows[0],
        (2, "Start  end", "b", 2),
        rows[3],
    ]
    spans = frame(
        [("añb", [{"start": 0, "end": 2}]), (None, []), ("c", None)],
        f"text string, spans {SPANS_TYPE}",
    )
    assert collect_sorted_rows(spans.select(bytes_outside_spans("text", "spans"))) == [
        (None,),
        (b"c",),
        (b"\xb1b",),
    ]


def test_remove_repeats_handles_empty_input(frame):
    assert remove_repeats(frame([], SCHEMA)).count() == 0


def test_repeated_passages_report_matches_brute_force(spark, data_dir, texts):
    expected = []
    for (doc_id, text), mask in repeated_masks(texts.items()).items():
        retained_bytes = np.frombuffer(text.encode(), np.uint8)[~mask].tobytes()
        expected.append(
            (
                doc_id,
                len(mask),
                mask.sum(),
                len(runs_of(mask)),
                sha256(retained_bytes).hexdigest(),
                runs_of(mask),
            )
        )
    assert collect_sorted_rows(jobs.repeated_passages(spark, data_dir)) == expected
