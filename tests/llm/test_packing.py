import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakewright.llm import jobs
from lakewright.llm.packing import (
    TOKEN_TYPE,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import random_text
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

FRAGMENTS = [
    *"aZ9 \n\t.'é語🙂  　\x85\x1c\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module", params=[True, False], ids=["by word", "whole texts"])
def encode(request, tokenizer):
    return replace(tokenizer, byte_level=request.param).load()


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, plain_ids, texts):
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_trailing_whitespace_is_encoded_independently_of_next_text(encode, plain_ids):
    texts = ["", "\n\n", "a", "b\n\n", None, "c  ", "d"]
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters(tokenizer):
    letters = "".join(filter(str.isalpha, map(chr, range(0x110000))))
    assert (
        len(
            Tokenizer.from_str(tokenizer.definition).pre_tokenizer.pre_tokenize_str(
                letters
            )
        )
        == 1
    )


def run_packer(sizes: list[int], packer: SumOfSquaresPacker) -> list[list[Piece]]:
    documents = [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]
    return [
        *(window for document in documents for window in packer.add(document)),
        *packer.close(),
    ]


def test_document_placement_minimises_sum_of_squares():
    packer = SumOfSquaresPacker(20, math.inf, 10**6)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = Counter(
            {fill_level: len(windows) for fill_level, windows in packer.open.items()}
        )
        counts.update({level: -1, level + size: 1})
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 20))

    for size in np.random.default_rng(0).integers(1, 21, 500).tolist():
        candidates = [
            level for level in range(21 - size) if level == 0 or packer.open[level]
        ]
        assert packer.best_level(size) == min(
            candidates, key=lambda level: (compute_placement_cost(level, size), -level)
        )
        list(packer.add(Piece(0, size, 0, np.arange(size))))


def test_documents_pack_tightly_without_splitting():
    sizes = np.random.default_rng(1).choice([2, 3, 4], 3000).tolist()
    windows = run_packer(sizes, SumOfSquaresPacker(9, math.inf, 10**6))
    assert (
        sum(map(len, windows)) == len(sizes) and len(windows) <= 1.01 * sum(sizes) / 9
    )


@pytest.mark.parametrize("max_open", [7, 10**6])
def test_poorly_fitting_documents_are_split_when_windows_close(max_open):
    windows = run_packer([51] * 300 + [250], SumOfSquaresPacker(100, 0.0, max_open))
    pieces = sorted(
        (piece.doc_id, piece.start, piece.ids.tolist())
        for window in windows
        for piece in window
    )
    assert [token for _, _, ids in pieces for token in ids] == [*range(51)] * 300 + [
        *range(250)
    ]
    assert all(sum(len(piece.ids) for piece in window) <= 100 for window in windows)
    assert len(windows) <= (156 if max_open > 300 else 180)


def test_edge_case_rows_are_packed_and_assembled(frame, tokenizer, plain_ids):
    rows = [
        (1, None, 0),
        (2, "", 0),
        (None, "no id", 0),
        *[(3, "twice", 0)] * 2,
        (4, random_text(5000, 0), 0),
    ]
    docs = frame(rows, "key int, body string, sequence_id int")
    pieces = pack_documents(docs.coalesce(1), tokenizer, 7, 64, "key", "body")
    reversed_docs = frame(rows[::-1], docs.schema.toDDL()).coalesce(1)
    assert_same_rows(
        pack_documents(reversed_docs, tokenizer, 7, 64, "key", "body"), pieces
    )

    token_counts = Counter()
    for _, ids, doc_ids, lengths in collect_sorted_rows(
        assemble_sequences(pieces, pad_id=99_999, capacity=64)
    ):
        ids = np.frombuffer(ids, TOKEN_TYPE).tolist()
        assert ids[sum(lengths) :] == [99_999] * (64 - sum(lengths))
        token_counts.update(zip(np.repeat(np.array(doc_ids, object), lengths), ids))
    assert token_counts == Counter(
        (doc_id, token) for doc_id, text, _ in rows for token in [*plain_ids(text), 7]
    )
    assert pack_documents(docs.limit(0), tokenizer, 7, 64, "key", "body").count() == 0


def test_packing_does_not_shuffle(spark, tiny_data, tokenizer):
    assert "Exchange" not in get_query_plan(
        pack_documents(
            spark.read.parquet(f"{tiny_data}/documents.parquet"), tokenizer, 1
        )
    )


def test_packed_documents_round_trip_with_low_padding(
    spark, data_dir, texts, plain_ids
):
    pieces = (
        jobs.packed_documents(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["doc_id", "start"])
    )
    expected_ids = {
        doc_id: np.array([*plain_ids(text), 1], TOKEN_TYPE)
        for doc_id, text in texts.items()
    }
    reassembled = pieces.groupby("doc_id")["token_bytes"].agg(b"".join).to_dict()
    assert reassembled == {
        doc_id: ids.tobytes() for doc_id, ids in expected_ids.items()
    }
    for piece in pieces.itertuples():
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )

    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id")["length"].cumsum()
    assert (
        pieces["offset"] + pieces["length"] == end_offsets
    ).all() and end_offsets.max() == 2048
    assert pieces["length"].sum() > 0.98 * 2048 * pieces["sequence_id"].nunique()
