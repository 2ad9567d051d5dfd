import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lakewright.llm import jobs
from lakewright.llm.pieces.double_array import DoubleArrayTrie
from lakewright.llm.pieces.unigram import UNKNOWN_PENALTY, UnigramModel, log_scores
from lakewright.llm.pieces.viterbi import best_path
from lakewright.llm.tokens import tokenizer_path
from tests.llm.support import random_text
from tests.support import collect_sorted_rows

FRAGMENTS = [*"aetéß語𝔘 \n▁0", "  ", "the", "ing", "tion", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_file(tokenizer_path(jobs.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def best_score(model):
    """Return a reference function that computes a text's best segmentation score by dynamic programming."""
    piece_ids = model.trie.value[model.trie.value >= 0].tolist()
    scores = {
        model.surfaces[piece_id].as_py().decode(): model.scores[piece_id]
        for piece_id in piece_ids
    }
    unknown_score = model.scores.min() - UNKNOWN_PENALTY

    def compute_best_score(text: str) -> float:
        best = [0.0]
        for end in range(1, len(text) + 1):
            candidates = [
                best[start] + scores[text[start:end]]
                for start in range(end - 1)
                if text[start:end] in scores
            ]
            best.append(
                max([best[-1] + scores.get(text[end - 1], unknown_score), *candidates])
            )
        return best[-1]

    return compute_best_score


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=4).map(bytes)
    )
)
def test_trie_search_matches_brute_force(keys):
    entries = {key: value for value, key in enumerate(keys)}
    text = bytes(np.random.default_rng(0).choice([0, 1, 97, 255], 200).tolist())
    matches = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(text, np.uint8), np.repeat([120, 200], [120, 80])
    )
    assert set(zip(*matches)) == {
        (start, start + len(key), value)
        for key, value in entries.items()
        for start in range(200)
        if text.startswith(key, start, 120 if start < 120 else 200)
    }


def test_best_path_beats_greedy_and_breaks_ties_by_later_edge():
    start = np.array([0, 1, 2, 0, 1])
    end = np.array([1, 2, 3, 2, 3])
    assert best_path(start, end, np.array([-1, -9, -9, -1, -2.0]), 3).tolist() == [0, 4]
    assert best_path(start, end, np.array([-1, -1, -1, -2, -2.0]), 3).tolist() == [0, 4]


@settings(max_examples=100, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=20).map("".join),
        min_size=1,
    )
)
def test_encoding_maximizes_likelihood_and_round_trips(
    model, library, best_score, texts
):
    [encoded] = model.encode_arrays([pa.array(texts)])
    [decoded] = model.decode_arrays([encoded])
    assert [text.decode() for text in decoded.to_pylist()] == texts
    for text, ids in zip(texts, encoded.to_pylist()):
        fallback_text = b"".join(
            model.surfaces[piece].as_py() for piece in ids if library.is_byte(piece)
        ).decode()
        total_score = model.scores[ids].sum() + len(fallback_text) * (
            model.scores.min() - UNKNOWN_PENALTY
        )
        assert total_score == pytest.approx(best_score(f" {text}"))


def test_unigram_token_ids_match_sentencepiece(model, library, tmp_path):
    # Build a synthetic model with the same pieces and scores, declared as a unigram model.
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = score
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    texts = [f"{random_text(6, seed)}.\n𝔘" for seed in range(300)]
    [actual] = UnigramModel.from_file(str(tmp_path / "unigram.model")).encode_arrays(
        [pa.array(texts)]
    )
    expected = SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    ).encode(texts)
    # Ignore order because permutations of the same pieces tie, e.g. "a" + "aa" and "aa" + "a".
    assert list(map(sorted, actual.to_pylist())) == list(map(sorted, expected))


def test_log_scores_preserves_scores_and_converts_ranks_to_log_probabilities():
    assert log_scores(np.array([-1.5, -0.25])).tolist() == [-1.5, -0.25]
    assert np.exp(log_scores(np.array([-1e9, 0.0, -7.0]))) == pytest.approx(
        np.array([2, 6, 3]) / 11
    )


def test_encode_and_decode_handle_edge_case_texts_and_ids(frame, model, library):
    texts = [
        None,
        "",
        " ",
        "𝔘",
        "same",
        "same",
        "ab" * 3000,
        random_text(40_000, seed=3),
    ]
    docs = frame(list(enumerate(texts)), "ids int, text string")
    assert collect_sorted_rows(
        docs.select("ids", model.decode(model.encode("text")))
    ) == list(enumerate(texts))
    encoded = [
        ids for _, ids in collect_sorted_rows(docs.select("ids", model.encode("text")))
    ]
    assert encoded[:2] == [None, []]
    assert library.id_to_piece(encoded[3]) == [
        "▁",
        "<0xF0>",
        "<0x9D>",
        "<0x94>",
        "<0x98>",
    ]
    assert docs.limit(0).select(model.encode("text")).collect() == []

    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xF0>")
    ids_df = frame(
        [([1, word_id, 2],), ([word_id, None, -1, 10**6],), ([word_id, lead_byte_id],)],
        "ids array<int>",
    )
    assert collect_sorted_rows(ids_df.select(model.decode("ids"))) == [
        ("the",),
        ("the ⁇  ⁇  ⁇ ",),
        ("the�",),
    ]


def test_document_pieces_round_trip_through_sentencepiece(
    spark, data_dir, texts, library
):
    rows = collect_sorted_rows(jobs.document_pieces(spark, data_dir))
    assert {doc_id: library.decode(ids) for doc_id, ids, _, _ in rows} == texts
    assert all(count == len(ids) and round_trips for _, ids, count, round_trips in rows)
    assert sum(row[2] for row in rows) < 1.05 * sum(
        map(len, library.encode(list(texts.values())))
    )
