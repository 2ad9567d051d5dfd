"""Encode texts as the most likely sequence of SentencePiece pieces, and decode ids back to text.

Each text is prefixed with a space, spaces map to the whitespace marker, and out-of-vocabulary
characters fall back to their UTF-8 bytes. No normalisation is applied, and a literal marker in the
input is encoded as bytes, so decoding is lossless. Ties between equally likely encodings are
broken in favour of the longer final piece.

``encode`` and ``decode`` are column expressions. Duplicate rows get identical results, other columns
are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.llm.pieces.double_array import DoubleArrayTrie
from lakewright.llm.pieces.viterbi import best_path
from lakewright.llm.ragged import (
    byte_view,
    list_bounds,
    parent_indices,
    portions,
    concat_ranges,
    batch_texts_by_size,
    to_binaries,
    to_ragged_lists,
)
from lakewright.llm.tokens import WordEncoder

# SentencePiece's whitespace marker, its decoded text for unknown ids, and the score penalty
# for an unknown character relative to the rarest piece.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 18


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Convert piece scores to log probabilities.

    Unigram models already store log probabilities. BPE models store integer ranks, which are
    converted to probabilities using Zipf's law.
    """
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class UnigramModel:
    """A piece vocabulary with log probabilities. ``surfaces``, ``scores`` and ``is_character`` are indexed by id."""

    trie: DoubleArrayTrie
    surfaces: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    pieces_span_words: bool

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model with byte fallback."""
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")

        vocab_size = processor.get_piece_size()
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            for piece_id in range(vocab_size)
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        surfaces = {piece_id: piece.encode() for piece_id, piece in pieces.items()}
        trie = DoubleArrayTrie.build(
            {surface: piece_id for piece_id, surface in surfaces.items()}
        )
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = UNKNOWN_TEXT.encode()
        scores = np.zeros(vocab_size)
        scores[list(pieces)] = log_scores(
            np.array([processor.get_score(piece_id) for piece_id in pieces])
        )
        return cls(
            trie=trie,
            surfaces=pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(vocab_size)]
            ),
            scores=scores,
            is_character=np.array(
                [len(pieces.get(piece_id, "")) == 1 for piece_id in range(vocab_size)]
            ),
            byte_ids=np.array(byte_ids, np.int32),
            unknown_id=processor.unk_id(),
            pieces_span_words=any(
                " " in piece.lstrip(" ") for piece in pieces.values()
            ),
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space[1:] & ~is_space[:-1] & (not self.pieces_span_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, bounds = byte_view(words)
        start, end, piece_ids = self.trie.matches(
            data, bounds[1:][parent_indices(bounds)]
        )

        is_unknown = np.ones(len(data), dtype=bool)
        is_character = self.is_character[piece_ids]
        is_unknown[concat_ranges(start[is_character], (end - start)[is_character])] = (
            False
        )
        fallback_offsets = np.flatnonzero(is_unknown)
        # Apply the penalty once per character, on its leading UTF-8 byte.
        penalty = np.where(
            data[fallback_offsets] & 0xC0 == 0x80,
            0.0,
            self.scores.min() - UNKNOWN_PENALTY,
        )

        start = np.concatenate([fallback_offsets, start])
        end = np.concatenate([fallback_offsets + 1, end])
        path = best_path(
            start, end, np.concatenate([penalty, self.scores[piece_ids]]), len(data)
        )
        ids = np.concatenate([self.byte_ids[data[fallback_offsets]], piece_ids])[path]
        return to_ragged_lists(ids, np.searchsorted(start[path], bounds))

    def _with_ids(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        encode = WordEncoder(self._word_starts, self._encode_words)
        for batch in batches:
            for texts in batch_texts_by_size(batch.cast(pa.binary()), _BYTES_PER_BATCH):
                ids = encode(
                    pc.if_else(
                        pc.equal(texts, b""),
                        texts,
                        pc.binary_replace_slice(texts, 0, 0, " "),
                    )
                )
                yield texts, pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=texts.is_null()
                )

    def encode_arrays(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode texts to piece ids in size-bounded batches. Nulls are preserved, and empty texts produce no ids."""
        return (ids for _, ids in self._with_ids(batches))

    def _spelled(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.fill_null(pc.list_flatten(id_lists), self.unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        data, piece_bounds = byte_view(self.surfaces.take(valid_ids))
        texts = to_binaries(data, piece_bounds[list_bounds(id_lists)])
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def decode_arrays(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Decode each list of ids to bytes and strip the leading space. Nulls are preserved."""
        for id_lists in batches:
            yield from (
                self._spelled(id_lists[rows])
                for rows in portions(list_bounds(id_lists), _IDS_PER_BATCH)
            )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text of any length to piece ids. Nulls are preserved, and empty texts produce no ids."""
        return F.arrow_udf(self.encode_arrays, "array<int>")(as_column(text))

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a struct of ``ids``, as in :meth:`encode`, and ``round_trips``, true if they decode to the input.

        Encoding and decoding share one UDF to avoid serialising the ids to Python again.
        """

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, ids in self._with_ids(batches):
                yield pa.StructArray.from_arrays(
                    [ids, pc.equal(self._spelled(ids), texts)], ["ids", "round_trips"]
                )

        return F.arrow_udf(encode_and_decode, "ids array<int>, round_trips boolean")(
            as_column(text)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode piece ids to text.

        Control ids produce no output. Null and out-of-vocabulary ids are treated as unknown, and
        invalid UTF-8 is replaced with U+FFFD. A null array returns null.
        """
        return F.make_valid_utf8(
            F.arrow_udf(self.decode_arrays, "binary")(as_column(ids)).cast("string")
        )
