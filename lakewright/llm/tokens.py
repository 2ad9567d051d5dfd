"""Encode text to token ids using a ``tokenizers`` file. Each distinct word is encoded once per task and cached."""

import json
import os
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.llm.ragged import (
    byte_view,
    batch_texts_by_size,
    to_binaries,
    to_ragged_lists,
)

Encode = Callable[[pa.Array], pa.ListArray]

# Bytes of text split into words per batch, and the size limit of the word-to-ids cache.
WORD_POOL_BYTES = 8 << 20
_MEMORY_BYTES = 32 << 20

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points from U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenizer_path(name: str) -> str:
    """Return the path of the vocabulary file ``name`` under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Splits texts into words, encodes the uncached ones and concatenates the token ids for each text.

    ``find_word_starts`` returns a mask, from the second byte on, of boundaries that no token can span.
    ``encode_words`` takes a binary array of words. A null text produces no ids.
    """

    def __init__(
        self, find_word_starts: Callable[[np.ndarray], np.ndarray], encode_words: Encode
    ):
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        indices = (
            pc.fill_null(pc.index_in(distinct_words, self._words), -1).to_numpy().copy()
        )
        uncached = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, batch_texts_by_size(uncached))]
        )
        if self._words.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        return ids.take(indices)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = byte_view(texts)
        starts = np.ones(len(data) + 1, dtype=bool)
        starts[1:-1] = self._word_starts(data)
        # Don't split before a text's last byte: the lookahead may have read the first byte of the next text.
        starts[bounds - 1] = False
        starts[bounds] = True
        word_bounds = np.flatnonzero(starts)
        words = to_binaries(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return to_ragged_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)]
        )


def _byte_level_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer always splits.

    These lie between an ASCII letter and an ASCII non-letter, and before a space or around a newline
    that is not followed by whitespace. The lead bytes C2, E1, E2 and E3 may begin Unicode whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    starts = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    next_byte = data[2:]
    before_non_whitespace = (
        (next_byte > 0x20) & (next_byte != 0xC2) & (next_byte - np.uint8(0xE1) > 2)
    )
    space, newline = ((data[1:-1] == byte) & before_non_whitespace for byte in b" \n")
    starts[:-1] |= space | newline
    starts[1:] |= newline
    return starts


def _no_word_starts(data: np.ndarray) -> np.ndarray:
    return np.zeros_like(data[1:], dtype=bool)


@dataclass(frozen=True)
class TextTokenizer:
    """A tokenizer whose definition is serialised with each task, so executors do not need its file.

    No special tokens are added, and special token strings in the input are treated as ordinary text.
    """

    definition: str
    byte_level: bool

    @classmethod
    def from_file(cls, path: str) -> "TextTokenizer":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        return cls(definition, byte_level)

    def load(self) -> Encode:
        """Return a function that encodes texts to lists of token ids, for use within a single task."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize

        def encode_word(word: bytes) -> list[int]:
            text = word.decode(errors="replace")
            if self.byte_level and text.removeprefix(" ").isalpha():
                # The pre-tokenizer never splits a run of letters, and calling the model directly is 3x as fast.
                return [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, "strict", _BYTE_SPELLING)[0]
                    )
                ]
            return tokenizer.encode(text, add_special_tokens=False).ids

        def encode_words(words: pa.Array) -> pa.ListArray:
            ids, bounds = [], [0]
            for word in words.to_numpy(zero_copy_only=False):
                ids += encode_word(word)
                bounds.append(len(ids))
            return to_ragged_lists(np.array(ids, np.int32), np.array(bounds))

        return WordEncoder(
            _byte_level_word_starts if self.byte_level else _no_word_starts,
            encode_words,
        )

    def count(self, text: ColumnOrName) -> Column:
        """Return the number of tokens in a text, or 0 for null."""

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.load()
            for texts in batches:
                yield from (
                    pc.list_value_length(encode(chunk))
                    for chunk in batch_texts_by_size(texts, WORD_POOL_BYTES)
                )

        return F.arrow_udf(count_tokens, "int")(as_column(text))
