"""Text embeddings with a pluggable encoder. The default encoder requires no model download."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.models.arrays import to_lists

# Maps a batch of texts to a matrix with one embedding per row.
Encoder = Callable[[list[str]], np.ndarray]


def hashed_word_encoder(max_tokens: int | None = None) -> Encoder:
    """Return a case-insensitive encoder that averages word vectors (only the first ``max_tokens``, if given).

    A word's vector is its 64-bit hash with each bit mapped to +1 or -1. Different words are
    nearly orthogonal, so the cosine similarity of two texts reflects their word overlap.
    """

    def encode(texts: list[str]) -> np.ndarray:
        cleaned = pc.replace_substring_regex(
            pa.array(texts, pa.large_string()), r"[^\pL\pN]+", " "
        )
        words = pc.split_pattern(pc.utf8_trim(pc.utf8_lower(cleaned), " "), " ")
        words = pc.list_slice(words, 0, max_tokens) if max_tokens else words
        dict_encoded = words.flatten().dictionary_encode()
        hashes = pd.util.hash_array(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ).astype("<u8")
        signs = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(np.int8) * 2 - 1
        )
        offsets = words.offsets.to_numpy()
        return (
            np.add.reduceat(
                signs[dict_encoded.indices.to_numpy()], offsets[:-1], dtype=np.int32
            )
            / np.diff(offsets)[:, None]
        )

    return encode


def _vectors(
    texts: pa.Array, encode: Encoder, batch_size: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the embedding matrix of the distinct texts and each input text's row index in it."""
    dict_encoded = texts.dictionary_encode()
    distinct_texts = dict_encoded.dictionary.to_pylist()
    batches = [
        encode(distinct_texts[start : start + batch_size])
        for start in range(0, len(distinct_texts), batch_size)
    ]
    return (
        np.concatenate(batches or [np.zeros((1, 1))], dtype=np.float32),
        dict_encoded.indices,
    )


def embed_text(
    text: ColumnOrName,
    load_encoder: Callable[[], Encoder] = hashed_word_encoder,
    batch_size: int = 2_048,
) -> Column:
    """Embed a text column, preserving nulls. Each task loads the encoder once and deduplicates texts per batch."""

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for batch in batches:
            vectors, indices = _vectors(batch, encode, batch_size)
            yield to_lists(vectors).take(indices)

    return embed(as_column(text))


def text_cosine(
    left: ColumnOrName,
    right: ColumnOrName,
    load_encoder: Callable[[], Encoder] = hashed_word_encoder,
    batch_size: int = 2_048,
) -> Column:
    """Return the cosine similarity of two texts, or null if either is null. Embeddings stay local to the task."""

    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for pair in batches:
            vectors, indices = _vectors(pa.concat_arrays(pair), encode, batch_size)
            a, b = np.split(
                vectors.astype(np.float64)[indices.fill_null(0).to_numpy()], 2
            )
            norm_products = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            similarities = np.clip(
                (a * b).sum(axis=1) / np.where(norm_products > 0, norm_products, 1),
                -1,
                1,
            )
            yield pc.if_else(pc.and_(*map(pc.is_valid, pair)), similarities, None)

    return compare(as_column(left), as_column(right))
