import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm.fingerprints import GEAR, Chunker, containment, fingerprint
from lakewright.llm.ragged import byte_view
from tests.llm.support import random_text
from tests.support import collect_sorted_rows

TEXT = random_text(3000, seed=0)


def reference_chunk_lengths(data: bytes, average_size: int) -> list[int]:
    """Compute chunk lengths using a byte-by-byte rolling Gear hash that resets at each chunk boundary."""
    lengths, rolling_hash, length = [], 0, 0
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        length = length + 1
        divisor = average_size * 4 if length <= average_size else average_size // 4
        if length == 4 * average_size or (
            length >= average_size // 4 and rolling_hash < 2**16 // divisor
        ):
            lengths.append(length)
            rolling_hash = length = 0
    return lengths + [length] * (length > 0)


@pytest.mark.parametrize("average", [64, 1024])
def test_chunks_match_rolling_hash_reference(average):
    texts = ["", "short", TEXT, "a" * 5000, "", TEXT[:700]]
    end_offsets = list(Chunker(average).ends(*byte_view(pa.array(texts))))
    assert np.diff([0, *end_offsets]).tolist() == [
        size
        for text in texts
        for size in reference_chunk_lengths(text.encode(), average)
    ]


def test_normalised_chunk_sizes_are_close_to_target_average():
    lengths = np.array(reference_chunk_lengths(TEXT.encode(), 64))
    assert 64 <= lengths.mean() <= 85 and lengths.std() < 0.4 * lengths.mean()
    with pytest.raises(ValueError):
        Chunker(100)


def test_containment_is_shift_resistant_and_weighted_by_length(frame):
    other_text = random_text(3000, seed=1)
    long_text = random_text(60_000, seed=2)
    cases = [
        (TEXT, TEXT, 1, 1),
        (TEXT, f"shifted {TEXT}", 0.98, 1),
        (TEXT, TEXT[10_000:] + TEXT[:10_000], 0.97, 1),
        (TEXT, TEXT[: len(TEXT) // 2] + other_text, 0.48, 0.52),
        # The excerpt starts mid-chunk, so its chunk boundaries take a few chunks to resynchronise.
        (long_text[-9000:], long_text, 0.94, 1),
        (long_text, long_text[-9000:], 0.01, 0.03),
        (TEXT, other_text, 0, 0),
        (None, "", 1, 1),
        ("", TEXT, 0, 0),
        (TEXT, None, 0, 0),
    ]
    pairs = frame(cases, "text string, fingerprint string, low double, high double")
    scores = pairs.select(
        "low", containment(fingerprint("text"), fingerprint("fingerprint")), "high"
    )
    assert all(low <= score <= high for low, score, high in collect_sorted_rows(scores))


def test_fingerprint_is_independent_of_other_rows(frame):
    docs = frame(
        [(TEXT,), ("before",), (TEXT,), (None,), ("",), (TEXT,)], "text string"
    ).coalesce(1)
    fingerprints = collect_sorted_rows(docs.select(fingerprint("text")).distinct())
    assert len(fingerprints) == 3 and fingerprints[0] == (b"",)
    assert docs.limit(0).select(fingerprint("text")).collect() == []
