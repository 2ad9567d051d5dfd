"""Synthetic text generators and brute-force reference implementations shared across tests."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np


def random_words(num_words: int, seed: int) -> list[str]:
    """Generate independent random words, some containing multibyte characters."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzéñ語"))
    words = rng.choice(letters, (num_words, 8))
    sizes = rng.integers(3, 9, num_words)
    return ["".join(word[:size]) for word, size in zip(words, sizes)]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Find connected components by depth-first search and return ``(id, degree, min ID in component, kept)`` rows."""
    neighbours = {node: set() for node in sorted(ids)}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component = {}
    for root in neighbours:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = root
                stack.extend(neighbours[node])
    return [
        (node, len(adjacent), component[node], component[node] == node)
        for node, adjacent in neighbours.items()
    ]


def jaccard_edges(
    texts: Mapping[int, str | None], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple[int, int]]:
    """Return all document ID pairs whose word-shingle Jaccard similarity is at least ``threshold``."""
    inverted_index, set_sizes = defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").lower().encode().split()
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        set_sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (set_sizes[a] + set_sizes[b] - overlap) >= threshold
    ]


def repeated_masks(
    rows: Iterable[tuple[int | None, str | None]], window_size: int = 50
) -> dict[tuple, np.ndarray]:
    """Return a byte mask for each row, marking windows that also occur in a document with a smaller ID."""
    first_seen, masks = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        data = (text or "").encode()
        mask = masks[doc_id, text] = np.zeros(len(data), dtype=bool)
        for start in range(0 if doc_id is None else len(data) - window_size + 1):
            if (
                first_seen.setdefault(data[start : start + window_size], doc_id)
                < doc_id
            ):
                mask[start : start + window_size] = True
    return masks


def runs_of(mask: np.ndarray) -> list[dict]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
