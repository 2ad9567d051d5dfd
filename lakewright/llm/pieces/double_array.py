"""A byte-level double-array trie (Aoe, 1989), with matching vectorised across all offsets of a text."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_NONE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie rooted at 0. Byte ``b`` transitions to ``child = base[node] + b`` if ``check[child] == node``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, assigning each node the lowest base at which all its child slots are free."""
        labels = defaultdict(set)
        for key in entries:
            for depth, label in enumerate(key):
                labels[key[:depth]].add(label)

        slots, bases, occupied_mask = {b"": 0}, {}, 1
        for prefix in sorted(labels):
            conflict_mask = 0
            for label in labels[prefix]:
                conflict_mask |= occupied_mask >> label
            bases[prefix] = (conflict_mask ^ (conflict_mask + 1)).bit_length() - 1
            for label in labels[prefix]:
                slots[prefix + bytes([label])] = bases[prefix] + label
                occupied_mask |= 1 << bases[prefix] + label

        size = occupied_mask.bit_length() + 256
        trie = cls(
            np.zeros(size, np.int32),
            np.full(size, _NONE, np.int32),
            np.full(size, _NONE, np.int32),
        )
        for prefix, slot in slots.items():
            trie.base[slot] = bases.get(prefix, 0)
            trie.check[slot] = slots[prefix[:-1]] if prefix else _NONE
            trie.value[slot] = entries.get(prefix, _NONE)
        return trie

    def matches(
        self, data: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key match in non-empty ``data``, shortest first.

        A match starting at offset ``i`` must end at or before ``stops[i]``.
        """
        results = []
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int32)
        length = 0
        while len(start):
            child = self.base[node] + data[start + length]
            length += 1
            valid = np.flatnonzero(self.check[child] == node)
            start, node = start[valid], child[valid]
            value = self.value[node]
            terminal = np.flatnonzero(value != _NONE)
            results.append((start[terminal], start[terminal] + length, value[terminal]))
            in_bounds = np.flatnonzero(start + length < stops[start])
            start, node = start[in_bounds], node[in_bounds]
        return tuple(np.concatenate(column) for column in zip(*results))
