"""A double-array trie of byte strings, with prefix search vectorised over many start positions."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT, NONE = 0, -1
# How far back to search for free slots for a node with multiple children. Earlier gaps rarely fit.
_SEARCH_LOOKBACK = 512


class DoubleArrayTrie(NamedTuple):
    """A trie in which `state` transitions on `byte` to `target = base[state] + byte` if `check[target] == state`.

    `value` holds the key's value at terminal states and `NONE` elsewhere.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, mapping: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, giving each node the first base at which all its child slots are free."""
        base, check, value = {}, {}, {}
        occupied, first_free, last_occupied = bytearray(b"\1"), 1, 0
        queue = deque([(ROOT, 0, sorted(mapping))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = mapping[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            occupied.extend(bytes(max(0, last_occupied + 513 - len(occupied))))
            min_byte, first_free = min(branches), occupied.find(0, first_free)
            slot = occupied.find(
                0,
                max(
                    min_byte,
                    first_free,
                    last_occupied - _SEARCH_LOOKBACK if len(branches) > 1 else 0,
                ),
            )
            while any(occupied[slot - min_byte + byte] for byte in branches):
                slot = occupied.find(0, slot + 1)
            base[state] = slot - min_byte
            for byte, group in branches.items():
                child = base[state] + byte
                occupied[child], check[child], last_occupied = (
                    1,
                    state,
                    max(last_occupied, child),
                )
                queue.append((child, depth + 1, group))

        def to_dense_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(last_occupied + 256, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, NONE),
            to_dense_array(value, NONE),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find every key that begins at one of `starts` and ends at or before the corresponding limit.

        Returns an array with three rows: start, end and value.
        """
        results = [np.zeros((3, 0), np.int32)]
        states = np.full(len(starts), ROOT, np.int32)
        positions = starts
        while len(states):
            targets = self.base[states] + data.take(positions, mode="clip")
            active = np.flatnonzero(
                (positions < limits) & (self.check[targets] == states)
            )
            states = targets[active]
            starts = starts[active]
            positions = positions[active] + 1
            limits = limits[active]
            values = self.value[states]
            terminal = np.flatnonzero(values != NONE)
            results.append(
                np.stack([starts[terminal], positions[terminal], values[terminal]])
            )
        return np.concatenate(results, axis=1)
