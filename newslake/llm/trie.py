"""A double-array trie (Aoe, 1989) with vectorized prefix search from many start positions."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where byte ``c`` transitions from node ``n`` to ``base[n] + c`` if ``check[base[n] + c] == n``.

    The root is node 0. ``value`` holds the value of the key that ends at each node, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys. Nodes with the most children are placed first; the rest fill the gaps."""
        children = defaultdict(list)
        for prefix in sorted(
            {key[:end] for key in values for end in range(1, len(key) + 1)}
        ):
            children[prefix[:-1]].append(prefix[-1])

        occupied = bytearray(b"\1" + bytes(512))
        nodes = {b"": 0}
        bases = {}
        by_degree_desc = sorted(children.items(), key=lambda item: -len(item[1]))
        for _, degree_group in groupby(by_degree_desc, key=lambda item: len(item[1])):
            slot = 0
            for prefix, labels in degree_group:
                slot = occupied.index(0, max(slot, labels[0]))
                while any(occupied[slot + label - labels[0]] for label in labels):
                    slot = occupied.index(0, slot + 1)
                bases[prefix] = slot - labels[0]
                for label in labels:
                    nodes[prefix + bytes([label])] = bases[prefix] + label
                    occupied[bases[prefix] + label] = 1
                occupied.extend(bytes(max(0, slot + 513 - len(occupied))))

        base, check, value = np.zeros(len(occupied), np.int32), *np.full(
            (2, len(occupied)), -1, np.int32
        )
        for prefix, node in nodes.items():
            base[node], value[node] = bases.get(prefix, 0), values.get(prefix, -1)
            check[node] = nodes[prefix[:-1]] if prefix else -1
        return cls(base, check, value)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find the keys that are prefixes of each query ``data[start:limit]``.

        For each key length, yield the length, the indices of the matching queries and the matched values.
        """
        query_ids = np.flatnonzero(starts < limits)
        node = np.zeros(len(query_ids), np.int32)
        length = 0
        while len(query_ids):
            positions = starts[query_ids] + length
            child = self.base[node] + data.take(positions, mode="clip")
            active = np.flatnonzero(
                (self.check[child] == node) & (positions < limits[query_ids])
            )
            query_ids = query_ids[active]
            node = child[active]
            length = length + 1
            value = self.value[node]
            matches = np.flatnonzero(value >= 0)
            yield length, query_ids[matches], value[matches]
