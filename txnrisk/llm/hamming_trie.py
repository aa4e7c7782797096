"""Vectorized Hamming-distance similarity join over binary tries of 64-bit fingerprints."""

from collections.abc import Iterator

import numpy as np

_PAIRS_AT_ONCE = 200_000


class PatriciaTries:
    """Path-compressed tries, one per slice of `fingerprints` beginning at `starts`. Each slice must be sorted.

    Node ids below `len(fingerprints)` are leaves. Node `len(fingerprints) + i` branches between leaves `i - 1` and `i`.
    Each node stores a `_label`, the fingerprint of one of its leaves, and `_open_bits`, a mask of the low bits that
    are not part of its prefix.
    """

    def __init__(self, fingerprints: np.ndarray, starts: np.ndarray):
        self._prints = fingerprints
        self._label = np.tile(fingerprints, 2)
        self._open_bits = np.zeros_like(self._label)
        self._children = np.zeros((2, 2 * len(fingerprints)), np.int64)
        low = starts
        high = np.append(starts[1:], len(fingerprints))
        self.roots = nodes = self._add_nodes(low, high)
        while (is_internal := nodes >= len(fingerprints)).any():
            parents = nodes[is_internal]
            middle = nodes[is_internal] - len(fingerprints)
            low = np.concatenate([low[is_internal], middle])
            high = np.concatenate([middle, high[is_internal]])
            nodes = self._add_nodes(low, high)
            self._children[:, parents] = nodes.reshape(2, -1)

    def close_leaves(
        self, pairs: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield the leaf pairs within Hamming distance `max_distance` under each node pair, as two-row arrays.

        Both subtrees are traversed together, and a pair is pruned once its prefixes differ by more than that distance.
        Pairing a node with itself self-joins its leaves. Depth-first traversal limits the pairs held in memory.
        """
        stack = [pairs]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_AT_ONCE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            (first_label, second_label), (first_mask, second_mask) = (
                self._label[pairs],
                self._open_bits[pairs],
            )
            suffix_mask = first_mask | second_mask
            is_candidate = (
                np.bitwise_count((first_label ^ second_label) & ~suffix_mask)
                <= max_distance
            )
            yield pairs[
                :, is_candidate & (suffix_mask == 0) & (first_label != second_label)
            ]
            upper, lower = np.where(second_mask > first_mask, pairs[::-1], pairs)[
                :, is_candidate & (suffix_mask != 0)
            ]
            if len(upper):
                (left, right), is_self_pair = self._children[:, upper], upper == lower
                child_pairs = [
                    [child, np.where(is_self_pair, child, lower)]
                    for child in (left, right)
                ]
                stack.append(
                    np.concatenate(
                        [*child_pairs, [left[is_self_pair], right[is_self_pair]]],
                        axis=1,
                    )
                )

    def _add_nodes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Add and return the node covering each range of leaves. It branches at their highest differing bit."""
        suffix_mask = self._prints[low] ^ self._prints[high - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        left_max = self._prints[low] | suffix_mask >> 1
        left, right = low, high - 1
        while (right - left > 1).any():
            middle = (left + right) // 2
            in_left_subtree = self._prints[middle] <= left_max
            left = np.where(in_left_subtree, middle, left)
            right = np.where(in_left_subtree, right, middle)
        nodes = np.where(suffix_mask == 0, low, len(self._prints) + right)
        self._label[nodes], self._open_bits[nodes] = self._prints[low], suffix_mask
        return nodes
