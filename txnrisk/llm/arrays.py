"""NumPy helpers shared by several operators."""

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes every output bit depend on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each byte span. Equal spans have the same hash in any buffer."""
    powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_hashes[1:])
    aligned_hashes = (prefix_hashes[ends] - prefix_hashes[starts]) * powers[
        len(data) - starts
    ]
    return splitmix64(
        aligned_hashes * np.uint64(pow(_HASH_BASE, -len(data), 2**64))
        + (ends - starts).astype(np.uint64)
    )
