"""Vectorised word tokenization of Arrow batches, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from txnrisk.llm.arrays import counts_to_offsets, hash_spans

# Spark regex matching one word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables from byte to character class. A word is a run of bytes of one class; class 0 is the delimiter.
NON_WHITESPACE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)
SPLIT_PUNCTUATION_CLASSES = bytes(
    map(sum, zip(NON_WHITESPACE_CLASSES, ALPHANUMERIC_CLASSES, strict=True))
)

SPACE = ord(" ")
SHARD_BYTES = 2 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts. Word `i` is `data[starts[i]:ends[i]]`; text `t` begins with word `firsts[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return each word with one trailing space, so the array's data buffer holds the space-separated words."""
        split_points = np.concatenate(
            [np.column_stack([self.starts, self.ends + 1]).ravel(), [len(self.data)]]
        )
        data, offsets = buffers(
            _binary_array(self.data, split_points).take(np.arange(len(self.starts)) * 2)
        )
        delimited = data.copy()
        delimited[offsets[1:] - 1] = SPACE
        return _binary_array(delimited, offsets)


def split_words(
    texts: pa.Array, classes: bytes = NON_WHITESPACE_CLASSES, lower: bool = True
) -> TokenizedTexts:
    """Split `texts` into words, lowercasing A-Z if `lower` is set. A null text has no words."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, text_starts = buffers(
        pc.binary_join_element_wise(texts.fill_null(empty), space, empty)
    )
    raw = data.tobytes().lower() if lower else data.tobytes()
    byte_classes = np.frombuffer(raw.translate(classes), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(0)) != 0)
    word_runs = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[word_runs]
    return TokenizedTexts(
        np.frombuffer(raw, np.uint8),
        starts,
        boundaries[word_runs + 1],
        np.searchsorted(starts, text_starts),
        text_starts,
    )


def tokens_from_buffer(data: np.ndarray) -> pa.Array:
    """Rebuild the token array from the data buffer of `TokenizedTexts.spellings`."""
    return _binary_array(data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]))


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    data, offsets = buffers(tokens)
    return hash_spans(data, offsets[:-1], offsets[1:])


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def shards(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Return evenly sized slices of whole texts, each at most `shard_bytes` plus one text, to bound task memory."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // shard_bytes) + 1)
    return (
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def sharded_udf(
    func: Callable[..., pa.Array], return_type: str, shard_bytes: int = SHARD_BYTES
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF applied per shard to a text column (null as empty) and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        shard_slices = shards(columns[0], shard_bytes)
        return pa.concat_arrays(
            [func(*(column[shard] for column in columns)) for shard in shard_slices]
        )

    # The UDF is deterministic; marking it otherwise only stops the optimizer from re-evaluating it for a filter.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text, *other_columns: udf(coalesce(text, lit("")), *other_columns)


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)
