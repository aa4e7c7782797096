"""Word vectors trained by random indexing and pooled into one vector per text.

Each word has a sparse index vector of +1 and -1 entries derived from its hash. Its word vector is the sum of the index
vectors of its context words across the corpus, so words in similar contexts get similar vectors. Case is preserved and
runs of punctuation are treated as words, since both are strong quality signals.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.llm.frames import repartition_if_small
from txnrisk.llm.words import SPLIT_PUNCTUATION_CLASSES, shards, split_words

_INDEX_SIGNS = (1, -1, 1, -1)


def train_word_vectors(
    docs: DataFrame, rows: int = 2**14, dimensions: int = 64, window: int = 2
) -> np.ndarray:
    """Train an embedding table of unit vectors by summing context up to `window` words away across all texts.

    Words are hashed into `rows` buckets, so the table size is independent of the corpus. Unused rows are zero.
    """
    if not 1 <= dimensions <= 256:
        raise ValueError("dimensions must be between 1 and 256")
    names = ["row", *(f"d{i}" for i in range(dimensions))]
    sum_partition = partial(_sum_neighbours, names=names, rows=rows, window=window)
    texts = repartition_if_small(docs.select(col("text").cast("string")))
    partial_sums = texts.mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in names)
    )
    row_indices, *sums = partial_sums.groupBy("row").sum(*names[1:]).toArrow().columns
    table = np.zeros((rows, dimensions))
    table[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def pooled_width(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + 3


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's word vector mean and standard deviation, log word count, distinct ratio and repeat rate."""
    words = split_words(texts, SPLIT_PUNCTUATION_CLASSES, lower=False)
    row_indices = _hash_to_row_indices(words.hashes(), len(vectors))
    pooled = np.zeros((len(texts), pooled_width(vectors)), np.float32)
    for i, (start, end) in enumerate(pairwise(words.firsts.tolist())):
        if num_words := end - start:
            sequence = row_indices[start:end]
            distinct, counts = np.unique(sequence, return_counts=True)
            frequencies = (counts / num_words).astype(np.float32)
            embeddings = vectors[distinct]
            mean = np.einsum("w,wd->d", frequencies, embeddings)
            stddev = np.sqrt(
                np.einsum("w,wd->d", frequencies, (embeddings - mean) ** 2)
            )
            repeat_rate = np.count_nonzero(sequence[1:] == sequence[:-1]) / num_words
            pooled[i] = np.concatenate(
                [
                    mean,
                    stddev,
                    [np.log1p(num_words), len(distinct) / num_words, repeat_rate],
                ]
            )
    return pooled


def _hash_to_row_indices(hashes: np.ndarray, rows: int) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32) % rows


def _sum_neighbours(
    batches: Iterator[pa.RecordBatch], names: list[str], rows: int, window: int
) -> Iterator[pa.RecordBatch]:
    dimensions = len(names) - 1
    sums = np.zeros(rows * dimensions, np.int64)
    for texts in (
        batch["text"][shard] for batch in batches for shard in shards(batch["text"])
    ):
        words = split_words(texts, SPLIT_PUNCTUATION_CLASSES, lower=False)
        hashes = words.hashes()
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        row_starts = _hash_to_row_indices(hashes, rows).astype(np.int64) * dimensions
        for byte_index, sign in enumerate(_INDEX_SIGNS):
            dim_indices = (hashes >> 8 * byte_index & 255).astype(
                np.int64
            ) * dimensions >> 8
            for offset in range(1, window + 1):
                increments = sign * (text_ids[offset:] == text_ids[:-offset])
                np.add.at(sums, row_starts[offset:] + dim_indices[:-offset], increments)
                np.add.at(sums, row_starts[:-offset] + dim_indices[offset:], increments)
    table = sums.reshape(rows, dimensions)
    nonzero_rows = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch([nonzero_rows, *table[nonzero_rows].T], names)
