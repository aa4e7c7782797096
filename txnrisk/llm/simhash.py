"""SimHash near-duplicate detection: fingerprinting, a Hamming-distance trie self-join, and connected components."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    signum,
    xxhash64,
)
from xxhash import xxh64_intdigest

from txnrisk.llm.arrays import expand_group_indices
from txnrisk.llm.frames import document_key, pack_rows_with_key, select_texts
from txnrisk.llm.hamming_trie import PatriciaTries
from txnrisk.llm.words import buffers, sharded_udf, split_words
from txnrisk.operators.batches import group_starts, iter_complete_groups
from txnrisk.operators.graph import connected_components
from txnrisk.operators.joins import skew_join
from txnrisk.operators.ranking import top_n_per_key
from txnrisk.sources.scratch import materialize

_HASH_SEED = 42
_DEFAULT_MAX_LEAVES = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_leaves: int = 4096,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (the lowest id in its connected component).

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's shingles, after lowercasing
    A-Z. A text shorter than `shingle_words` is a single shingle; a null text or one with no words has fingerprint zero.
    Fingerprints within Hamming distance `max_distance` are linked. Rows with null or duplicate ids are linked as usual;
    `component_id` is null only if every id in the component is null. `max_leaves` limits the trie size per task and
    never affects the result. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    members = _members(docs, shingle_words, max_distance, max_leaves)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    hex_fingerprint = lower(lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return skew_join(members, component_ids, "component").select(
        "key.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_leaves: int = 4096,
) -> DataFrame:
    """Keep one unchanged row per `near_duplicate_groups` component, choosing the lowest id (nulls last)."""
    members = _members(docs, shingle_words, max_distance, max_leaves)
    canonical = top_n_per_key(
        members, "component", [asc_nulls_last("key.doc_id"), "key.text_hash"]
    )
    return (
        pack_rows_with_key(docs)
        .join(canonical, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return edges `(a, b)` giving the same components as all distinct `print` pairs within `max_distance` bits.

    The bits are split into blocks, and a linked pair differs in at most `max_distance` of them. Each choice of those
    blocks has a trie that branches on the remaining bits first and requires an exact match on them, so its subtries
    can be distributed across tasks. A subtrie with more than `max_leaves` leaves is split into parts, and every pair
    of parts is compared in some task.
    """
    masks = [
        lit(mask - (mask >> 63 << 64)).cast("long")
        for mask in _exact_match_masks(fingerprints.count(), max_distance)
    ]
    exploded = fingerprints.select("print", explode(array(*masks)).alias("mask"))
    leaves = exploded.select(
        "print", xxhash64("mask", col("print").bitwiseAND(col("mask"))).alias("subtrie")
    )
    oversized = (
        leaves.groupBy("subtrie")
        .agg(ceil(count("*") / max_leaves).alias("parts"))
        .filter("parts > 1")
    )
    leaves = leaves.join(materialize(oversized, "crowded"), "subtrie", "left").fillna(
        {"parts": 1}
    )

    own_part = pmod(xxhash64("print"), col("parts"))
    other_part = col("other")
    replicated = leaves.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    ).select(
        xxhash64(
            "subtrie", least(own_part, other_part), greatest(own_part, other_part)
        ).alias("meeting"),
        signum(own_part - other_part).cast("byte").alias("side"),
        "print",
    )
    ordered = replicated.repartition("meeting").sortWithinPartitions(
        "meeting", "side", col("print") < 0, "print"
    )
    return ordered.mapInArrow(
        partial(_join_tries, max_distance=max_distance), "a bigint, b bigint"
    ).distinct()


def _members(
    docs: DataFrame, shingle_words: int, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return each row's `key`, `print` and `component`. Fingerprints are deduplicated before the self-join."""
    if shingle_words < 1 or not 0 <= max_distance <= 32:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 32"
        )
    simhash_udf = sharded_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    hashed = materialize(
        select_texts(docs).select(document_key(), simhash_udf("text").alias("print")),
        "fingerprints",
    )
    edges = link_fingerprints(
        materialize(hashed.select("print").distinct(), "prints"),
        max_distance,
        max_leaves,
    )
    joined = skew_join(
        hashed,
        connected_components(edges).withColumnRenamed("node", "print"),
        "print",
        "left",
    )
    return materialize(
        joined.withColumn("component", coalesce("component", "print")), "members"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    data, offsets = buffers(words.spellings())
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    text_ids, positions = expand_group_indices(shingle_counts)
    starts = words.firsts[text_ids] + positions
    ends = np.minimum(starts + shingle_words, words.firsts[text_ids + 1])
    joined = data.tobytes()
    spans = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1), strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], _HASH_SEED) for a, b in spans),
        np.uint64,
        len(text_ids),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_words = shingle_counts > 0
    text_starts = np.flatnonzero(positions == 0)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, text_starts)
        fingerprints[has_words] |= (2 * bit_counts > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _exact_match_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return a mask of the bits each trie branches on first. Larger corpora use finer blocks to keep subtries small."""
    exact_blocks = 2
    while exact_blocks < 4 and num_fingerprints > _DEFAULT_MAX_LEAVES * 2 ** (
        64 * exact_blocks // (exact_blocks + max_distance)
    ):
        exact_blocks += 1
    num_blocks = exact_blocks + max_distance
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [sum(selected) for selected in combinations(block_masks, exact_blocks)]


def _join_tries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join the single trie of each `meeting` group, or join its two tries, and yield one edge per linked leaf."""
    for leaves in iter_complete_groups(batches, ["meeting"]):
        fingerprints = leaves["print"].to_numpy()
        starts = np.unique(group_starts(leaves, ["meeting", "side"]))
        tries = PatriciaTries(fingerprints.view(np.uint64), starts)
        sides = leaves["side"].to_numpy()[starts]
        left_ids = np.flatnonzero(sides <= 0)
        parent = np.arange(len(fingerprints))
        for a, b in tries.close_leaves(
            tries.roots[np.stack([left_ids, left_ids - sides[left_ids]])], max_distance
        ):
            while (unmerged := parent[a] != parent[b]).any():
                a, b = parent[a[unmerged]], parent[b[unmerged]]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
        is_linked = fingerprints != fingerprints[parent]
        yield pa.record_batch(
            {"a": fingerprints[is_linked], "b": fingerprints[parent[is_linked]]}
        )
