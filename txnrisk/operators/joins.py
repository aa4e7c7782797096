"""Join helpers that broadcast small tables and split skewed keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from txnrisk.operators.sizing import input_buckets, input_bytes, is_small

# About 100 MB of UUIDs in a hash table.
MAX_BROADCAST_KEYS = 1_000_000

# The Bloom filter uses one 64-bit word per roughly five stored UUIDs, capped at about 80 MB in a hash table.
_BYTES_PER_WORD = 160
_MIN_WORDS, _MAX_WORDS = 2**12, 2**21
_BITS_PER_KEY = 4


def skew_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to a `table` that was aggregated by that key.

    AQE splits a skewed join only if both sides come directly from a shuffle, and an aggregate would feed the join
    without one. Wrapping its key in a no-op expression forces that shuffle; broadcast joins are unaffected.
    """
    join_keys = [on] if isinstance(on, str) else on
    return rows.join(
        table.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def colocated_join(
    rows: DataFrame, table: DataFrame, owner: str, key: str
) -> DataFrame:
    """Left join on `owner` and `key`, which must be unique in `table`, leaving the result partitioned by `owner` only.

    A regular join would partition by both columns. A window over the union of both sides needs only `owner`, so rows
    bucketed by it are not shuffled, and others are shuffled once for this join and any later per-owner operations.
    """
    # A union preserves its inputs' partitioning only if their partition columns match, which the rename ensures.
    left, right = (
        side.withColumnRenamed(owner, "_owner")
        for side in (rows.withColumn("_own", lit(True)), table)
    )
    if num_buckets := input_buckets(rows):
        combined = union_all([left, right.repartition(num_buckets, "_owner")])
    else:
        combined = union_all([left, right]).repartition("_owner")
    key_window = Window.partitionBy("_owner", key)
    lookup_cols = {
        name: F.max(name).over(key_window)
        for name in table.columns
        if name not in (owner, key)
    }
    return (
        combined.withColumns(lookup_cols)
        .filter("_own")
        .drop("_own")
        .withColumnRenamed("_owner", owner)
    )


def bloom_filter_join(small_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, which must have the same type on both sides, for a `large_df` whose rows mostly don't match.

    A broadcast Bloom filter of bounded size drops nearly all unmatched rows before the shuffle. It has no false
    negatives, and the join removes its false positives. Evaluation is fully lazy, so the result can be used in a view.
    `small_df` is read twice and must produce the same keys both times.
    """
    if is_small(large_df):
        return small_df.join(large_df, key)
    num_words = min(
        max(input_bytes(small_df) // _BYTES_PER_WORD, _MIN_WORDS), _MAX_WORDS
    )
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = small_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (
        key_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return small_df.join(
        large_df.join(broadcast(bloom_filter), may_match, "left_semi"), key
    )


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a narrow DataFrame has few enough rows to broadcast."""
    return is_small(keys) or keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, filtered DataFrame if it has few enough rows; otherwise leave it unchanged.

    The planner estimates its size from the unfiltered files, and would shuffle the ledger to join with just a few keys.
    """
    return broadcast(keys) if not is_small(keys) and is_broadcastable(keys) else keys


def prefilter_history(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Cheaply filter `history` to a superset of the rows whose key occurs in `batch`.

    The batch's key range is pushed down to the scan, which skips nearly all of the history when ids are increasing. A
    small batch is also broadcast for a semi join, so the rest of a large history is never shuffled.
    """
    if is_small(history):
        return history
    row_count, min_key, max_key = batch.agg(count("*"), F.min(key), F.max(key)).first()
    in_range = history.filter(col(key).between(lit(min_key), lit(max_key)))
    return (
        in_range.join(broadcast(batch.select(key)), key, "left_semi")
        if row_count <= MAX_BROADCAST_KEYS
        else in_range
    )


def anti_join_history(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch` whose key does not occur in `history`."""
    return batch.join(
        prefilter_history(history.select(key), batch, key), key, "left_anti"
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all `parts` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
