"""Bounded Levenshtein distance checks using only native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    least,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from txnrisk.functions.columns import sum_of
from txnrisk.llm.frames import let, powers_of_two

MAX_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two strings differ by at most `max_edits` code point insertions, deletions and substitutions."""

    def is_within_limit(pair: Column) -> Column:
        char_arrays = transform(
            pair, lambda text: F.slice(split(text, ""), 1, F.length(text))
        )
        return (
            let(
                char_arrays,
                lambda arrays: _banded_edit_distance(arrays[0], arrays[1], max_edits),
            )
            <= max_edits
        )

    has_similar_length = F.abs(F.length(left) - F.length(right)) <= max_edits
    trimmed_pair = let(
        let(array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    return when(has_similar_length, let(trimmed_pair, is_within_limit)).otherwise(False)


def parity_sketch(text: Column) -> Column:
    """Compute a 64-bit sketch of which characters occur an odd number of times. One edit flips at most two bits."""
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    return aggregate(
        split(text, ""),
        zero,
        lambda acc, char: acc.bitwiseXOR(_shift_left(one, F.ascii(char) % 64)),
    )


def char_class_hashes(text: Column, max_edits: int) -> Column:
    """Hash the text's subsequence for each character class. Texts within `max_edits` share at least one hash.

    An edit affects at most two classes, so at least one of the `2 * max_edits + 1` classes is unchanged.
    """
    num_classes = 2 * max_edits + 1

    def hash_class(chars: Column, class_id: Column) -> Column:
        return xxhash64(
            class_id,
            F.filter(chars, lambda char: F.ascii(char) % num_classes == class_id),
        )

    class_ids = lit(list(range(num_classes)))
    return let(
        split(text, ""),
        lambda chars: transform(
            class_ids, lambda class_id: hash_class(chars, class_id)
        ),
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from both strings and reverse them. Applying this twice also strips the common suffix."""
    min_length = least(F.length(pair[0]), F.length(pair[1]))

    def extend_prefix(length: Column, step: Column) -> Column:
        candidate = length + step
        return when(
            F.left(pair[0], candidate) == F.left(pair[1], candidate), candidate
        ).otherwise(length)

    prefix_length = aggregate(reverse(powers_of_two(min_length)), lit(0), extend_prefix)
    return let(
        prefix_length,
        lambda length: transform(pair, lambda text: reverse(substr(text, length + 1))),
    )


def _banded_edit_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance between two arrays, or an arbitrary value above `max_edits` if it exceeds that limit.

    Uses Hyyrö's diagonal variant of Myers' bit-vector algorithm, with one bit for each diagonal within `max_edits` of
    the main diagonal. `rises` and `falls` are the positive and negative vertical deltas in a column of the DP matrix.
    The distance is tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    above_matrix_mask = (1 << max_edits) - 1
    length_diff = size(rows) - size(columns)
    final_diagonal_bit = _shift_left(lit(1).cast("long"), length_diff + max_edits)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(vertical_pos, vertical_neg, distance).cast(
            "struct<rises: bigint, falls: bigint, distance: int>"
        )

    def compute_diagonal_zero(state: Column, match_mask: Column) -> Column:
        carry_bits = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return (
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(state.falls)
            .bitwiseAND(band_mask)
        )

    def next_state(state: Column, diagonal_zero: Column) -> Column:
        horizontal_pos = state.falls.bitwiseOR(
            diagonal_zero.bitwiseOR(state.rises).bitwiseXOR(band_mask)
        )
        horizontal_neg = diagonal_zero.bitwiseAND(state.rises)
        shifted_diagonal_zero = shiftright(diagonal_zero, 1)
        return make_state(
            horizontal_neg.bitwiseOR(
                shifted_diagonal_zero.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
            ),
            shifted_diagonal_zero.bitwiseAND(horizontal_pos),
            state.distance
            + (diagonal_zero.bitwiseAND(final_diagonal_bit) == 0).cast("int"),
        )

    def process_column(state: Column, column_index: Column) -> Column:
        match_mask = sum_of(
            when(
                get(rows, column_index + (bit - max_edits))
                == get(columns, column_index),
                1 << bit,
            ).otherwise(0)
            for bit in range(band_width)
        )
        diagonal_zero = let(match_mask, lambda bits: compute_diagonal_zero(state, bits))
        is_done = (state.distance > max_edits) | (column_index == size(columns))
        return when(is_done, state).otherwise(
            let(diagonal_zero, lambda bits: next_state(state, bits))
        )

    initial_state = make_state(
        lit(band_mask ^ above_matrix_mask), lit(above_matrix_mask), F.abs(length_diff)
    )
    return aggregate(
        sequence(lit(0), size(columns)), initial_state, process_column
    ).distance


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", bits, num_bits)
