"""Detect hot keys that are too large for one task and range-partition their rows into contiguous slices.

Sampling only determines the slice boundaries. Every row is assigned to exactly one slice regardless of the sample.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnrisk.functions.columns import optimizer_barrier
from txnrisk.operators.sizing import is_small, max_group_rows

# Slice size grows to keep the slice count within this limit, which bounds everything collected or broadcast here.
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 64
_SEED = 1


@dataclass(frozen=True)
class HotKeys:
    """A DataFrame's hot keys and their target rows per slice. Falsy when there are no hot keys."""

    keys: tuple[str, ...]
    values: tuple
    slice_rows: int

    def __bool__(self) -> bool:
        return bool(self.values)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into regular-key rows and hot-key rows."""
        key_hash = _key_hash(self.keys)
        is_hot = key_hash.isin(*self.values)
        return rows.filter(~is_hot | key_hash.isNull()), rows.filter(is_hot)

    def parts(self, rows: DataFrame) -> list[tuple[DataFrame, "HotKeys"]]:
        """Pair each side of `split` with its own hot keys, so a multi-step operation only needs to split once."""
        if not self:
            return [(rows, self)]
        regular_rows, hot_rows = self.split(rows)
        return [(regular_rows, replace(self, values=())), (hot_rows, self)]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys with more rows than one slice should hold, estimated from a small sample of the key columns.

    Only the `MAX_SLICES` largest keys are collected. No hot key is missed: the slice size grows to at least their mean
    size, which no remaining key can exceed.
    """
    max_rows = max_group_rows(rows.sparkSession)
    if is_small(rows):
        return HotKeys(tuple(keys), (), max_rows)
    fraction = _sample_fraction(max_rows)
    sample = rows.select(_key_hash(keys).alias("key")).dropna().sample(fraction, _SEED)
    estimated_sizes = sample.groupBy("key").agg((count("*") / fraction).alias("size"))
    largest_keys = (
        estimated_sizes.filter(col("size") > max_rows)
        .orderBy(desc("size"))
        .limit(MAX_SLICES)
        .collect()
    )
    slice_rows = max(max_rows, int(sum(size for _, size in largest_keys) / MAX_SLICES))
    return HotKeys(
        tuple(keys),
        tuple(key for key, size in largest_keys if size > slice_rows),
        slice_rows,
    )


class HotKeySlices:
    """Range-partition boundaries for the rows of each hot key, sorted by the `order` columns.

    A row's slice number is the count of its key's boundaries at or before it. Each value in `shifts` adds a copy of the
    boundaries offset by that amount on the first order column, so rows with that offset are also evenly distributed.
    """

    def __init__(
        self,
        hot_rows: DataFrame,
        hot: HotKeys,
        order: Sequence[str],
        shifts: Iterable[int] = (),
    ):
        self._keys = list(hot.keys)
        self._order = list(order)
        leading_col, *other_cols = order
        sample = hot_rows.select(*self._keys, *order).sample(
            _sample_fraction(hot.slice_rows), _SEED
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(*order)
        )
        stride = min(_SAMPLES_PER_SLICE, hot.slice_rows)
        boundary_rows = sample.withColumn("_place", row_number).filter(
            col("_place") % stride == 0
        )
        shifted_boundaries = [
            struct((col(leading_col) + shift).alias(leading_col), *other_cols)
            for shift in sorted(set(shifts) - {0})
        ]
        boundary_arrays = collect_list(array(struct(*order), *shifted_boundaries))
        # Collect the boundaries to the driver so that every later stage and task retry uses the same ones.
        boundaries = (
            boundary_rows.groupBy(*self._keys)
            .agg(sort_array(flatten(boundary_arrays)).alias("_cuts"))
            .toArrow()
        )
        self._most_cuts = max(
            (len(key_boundaries) for key_boundaries in boundaries["_cuts"]), default=0
        )
        self._cuts = hot_rows.sparkSession.createDataFrame(boundaries)

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice number as column `name`."""
        with_sort_key = self._with_cuts(rows).withColumn("_point", struct(*self._order))
        return self._count_cuts(
            with_sort_key, name, lambda boundary: boundary <= col("_point")
        ).drop("_cuts", "_point")

    def assign_range(
        self, rows: DataFrame, low: Column, high: Column, first_col: str, last_col: str
    ) -> DataFrame:
        """Add the first and last slice numbers that can contain rows whose first order column is in `[low, high]`."""
        leading_col = self._order[0]
        with_first_slice = self._count_cuts(
            self._with_cuts(rows),
            first_col,
            lambda boundary: boundary[leading_col] < low,
        )
        return self._count_cuts(
            with_first_slice, last_col, lambda boundary: boundary[leading_col] <= high
        ).drop("_cuts")

    def assign_last(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the last slice number of each row's key as column `name`."""
        return (
            self._with_cuts(rows)
            .withColumn(name, coalesce(array_size("_cuts"), lit(0)))
            .drop("_cuts")
        )

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        boundaries = self._cuts.select(struct(*self._keys).alias("_key"), "_cuts")
        # Struct fields compare null-safely, so a key with a null column still matches its boundaries.
        return rows.join(
            broadcast(boundaries), struct(*self._keys) == col("_key"), "left"
        ).drop("_key")

    def _count_cuts(
        self, rows: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Count the boundaries matching `predicate` by binary search, with one projection per step to stay in codegen."""
        rows = rows.withColumn(name, lit(0))
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = col(name) + 2**power
            rows = rows.withColumn(
                name,
                when(predicate(get("_cuts", candidate - 1)), candidate).otherwise(
                    col(name)
                ),
            )
        return rows.withColumn(name, optimizer_barrier(col(name)))


def _key_hash(keys: Sequence[str]) -> Column:
    """Return the key column, or a hash of a composite key. A collision only causes a regular key to be treated as hot."""
    return col(keys[0]) if len(keys) == 1 else xxhash64(*keys)


def _sample_fraction(slice_rows: int) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / slice_rows)
