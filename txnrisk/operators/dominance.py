"""2D dominance sums: totals over the rows at or before a probe on two axes, such as payment time and arrival time.

No window frame can express this, and a self-join would be quadratic in the number of rows per key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from txnrisk.operators.batches import group_starts, iter_complete_groups
from txnrisk.operators.joins import union_all
from txnrisk.operators.slicing import HotKeys, HotKeySlices, find_hot_keys
from txnrisk.sources.scratch import materialize

# Sentinel coordinate that is less than or equal to that of any probe.
MIN_LONG = -(2**63)


def dominance_sums(
    points: DataFrame,
    probes: DataFrame,
    key: str,
    x: str,
    y: str,
    weights: Sequence[str],
) -> DataFrame:
    """For each probe, sum the `weights` of the points with the same key whose `x` and `y` are both at most the probe's.

    The key, axes and weights must be non-null, and the axes and weights must be longs. The result has the probes' other
    columns and the weights. A probe may produce several rows of partial sums, which the caller must aggregate.

    Rows of `probes` with non-null weights are treated as points, so a single table scan can supply both.
    """
    passthrough_cols = [
        name for name in probes.columns if name not in (key, x, y, *weights)
    ]
    probe_condition = isnull(weights[0]) if weights[0] in probes.columns else lit(True)
    probes = probes.withColumns(
        {"_probe": probe_condition}
        | {name: when(probe_condition, col(name)) for name in passthrough_cols}
    )
    points = points.select(key, x, y, *weights, lit(False).alias("_probe"))
    rows = union_all([points, probes])
    group_cols = [key]
    if hot_keys := find_hot_keys(rows, [key]):
        regular_rows, hot_rows = hot_keys.split(rows)
        rows = regular_rows.withColumn("_strip", lit(0)).unionByName(
            _split_hot_keys_by_grid(hot_rows, hot_keys, x, y, weights)
        )
        group_cols = [key, "_strip"]

    def sum_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches, group_cols):
            is_probe = table["_probe"].to_numpy()
            point_weights = np.column_stack(
                [table[name].filter(~is_probe).to_numpy() for name in weights]
            )
            sums = _wavelet_dominance_sums(
                group_starts(table, group_cols),
                table[y].to_numpy(),
                is_probe,
                point_weights,
            )
            probe_rows = table.select(passthrough_cols).filter(is_probe)
            yield from pa.table(
                [*probe_rows.columns, *sums.T], names=[*passthrough_cols, *weights]
            ).to_batches()

    sorted_rows = (
        rows.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, x, "_probe")
        .drop(x)
    )
    return sorted_rows.mapInArrow(
        sum_groups, rows.select(*passthrough_cols, *weights).schema
    )


def _split_hot_keys_by_grid(
    rows: DataFrame, hot_keys: HotKeys, x: str, y: str, weights: Sequence[str]
) -> DataFrame:
    """Partition each hot key into a grid of columns (`x`) and levels (`y`), each a smaller dominance-sum subproblem.

    A point dominated by a probe is in the probe's column, further left on the probe's level, or in a cell both left of
    and below it. The column subproblems cover the first case. The level subproblems cover the other two, using each
    point's column index as its `x` and pre-aggregated totals for the lower cells.
    """
    (key,) = hot_keys.keys
    # The materialized row id is a tiebreaker, so a slice boundary can fall between rows that are equal on an axis.
    rows = materialize(
        rows.withColumn("_row", monotonically_increasing_id()), "busy-keys"
    )
    x_slices, y_slices = (
        HotKeySlices(rows, hot_keys, [axis, "_probe", "_row"]) for axis in (x, y)
    )
    grid = y_slices.assign(x_slices.assign(rows, "_column"), "_level").drop("_row")

    weight_sums = [F.sum(name).alias(name) for name in weights]
    cell_totals = (
        grid.filter("NOT _probe")
        .groupBy(key, "_probe", "_column", "_level")
        .agg(*weight_sums)
    )
    column_window = Window.partitionBy(key, "_column").orderBy("_level")
    # A column's running total at a cell applies to every higher level, up to and including that of its next cell.
    running_totals = y_slices.assign_last(cell_totals, "_top").withColumns(
        {name: F.sum(name).over(column_window) for name in weights}
        | {"_top": coalesce(lead("_level").over(column_window), "_top")}
    )
    target_levels = explode(sequence(col("_level") + 1, "_top"))
    lower_cells = (
        running_totals.filter("_top > _level")
        .withColumn("_level", target_levels)
        .withColumn(y, lit(MIN_LONG))
        .drop("_top")
    )

    by_column = grid.withColumn("_strip", col("_column"))
    by_level = union_all([grid, lower_cells]).withColumns(
        {"_strip": -1 - col("_level"), x: col("_column") - col("_probe").cast("long")}
    )
    return by_column.unionByName(by_level).drop("_column", "_level")


def _wavelet_dominance_sums(
    group_start: np.ndarray, y: np.ndarray, is_probe: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each probe, sum the `weights` of the preceding points in its group with `y` at most its own, in O(n log n).

    This is a range query on a wavelet matrix. Points are ranked by `y` and stably partitioned by each bit of the rank
    in turn. Each probe's range descends into one half, adding the lower half's sum whenever it takes the upper half.
    """
    points_before = _prefix_sums(~is_probe)
    y_order = np.lexsort((is_probe, y, group_start))
    points_below = np.empty_like(group_start)
    points_below[y_order] = (
        _prefix_sums(~is_probe[y_order])[:-1] - points_before[group_start]
    )
    point_rank = points_below[~is_probe]
    probe_rank = points_below[is_probe]
    start = points_before[group_start[is_probe]]
    end = points_before[:-1][is_probe]

    sums = np.zeros((len(probe_rank), weights.shape[1]), dtype=np.int64)
    for bit in reversed(range(int(points_below.max()).bit_length())):
        is_lower = point_rank >> bit & 1 == 0
        takes_upper = probe_rank >> bit & 1 == 1
        permutation = np.concatenate(
            [np.flatnonzero(is_lower), np.flatnonzero(~is_lower)]
        )
        point_rank = point_rank[permutation]
        weights = weights.take(permutation, axis=0)
        lower_before = _prefix_sums(is_lower)
        lower_start = lower_before[start]
        lower_end = lower_before[end]
        lower_count = lower_before[-1]
        totals = _prefix_sums(weights[:lower_count])
        sums += totals.take(lower_end * takes_upper, axis=0) - totals.take(
            lower_start * takes_upper, axis=0
        )
        start = np.where(takes_upper, lower_count + start - lower_start, lower_start)
        end = np.where(takes_upper, lower_count + end - lower_end, lower_end)
    return sums


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the grand total."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.int64)
    np.cumsum(values, axis=0, out=totals[1:])
    return totals
