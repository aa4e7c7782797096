"""Exact window features over each key's ordered rows, computed in linear time regardless of key skew.

Regular keys use plain Spark windows: one shuffle and one sort. A hot key is split into consecutive slices, and each
slice receives a few context rows that represent the rest of the key, so the same window expressions produce the same
results on it. The context rows depend on the feature:

- `Shifted` and `PrecedingRowsSum`: the rows adjacent to the slice, up to the feature's offset.
- `RunningAggregate` and `LastNonNull`: one row that aggregates all preceding slices.
- `TimeRangeSum`: the rows that enter or leave the range within the slice, and totals of those in range throughout.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from txnrisk.functions.clock import to_micros
from txnrisk.functions.columns import any_of
from txnrisk.operators.joins import union_all
from txnrisk.operators.slicing import HotKeys, HotKeySlices, find_hot_keys
from txnrisk.sources.scratch import materialize

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class Shifted:
    """Lag or lead of `value` by `offset` rows: -1 is the previous row, 1 the next."""

    value: Column
    offset: int

    def over(self, window: WindowSpec, value: Column) -> Column:
        return lag(value, -self.offset).over(window)


@dataclass(frozen=True)
class PrecedingRowsSum:
    """Sum of `value` over up to `rows` rows immediately preceding the current row; 0 if there are none."""

    value: Column
    rows: int

    @property
    def offset(self) -> int:
        return -self.rows

    def over(self, window: WindowSpec, value: Column) -> Column:
        return _window_sum(
            value, window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ) - _window_sum(value, window.rowsBetween(_UNBOUNDED_PRECEDING, -self.rows - 1))


@dataclass(frozen=True)
class RunningAggregate:
    """Cumulative `aggregate` (sum, min or max) of `value`, up to and including the current row."""

    aggregate: Callable[[Column], Column]
    value: Column

    def over(self, window: WindowSpec, value: Column) -> Column:
        return self.aggregate(value).over(window.rowsBetween(_UNBOUNDED_PRECEDING, 0))

    def before(self, window: WindowSpec, value: Column) -> Column:
        return self.aggregate(value).over(window.rowsBetween(_UNBOUNDED_PRECEDING, -1))

    def of_slice(self, value: Column, order: Sequence[str]) -> Column:
        return self.aggregate(value)


@dataclass(frozen=True)
class LastNonNull:
    """The last non-null `value` before the current row."""

    value: Column

    def over(self, window: WindowSpec, value: Column) -> Column:
        return last(value, ignorenulls=True).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )

    before = over

    def of_slice(self, value: Column, order: Sequence[str]) -> Column:
        return max_by(value, when(value.isNotNull(), struct(*order)))


@dataclass(frozen=True)
class TimeRangeSum:
    """Sum of `value` over rows in `[t - back, t + ahead]`, where t is the current row's time; 0 if there are none."""

    value: Column
    back: timedelta
    ahead: timedelta = timedelta(0)

    @property
    def reach(self) -> tuple[int, int]:
        """Start and end of the interval in which a row contributes to sums, in microseconds from its own timestamp."""
        return -to_micros(self.ahead), to_micros(self.back)

    def over(
        self, window: WindowSpec, value: Column, expiring_value: Column | None = None
    ) -> Column:
        cumulative_sum = _window_sum(
            value, window.rangeBetween(_UNBOUNDED_PRECEDING, to_micros(self.ahead))
        )
        expired_sum = _window_sum(
            value if expiring_value is None else expiring_value,
            window.rangeBetween(_UNBOUNDED_PRECEDING, -to_micros(self.back) - 1),
        )
        return cumulative_sum - expired_sum


WindowFeature = (
    Shifted | PrecedingRowsSum | RunningAggregate | LastNonNull | TimeRangeSum
)


def with_window_features(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    figures: dict[str, WindowFeature],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per feature in `figures`, partitioned by `keys` and sorted ascending by the `order` columns.

    The order columns must be non-null and uniquely identify a row within its key; for `TimeRangeSum` the first must be
    the timestamp. If `rows` is expensive to compute, pass the `hot` keys of its source table.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    output_columns = [*rows.columns, *figures]
    if _features_of_type(figures, TimeRangeSum):
        rows = rows.withColumn("_micros", unix_micros(order[0]))
        order = ["_micros", *order[1:]]
    if not hot:
        return _with_unsliced_features(rows, keys, order, figures).select(
            *output_columns
        )
    regular_df, hot_df = hot.split(rows)
    unsliced_df = _with_unsliced_features(regular_df, keys, order, figures).select(
        *output_columns
    )
    sliced_df = _HotKeyFeatures(
        materialize(hot_df, "busy-keys"), hot, order, figures
    ).evaluate()
    return unsliced_df.unionByName(
        sliced_df.select(
            *(col(field.name).cast(field.dataType) for field in unsliced_df.schema)
        )
    )


def _with_unsliced_features(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    figures: dict[str, WindowFeature],
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    range_features = _features_of_type(figures, TimeRangeSum)
    # Apply the windows with the full ordering first, so that the time-range windows can reuse their sort.
    row_exprs = {
        name: f.over(key_window.orderBy(*order), f.value)
        for name, f in figures.items()
        if name not in range_features
    }
    range_exprs = {
        name: f.over(key_window.orderBy(order[0]), f.value)
        for name, f in range_features.items()
    }
    return rows.withColumns(row_exprs).withColumns(range_exprs)


class _HotKeyFeatures:
    """Computes window features for hot keys. Each feature's column holds its input value until it is evaluated."""

    def __init__(
        self,
        rows: DataFrame,
        hot: HotKeys,
        order: Sequence[str],
        figures: dict[str, WindowFeature],
    ):
        self.keys = list(hot.keys)
        self.order = list(order)
        self.spans = _features_of_type(figures, TimeRangeSum)
        self.carried = _features_of_type(figures, RunningAggregate | LastNonNull)
        self.adjacent = _features_of_type(figures, Shifted | PrecedingRowsSum)
        self.slices = HotKeySlices(
            rows,
            hot,
            order,
            shifts=(
                bound for feature in self.spans.values() for bound in feature.reach
            ),
        )
        self.rows = self.slices.assign(
            rows.withColumns({name: f.value for name, f in figures.items()}), "_slice"
        )

    def evaluate(self) -> DataFrame:
        dfs_with_roles = [
            ("own", self.rows),
            *(("row", df) for df in (*self._neighbours(), *self._earlier_slices())),
            *(("span", df) for df in self._span_context()),
        ]
        combined_df = union_all(
            df.withColumn("_role", lit(role)) for role, df in dfs_with_roles
        )
        combined_df = combined_df.repartition(
            *self.keys, "_slice"
        ).sortWithinPartitions(*self.keys, "_slice", *self.order)

        slice_window = Window.partitionBy(*self.keys, "_slice")
        # Totals that are in range for the whole slice have a null timestamp, so they sort first and never expire.
        has_timestamp = col(self.order[0]).isNotNull()
        range_exprs = {
            name: feature.over(
                slice_window.orderBy(self.order[0]),
                col(name),
                when(has_timestamp, col(name)),
            )
            for name, feature in self.spans.items()
        }
        row_exprs = {
            name: feature.over(slice_window.orderBy(*self.order), col(name))
            for name, feature in (self.adjacent | self.carried).items()
        }
        return (
            combined_df.withColumns(range_exprs)
            .filter("_role != 'span'")
            .withColumns(row_exprs)
            .filter("_role = 'own'")
        )

    def _neighbours(self) -> list[DataFrame]:
        offsets = [feature.offset for feature in self.adjacent.values()]
        return [
            self._edge_rows(offset)
            for offset in (min([0, *offsets]), max([0, *offsets]))
            if offset
        ]

    def _edge_rows(self, offset: int) -> DataFrame:
        """Return the `-offset` rows before or the `offset` rows after each slice, even if they span several slices."""
        num_rows = abs(offset)
        step = 1 if offset < 0 else -1
        sort_order = [desc(name) if offset < 0 else asc(name) for name in self.order]
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys, "_slice").orderBy(*sort_order)
        )
        ranked_df = self.rows.select(
            *self.keys,
            "_slice",
            *self.order,
            *self.adjacent,
            row_number.alias("_place"),
        )
        # Replicate each row up to the slice of the row `num_rows` away or, failing that, the key's outermost slice.
        key_window = Window.partitionBy(*self.keys).orderBy(*sort_order)
        farthest_slice = coalesce(
            lag("_slice", num_rows).over(key_window), first("_slice").over(key_window)
        )
        boundary_df = (
            ranked_df.filter(col("_place") <= num_rows)
            .withColumn("_farthest", farthest_slice)
            .filter("_farthest != _slice")
        )
        target_slices = sequence(col("_slice") + step, "_farthest", lit(step))
        return boundary_df.withColumn("_slice", explode(target_slices)).drop(
            "_place", "_farthest"
        )

    def _earlier_slices(self) -> list[DataFrame]:
        if not self.carried:
            return []
        slice_aggs = [
            feature.of_slice(col(name), self.order).alias(name)
            for name, feature in self.carried.items()
        ]
        key_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_aggs = {
            name: feature.before(key_window, col(name))
            for name, feature in self.carried.items()
        }
        return [
            self.rows.groupBy(*self.keys, "_slice")
            .agg(*slice_aggs)
            .withColumns(preceding_aggs)
        ]

    def _span_context(self) -> list[DataFrame]:
        """Build the context rows for time-range sums.

        The slices where a row enters and leaves the range receive it with its timestamp. Those in between receive it
        as part of a pre-aggregated total.
        """
        if not self.spans:
            return []
        source_slice = col("_slice")
        first_slice = col("_first")
        last_slice = col("_last")
        time_col = self.order[0]

        def build_target_range(start: Column, end: Column, timestamp: Column) -> Column:
            return struct(
                start.alias("_from"), end.alias("_to"), timestamp.alias(time_col)
            )

        target_ranges = array(
            build_target_range(first_slice, first_slice, col(time_col)),
            build_target_range(first_slice + 1, last_slice - 1, lit(None).cast("long")),
            build_target_range(
                greatest(first_slice + 1, last_slice), last_slice, col(time_col)
            ),
        )
        cross_slice_df = self._reaches().filter(
            (first_slice != source_slice) | (last_slice != source_slice)
        )
        cross_slice_df = cross_slice_df.select(
            *self.keys, source_slice.alias("_own"), *self.spans, inline(target_ranges)
        )
        # Pre-aggregate by timestamp so that a burst of simultaneous rows does not skew a single slice.
        context_df = cross_slice_df.filter(
            "_from < _to OR (_from = _to AND _to != _own)"
        )
        totals_df = context_df.groupBy(
            *self.keys, "_own", "_from", "_to", time_col
        ).agg(*(F.sum(n).alias(n) for n in self.spans))
        replicated_df = totals_df.withColumn(
            "_slice", explode(sequence("_from", "_to"))
        ).filter("_slice != _own")
        return [replicated_df.drop("_own", "_from", "_to")]

    def _reaches(self) -> DataFrame:
        """Return one row per input row and distinct range it contributes to, with the first and last slice affected."""
        intervals = sorted({feature.reach for feature in self.spans.values()})
        intervals_sql = ", ".join(
            f"struct({start}L AS _since, {end}L AS _until)" for start, end in intervals
        )
        timestamp = col(self.order[0])
        start = col("_since")
        end = col("_until")
        exploded_df = self.rows.select(
            *self.keys,
            "_slice",
            timestamp,
            *self.spans,
            expr(f"inline(array({intervals_sql}))"),
        )
        values = {
            name: when(
                (start == feature.reach[0]) & (end == feature.reach[1]), col(name)
            )
            for name, feature in self.spans.items()
        }
        contributing_df = exploded_df.withColumns(values).filter(
            any_of(isnotnull(name) for name in self.spans)
        )
        return self.slices.assign_range(
            contributing_df, timestamp + start, timestamp + end, "_first", "_last"
        )


def _features_of_type(
    figures: dict[str, WindowFeature], feature_type: type
) -> dict[str, WindowFeature]:
    return {
        name: feature
        for name, feature in figures.items()
        if isinstance(feature, feature_type)
    }


def _window_sum(value: Column, frame: WindowSpec) -> Column:
    """Sum `value` over `frame`, defaulting to 0.

    Spark recomputes a sliding frame for every row, so callers subtract two cumulative sums instead.
    """
    return coalesce(F.sum(value).over(frame), lit(0))
