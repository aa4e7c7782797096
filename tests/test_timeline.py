import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from txnrisk.operators.sizing import GROUP_ROWS_SETTING
from txnrisk.operators.slicing import HotKeySlices, find_hot_keys
from txnrisk.operators.timeline import (
    LastNonNull,
    PrecedingRowsSum,
    RunningAggregate,
    Shifted,
    TimeRangeSum,
    with_window_features,
)

from .helpers import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    MICROSECOND,
    create_df,
    collect_by_key,
    settings,
)

SCHEMA = "k bigint, at timestamp, id bigint, v bigint"


def generate_skewed_timeline(seed):
    """A busy key with steady traffic, a burst, a flood at one instant and a long silence, among small keys."""
    rng = random.Random(seed)
    offsets = [(1, rng.randrange(600) * MINUTE) for _ in range(250)]
    offsets += [(1, 2 * HOUR + rng.randrange(200) * MICROSECOND) for _ in range(80)]
    offsets += [(1, 5 * HOUR)] * 90 + [(1, 90 * DAY + n * MINUTE) for n in range(5)]
    offsets += [(2, 3 * HOUR)] * 60 + [
        (rng.randrange(3, 30), rng.randrange(90) * MINUTE) for _ in range(150)
    ]
    rng.shuffle(offsets)
    return [
        {
            "k": key,
            "at": NOW + offset,
            "id": n,
            "v": rng.choice([None, rng.randrange(-5, 100)]),
        }
        for n, (key, offset) in enumerate(offsets)
    ]


def compute_expected_metrics(rows):
    expected = {}
    for key in {row["k"] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row["k"] == key),
            key=lambda row: (row["at"], row["id"]),
        )
        values = [row["v"] for row in key_rows]
        for n, row in enumerate(key_rows):
            non_null_values = [v for v in values[: n + 1] if v is not None]
            rare_values = [v for v in values[:n] if v is not None and v > 96]
            window_bounds = [
                (10 * MINUTE, timedelta(0)),
                (3 * HOUR, -MICROSECOND),
                (30 * MINUTE, 30 * MINUTE),
            ]
            expected[row["id"]] = (
                *(
                    sum(
                        other["v"] or 0
                        for other in key_rows
                        if row["at"] - lookback <= other["at"] <= row["at"] + lookahead
                    )
                    for lookback, lookahead in window_bounds
                ),
                values[n - 1] if n else None,
                values[n + 2] if n + 2 < len(key_rows) else None,
                sum(v or 0 for v in values[max(0, n - 60) : n]),
                sum(non_null_values) if non_null_values else None,
                max(non_null_values, default=None),
                rare_values[-1] if rare_values else None,
            )
    return expected


def build_all_metrics():
    v = col("v")
    return {
        "recent": TimeRangeSum(v, 10 * MINUTE),
        "earlier": TimeRangeSum(v, 3 * HOUR, ahead=-MICROSECOND),
        "around": TimeRangeSum(v, 30 * MINUTE, ahead=30 * MINUTE),
        "previous": Shifted(v, -1),
        "next_but_one": Shifted(v, 2),
        "last_sixty": PrecedingRowsSum(v, 60),
        "total": RunningAggregate(F.sum, v),
        "peak": RunningAggregate(F.max, v),
        "last_rare": LastNonNull(when(v > 96, v)),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_window_metrics_match_brute_force(spark, group_limit, seed):
    rows = generate_skewed_timeline(seed)
    metrics = build_all_metrics()
    result = with_window_features(
        create_df(spark, SCHEMA, rows), ["k"], ["at", "id"], metrics
    )
    assert result.columns == ["k", "at", "id", "v", *metrics]
    assert collect_by_key(result, "id", *metrics) == compute_expected_metrics(rows)


def test_supports_composite_partition_key(spark, group_limit):
    rows = generate_skewed_timeline(3)
    metrics = build_all_metrics()
    composite_key_df = create_df(spark, SCHEMA, rows).select(
        expr("k div 2").alias("a"), (col("k") % 2).alias("b"), "*"
    )
    assert collect_by_key(
        with_window_features(composite_key_df, ["a", "b"], ["at", "id"], metrics),
        "id",
        *metrics
    ) == compute_expected_metrics(rows)


def test_empty_input_returns_no_rows(spark, group_limit):
    assert (
        with_window_features(
            create_df(spark, SCHEMA, []), ["k"], ["at", "id"], build_all_metrics()
        ).count()
        == 0
    )


def test_only_hot_keys_are_sliced_and_no_slice_exceeds_row_limit(spark):
    rows = create_df(spark, SCHEMA, generate_skewed_timeline(1))
    with settings(spark, {GROUP_ROWS_SETTING: 25}):
        hot_keys = find_hot_keys(rows, ["k"])
    regular_df, hot_df = hot_keys.split(rows)
    slice_sizes = (
        HotKeySlices(hot_df, hot_keys, ["at", "id"])
        .assign(hot_df, "slice")
        .groupBy("k", "slice")
        .count()
    )
    assert set(hot_keys.values) == {1, 2}
    assert (regular_df.count(), hot_df.count()) == (150, 485)
    assert slice_sizes.agg(F.max("count")).first()[0] == 25
