"""Per-key sessionization of events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from txnrisk.functions.clock import to_micros, micros_between, period_start


def session_bucket(start_col: str, gap: timedelta) -> Column:
    """Return the `gap`-wide time bucket (`cell`) in which an event starts. A key's events in one bucket share a session."""
    return period_start(start_col, gap).alias("cell")


def sessionize_buckets(
    events: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    *aggs: Column
) -> DataFrame:
    """Aggregate events spanning `start_col` to `end_col` by key and time bucket, and add each bucket's `session_start`.

    Inactivity longer than `gap` starts a new session. The window runs over buckets rather than events, so its rows per
    key are bounded by the time range, even for hot keys.
    """
    buckets = events.groupBy(key, session_bucket(start_col, gap)).agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *aggs
    )
    key_window = Window.partitionBy(key).orderBy("cell")
    idle_micros = micros_between(
        F.max(end_col).over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        start_col,
    )
    new_session_start = when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), col(start_col)
    )
    return buckets.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(key_window)
    )
